"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

A rank file lists one token per line: its bytes in base64, and its rank, which
is also its id. Byte-level BPE writes every byte as a printable character, so
that a tokenizer for characters can merge bytes; decoding maps them back.
Encoding splits a text by the usual pattern (a word takes the space before it)
and merges within each part, lowest rank first. Names of special tokens in a
text are ordinary text.

Null and empty texts give no ids. A token can end inside a character: bytes are
joined before they are read as text, and ids that do not form whole characters
decode to U+FFFD in ``text``, while ``bytes`` stay exact.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.llm.words import PartEncoder, WordTokens, ragged


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(free)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_of(ranks: dict[bytes, int]):
    """A tokenizer that merges in rank order whatever pair forms a token."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
        pairs = [(a, b) for a, b in cuts if a in ranks and b in ranks]
        merges += [(name[a], name[b]) for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    model = models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


@lru_cache(maxsize=2)
def _words(path: str) -> WordTokens:
    return WordTokens(PartEncoder(tokenizer_of(read_ranks(path)), attached_space=True), attached_space=True)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array; start and length of each id's."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def _lists(texts: pa.Array, path: str) -> Iterator[pa.ListArray]:
    """The ids of consecutive slices of ``texts``, a list for each text."""
    for _, ids, counts in _words(path)(texts):
        yield pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(ids))


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of a text, ``array<int>``."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *_lists(texts, ranks_path)])

    return ids_of(text)


def _joined(ids: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in turn, the byte where each token starts, and where each row starts (one more at the end)."""
    flat, starts, lengths = _token_bytes(path)
    tokens, rows = ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
    own = lengths[tokens]
    begins = np.concatenate([[0], np.cumsum(own)])
    return flat[ragged(starts[tokens], own)], begins[:-1], begins[rows - rows[0]]


def _parts(ids: pa.Array, size: int = 1 << 20):
    """Slices of rows with about ``size`` ids, so that their positions stay small in memory."""
    offsets, start = ids.offsets.to_numpy(), 0
    while start < len(ids):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield ids.slice(start, end - start)
        start = end


def _decoded(ids: pa.Array, path: str) -> pa.Array:
    """The bytes of each row of ``ids`` (null: none)."""
    out = [pa.array([], pa.binary())]
    for part in _parts(ids.fill_null([])):
        data, _, ends = _joined(part, path)
        buffers = [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]
        out.append(pa.Array.from_buffers(pa.binary(), len(part), buffers))
    return pa.concat_arrays(out)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        return _decoded(rows, ranks_path)

    return bytes_of(ids)


def character_offsets(ids: Column, ranks_path: str) -> Column:
    """For each token the character of the text in which its first byte lies (``array<int>``)."""

    @F.arrow_udf("array<int>")
    def offsets_of(rows: pa.Array) -> pa.Array:
        out = []
        for part in _parts(rows.fill_null([])):
            data, begins, ends = _joined(part, ranks_path)
            character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            counts = np.diff(part.offsets.to_numpy())
            inside = character[begins + 1] - 1 - np.repeat(character[ends[:-1]], counts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(offsets, pa.array(inside.astype(np.int32))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return offsets_of(ids)


def decode_text(ids: Column, ranks_path: str) -> Column:
    """The text that token ids stand for; bytes that form no character become U+FFFD."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        return pa.array([value.decode("utf-8", "replace") for value in rows.to_pylist()], pa.string())

    return text_of(decode(ids, ranks_path))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of what they decode to.

    One call does it all, so that each text is encoded once and no id list travels between Python and the JVM.
    """

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(texts: pa.Array) -> pa.Array:
        rows = []
        for ids in _lists(texts, ranks_path):
            names = pc.binary_join(pc.cast(ids, pa.list_(pa.string())), " ")
            for n, name, data in zip(pc.list_value_length(ids), names, _decoded(ids, ranks_path), strict=True):
                rows.append((n.as_py(), sha256(name.as_buffer()).hexdigest(), sha256(data.as_buffer()).hexdigest()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
