"""SentencePiece BPE without running the merges: a table of last tokens.

BPE merges neighbouring pieces, the best-ranked pair first. Its result has two
properties that make the merges themselves unnecessary:

* A sequence of pieces is the result exactly if every two neighbours are, that
  is if merging the text of just these two gives them back (``MergeTable.fits``).
* Each prefix of a text therefore has one last token: of the pieces that end
  there, the one that fits the last token of the prefix before it.

An Aho-Corasick automaton finds all pieces in a text, the table of last tokens
is filled from left to right, and the ids are read from it backwards.

Spaces are written as U+2581 and one more stands before the text. Characters
outside the vocabulary are written as the pieces of their bytes. Null and empty
texts have the begin and end ids only, and decode to an empty text. Repeated rows
get the same answer.
"""

from __future__ import annotations

import codecs
from functools import lru_cache
from hashlib import sha256
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.llm.unigram import SEGMENT, SPACE
from mergewatch.llm.words import WordTokens, id_bytes, ragged

#: Texts with a run of spaces, where pieces of several spaces can form, or with U+2581 itself.
SPACE_RUNS = f"  |{SPACE}"
#: The last token after a character that is no piece; everything fits it.
UNKNOWN = -1

# The library replaces every single byte that forms no character.
codecs.register_error("replace_bytes", lambda e: ("�" * (e.end - e.start), e.end))


class MergeTable:
    """Encodes by a BPE vocabulary: pieces with their scores, a better score merging first."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int]):
        import ahocorasick

        characters = {character for piece in scores for character in piece}
        if not characters <= scores.keys():
            raise ValueError("the vocabulary lacks characters that its pieces hold")
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece holds a space after a letter, so words cannot be encoded one by one")
        order = sorted(scores, key=lambda piece: (-scores[piece], len(piece)))
        size = max(ids.values()) + 1
        #: When a piece is made; characters are there from the start.
        self.rank = [-inf] * size
        #: The two pieces that each one is made of, and the piece that two of them make.
        self.halves: list[tuple[int, int]] = [(UNKNOWN, UNKNOWN)] * size
        self.made: dict[tuple[int, int], int] = {}
        self.byte_ids = byte_ids
        self.automaton = ahocorasick.Automaton()
        reached = set(characters)
        for piece in order:
            own = ids[piece]
            if len(piece) > 1:
                cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
                there = ((ids[a], ids[b]) for a, b in cuts if a in reached and b in reached)
                halves = next((pair for pair in there if self.fits(*pair)), None)
                if halves is None:
                    continue  # no merges lead to this piece
                self.halves[own], self.made[halves] = halves, own
                self.rank[own] = -scores[piece]
                reached.add(piece)
            self.automaton.add_word(piece, (len(piece), own))
        self.automaton.make_automaton()

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the text of pieces ``a`` and ``b`` gives ``a`` and ``b``.

        Looks back in time at what stood on both sides of the border: no two of
        those may make a piece before one of them is merged into its own. Of
        merges of the same rank the left one comes first.
        """
        rank, made, halves = self.rank, self.made, self.halves
        until, or_then = inf, False
        while True:
            across = made.get((a, b))
            if across is not None and (rank[across] < until or (or_then and rank[across] == until)):
                return False
            if rank[a] > rank[b]:
                until, or_then = rank[a], False
                a = halves[a][1]
            elif rank[b] > -inf:
                until, or_then = rank[b], True
                b = halves[b][0]
            else:
                return True

    def encode(self, segment: str) -> list[int]:
        """Ids of a text with U+2581 for spaces."""
        last, lengths = [UNKNOWN] * (len(segment) + 1), [1] * (len(segment) + 1)
        settled = 0
        for end, (length, piece) in self.automaton.iter(segment):
            if end < settled:
                continue  # this prefix has its last token
            start = end + 1 - length
            before = last[start]
            if before == UNKNOWN or self.fits(before, piece):
                last[end + 1], lengths[end + 1], settled = piece, length, end + 1
        ids, end = [], len(segment)
        while end:
            if last[end] == UNKNOWN:
                ids += [self.byte_ids[byte] for byte in reversed(segment[end - 1].encode())]
            else:
                ids.append(last[end])
            end -= lengths[end]
        return ids[::-1]


class Pieces:
    """A SentencePiece BPE model: texts to ids and back."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        if model.normalize(" ﬁ  é ") != f"{SPACE * 2}ﬁ{SPACE * 2}é{SPACE}" or not any(map(model.is_byte, range(size))):
            raise ValueError("only models that keep texts as they are, with byte pieces, can be used")
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.table = MergeTable({names[i]: model.get_score(i) for i in plain}, {names[i]: i for i in plain}, byte_ids)
        self.begin, self.end = model.bos_id(), model.eos_id()
        surface = [b""] * size
        surface[model.unk_id()] = " ⁇ ".encode()
        for i in plain:
            surface[i] = names[i].replace(SPACE, " ").encode()
        for byte, i in enumerate(byte_ids):
            surface[i] = bytes([byte])
        self.lengths = np.fromiter(map(len, surface), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.spaced = np.array([name.startswith(SPACE) for name in names])
        self.silent = np.array([model.is_control(i) for i in range(size)])
        self.words = WordTokens(self._encode, attached_space=True, runs=SPACE_RUNS)

    def _encode(self, words: list[str]) -> list[bytes]:
        # Pieces do not go on past a word into a space, so a text is encoded word by word.
        return [id_bytes([i for part in SEGMENT.findall(word.replace(" ", SPACE)) for i in self.table.encode(part)]) for word in words]

    def encode(self, texts: pa.Array):
        """For each slice of ``texts``: all ids in one array, and where each text starts (one more at the end)."""
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        for n, ids, counts in self.words(spaced):
            ends = np.cumsum(counts)
            starts = np.concatenate([[0], ends])
            framed = np.insert(ids, np.stack([starts[:-1], ends], axis=1).ravel(), np.tile([self.begin, self.end], n))
            yield framed.astype(np.int32), starts + 2 * np.arange(n + 1)

    def decode(self, ids: np.ndarray) -> str:
        """The text of one row of ids, without the space that encoding put before it."""
        sounding = ids[~self.silent[ids]]
        data = self.surface[ragged(self.starts[sounding], self.lengths[sounding])].tobytes()
        text = data.decode("utf-8", "replace_bytes")
        return text[1:] if len(sounding) and self.spaced[sounding[0]] else text


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(text: Column, model_path: str) -> Column:
    """Token ids of a text with begin and end ids, ``array<int>``."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        lists = (pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids)) for ids, starts in _pieces(model_path).encode(texts))
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *lists])

    return ids_of(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that ids stand for; bytes that form no character become U+FFFD."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        pieces = _pieces(model_path)
        return pa.array([pieces.decode(row.values.to_numpy()) if row.is_valid else None for row in rows], pa.string())

    return text_of(ids)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of its ids and digests of the ids and of the text they decode to."""

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(texts: pa.Array) -> pa.Array:
        pieces, rows = _pieces(model_path), []
        for ids, starts in pieces.encode(texts):
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                own = ids[a:b]
                rows.append((b - a, sha256(own.astype("<i4", copy=False)).hexdigest(), sha256(pieces.decode(own).encode()).hexdigest()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
