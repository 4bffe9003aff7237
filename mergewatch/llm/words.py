"""Per-word results of a tokenizer, remembered by each Python worker.

Tokenizers split texts at white space before anything else, so a text's tokens
are those of its words in turn. Most words of a corpus repeat; a worker
therefore runs the tokenizer once for each distinct word it meets and looks the
others up. Arrow splits the texts, finds the distinct words of a batch and looks
them up, so only words that are new become Python strings.

A new word is itself made of parts that the tokenizer keeps apart: runs of
letters, digits and marks. ``PartEncoder`` runs it once for each distinct part,
many of them in one string, since a call costs more than a short word does.
Token ids are kept as 32-bit numbers, those of all words in one array.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that one worker remembers. Beyond it words are still encoded, only not kept.
REMEMBERED_WORDS = 250_000
#: Bytes that remembered words have together at most; ordinary words need a tenth of it.
REMEMBERED_BYTES = 32 << 20
#: Text that is held in token form at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Strings given to the tokenizer at once; what it returns for each is large.
ENCODED_WORDS = 4096
#: Parts of words that are encoded as one string.
PARTS_IN_STRING = 256
#: A space with white space on both sides, or before it at the end of the text: the split pattern joins such runs.
SPACE_RUN = r"[\t-\r \x{85}\p{Z}] (?:[\t-\r \x{85}\p{Z}]|$)"

_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff\u0401\u0410-\u044f\u0451"
#: Found in words that are encoded whole. Others hold printable ASCII, Latin-1 and Russian letters, in which no normalization
#: changes where parts begin, and no white space in a row.
NOT_PLAIN = f"[^\t\n\r -~\u00d7\u00f7{_LETTERS}]|[\t\n\r ][\t\n\r ]"
#: Parts with the space before them, as byte-level tokenizers cut a text.
SPACED_PARTS = rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s"
#: Parts of a word in any case, single digits, as tokenizers with word ends cut it.
WORD_PARTS = rf"'(?i:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+"
#: Stands between the parts of a word; no plain word holds it.
PART_END = "\x1f"


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``limit`` bytes, at least one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length - 1`` of every pair, one after the other, in 32 bits."""
    ends = np.cumsum(lengths)
    places = np.repeat((starts - (ends - lengths)).astype(np.int32), lengths)
    places += np.arange(len(places), dtype=np.int32)
    return places


@contextmanager
def no_cycle_search():
    """Many small lists live at once here and none form cycles; looking for some takes a quarter of the time."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


def id_bytes(ids) -> bytes:
    return np.array(ids, np.int32).tobytes()


def strings_at(strings: pa.Array, places: np.ndarray) -> list[str]:
    return strings.take(pa.array(places)).to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist


class TokenStore:
    """Token ids of strings. The first ``remember`` strings stay known, others until ``forget_others``."""

    def __init__(self, remember: int):
        self.remember = remember
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(1 << 16, np.int32)
        self.starts, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int32)
        self.n_ids = self.n_strings = 0

    def _add(self, encoded: list[bytes]) -> None:
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        n_ids, n_strings = self.n_ids + int(lengths.sum()), self.n_strings + len(encoded)
        while n_ids > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n_strings > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.n_ids : n_ids] = np.frombuffer(b"".join(encoded), np.int32)
        self.starts[self.n_strings : n_strings] = self.n_ids + np.cumsum(lengths) - lengths
        self.lengths[self.n_strings : n_strings] = lengths
        self.n_ids, self.n_strings = n_ids, n_strings

    def slots(self, keys: pa.Array, encode: Callable[[np.ndarray], list[bytes]]) -> np.ndarray:
        """Where the ids of each of the distinct ``keys`` are. ``encode`` gets the positions of those that are not known."""
        found = pc.fill_null(pc.index_in(keys, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            found[new] = np.arange(self.n_strings, self.n_strings + len(new))
            if self.n_strings == len(self.known) < self.remember:
                fresh = keys.take(pa.array(new[: self.remember - len(self.known)]))
                sizes = np.cumsum(pc.binary_length(fresh).to_numpy(), dtype=np.int64)
                fits = np.searchsorted(sizes, REMEMBERED_BYTES - self.known.nbytes, side="right")
                self.known = pa.concat_arrays([self.known, fresh.slice(0, int(fits))])
            self._add(encode(new))
        return found

    def ids_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``slots`` in turn, and where each one's begin (one more at the end)."""
        lengths = self.lengths[slots]
        return self.ids[ragged(self.starts[slots], lengths)], np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

    def forget_others(self) -> None:
        if self.n_strings > len(self.known):
            self.n_strings = len(self.known)
            self.n_ids = int(self.starts[self.n_strings])


class PartEncoder:
    """Encodes words with a ``tokenizers.Tokenizer``, one call for many parts.

    With ``attached_space`` the tokenizer is byte-level with the usual split
    pattern, and parts are told apart by line feeds between them. Otherwise it
    marks the last token of each part with ``word_end``.
    """

    def __init__(self, tokenizer, attached_space: bool, word_end: str = "</w>", remember: int = REMEMBERED_WORDS):
        # Spark runs a task on every core already; threads of the tokenizer's own only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.attached = tokenizer, attached_space
        self.pattern = SPACED_PARTS if attached_space else WORD_PARTS
        #: Whether the tokenizer ignores case, so that words can be told apart without it.
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.parts = TokenStore(remember)
        vocabulary = tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[tokenizer.encode("\n").ids if attached_space else [i for token, i in vocabulary.items() if token.endswith(word_end)]] = True

    def _whole(self, words: list[str]) -> list[bytes]:
        return [id_bytes(e.ids) for some in batched(words, ENCODED_WORDS) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def _joined(self, parts: list[str]) -> list[bytes]:
        """The ids of parts that hold no white space but one before them."""
        between = "\n" if self.attached else " "
        found = []
        for some in batched(parts, ENCODED_WORDS):
            groups = list(batched(some, PARTS_IN_STRING))
            for group, e in zip(groups, self.tokenizer.encode_batch_fast([between.join(g) + between for g in groups], add_special_tokens=False), strict=True):
                ids = np.array(e.ids, np.int32)
                stops = np.flatnonzero(self.last[ids]) + 1
                if len(stops) != len(group):
                    raise ValueError("the tokenizer does not keep letters, digits and marks apart")
                data, starts = ids.tobytes(), [0, *stops[:-1].tolist()]
                found += [data[4 * a : 4 * (b - self.attached)] for a, b in zip(starts, stops.tolist(), strict=True)]
        return found

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        blank = [i for i, part in enumerate(parts) if not part or part.isspace()]
        found = self._joined([part for part in parts if part and not part.isspace()])
        for i, own in zip(blank, self._whole([parts[i] for i in blank]), strict=True):
            found.insert(i, own)
        return found

    def __call__(self, words: list[str]) -> list[bytes]:
        strings = pa.array(words, pa.string())
        whole = pc.match_substring_regex(strings, NOT_PLAIN)
        cut = pc.replace_substring_regex(pc.if_else(whole, "", strings), self.pattern, r"\0" + PART_END)
        split = pc.split_pattern(cut, PART_END)  # with an empty part at the end of each word
        parts = split.flatten().dictionary_encode()
        slots = self.parts.slots(parts.dictionary, lambda new: self._encode_parts(strings_at(parts.dictionary, new)))
        ids, starts = self.parts.ids_at(slots[parts.indices.to_numpy()])
        self.parts.forget_others()
        data, ends = ids.tobytes(), (4 * starts[split.offsets.to_numpy()]).tolist()
        found = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        others = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
        for i, own in zip(others, self._whole([words[i] for i in others]), strict=True):
            found[i] = own
        return found


class WordTokens:
    """Token ids of texts from a function that encodes a list of short strings (each to ``id_bytes``).

    ``attached_space`` tells how the tokenizer treats white space. If true, a
    single space belongs to the word after it (byte-level BPE with the usual
    split pattern), and a text with longer runs of white space (``runs``) is
    encoded whole. If false, white space is dropped and only separates words.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], attached_space: bool, remember: int = REMEMBERED_WORDS, runs: str = SPACE_RUN
    ):
        self.encode, self.attached, self.runs = encode, attached_space, runs
        self.words = TokenStore(remember)

    @no_cycle_search()
    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        whole: list[int] = []
        if self.attached:
            runs = pc.match_substring_regex(texts, self.runs).to_numpy(zero_copy_only=False)
            whole = np.flatnonzero(runs).tolist()
            split = pc.split_pattern(texts, " ")
        else:
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if getattr(self.encode, "lowers", False) else texts)
        offsets = split.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        words = split.flatten().dictionary_encode()
        keys, index = words.dictionary, words.indices.to_numpy()
        if self.attached and len(texts):
            # Words are remembered with the space before them, but a text's first word has none.
            first = words.take(pa.array(offsets[:-1])).dictionary_decode().dictionary_encode()
            index = index.copy()
            index[offsets[:-1]] = len(keys) + first.indices.to_numpy()
            # No word holds a space, so "word " is free as the key of a first one.
            keys = pa.concat_arrays([keys, pc.binary_join_element_wise(first.dictionary, "", " ")])

        def encode(new: np.ndarray) -> list[bytes]:
            strings = strings_at(keys, new)
            if self.attached:
                n = int(np.searchsorted(new, len(words.dictionary)))
                strings = [" " + word for word in strings[:n]] + [word[:-1] for word in strings[n:]]
            return self.encode(strings)

        ids, starts = self.words.ids_at(self.words.slots(keys, encode)[index])
        self.words.forget_others()
        counts = starts[offsets[1:]] - starts[offsets[:-1]]
        if whole:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in zip(whole, self.encode([texts[i].as_py() for i in whole]), strict=True):
                parts[i], counts[i] = np.frombuffer(own, np.int32), len(own) // 4
            ids = np.concatenate(parts)
        return ids, counts

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each slice of ``texts`` (null: empty): its number of texts, their ids, and the ids per text."""
        for part in slices(pc.fill_null(texts, "")):
            ids, counts = self._encode_slice(part)
            # Workers outlive their tasks, and Arrow keeps the memory of the largest slice unless told otherwise.
            pa.default_memory_pool().release_unused()
            yield len(part), ids, counts
