"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a text into the pieces with the highest total score.
For a count the pieces themselves are not needed: an Aho-Corasick automaton
finds all vocabulary pieces in a word, and one pass over their ends carries the
best score and its number of pieces. Of cuts with equal scores the tokenizer
takes the longest last piece, and so does this.

Spaces are written as U+2581, and one more stands before the text. A character
outside the vocabulary scores ``UNKNOWN_PENALTY`` below the worst piece and
counts as one token for each UTF-8 byte if the vocabulary has byte pieces, else
a run of them counts as one. Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.llm.words import REMEMBERED_WORDS, slices

SPACE = "\u2581"
UNKNOWN_PENALTY = 10.0
#: A run of spaces and the word after it; no piece goes on past a word into a space.
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Vocabulary(NamedTuple):
    scores: dict[str, float]
    byte_pieces: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file; control and byte pieces match no text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids)))


class Counter:
    """Counts pieces of texts; remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary, remember: int = REMEMBERED_WORDS):
        import ahocorasick

        if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores):
            raise ValueError("a piece holds a space after a letter, so words cannot be counted one by one")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.pieces, self.byte_pieces = vocabulary.scores, vocabulary.byte_pieces
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}
        self.remember = remember

    def count(self, segment: str) -> tuple[int, float]:
        """Pieces and score of the best cut of one segment."""
        size = len(segment)
        # For each end: score of the best cut up to it, its pieces, and whether its last character is unknown.
        best: list[tuple[float, int, bool]] = [(0.0, 0, False), *[(-np.inf, 0, False)] * size]
        reached = 0

        def pass_unknown(until: int) -> None:
            """Ends up to ``until`` also compete with an unknown last character, which comes after all pieces."""
            nonlocal reached
            while reached < until:
                character = segment[reached]
                if character not in self.pieces:
                    score, n, after_unknown = best[reached]
                    more = len(character.encode("utf-8", "replace")) if self.byte_pieces else int(not after_unknown)
                    if score + self.unknown > best[reached + 1][0]:
                        best[reached + 1] = (score + self.unknown, n + more, True)
                reached += 1

        for end, (length, value) in self.automaton.iter(segment):
            pass_unknown(end)  # all cuts that end before this character are settled
            score, n, _ = best[end + 1 - length]
            if score + value > best[end + 1][0]:  # pieces come longest first
                best[end + 1] = (score + value, n + 1, False)
        pass_unknown(size)
        return best[size][1], best[size][0]

    def _of(self, segments: list[str]) -> list[tuple[int, float]]:
        found = [self.known.get(s) for s in segments]
        for i, value in enumerate(found):
            if value is None:
                found[i] = self.count(segments[i])
                if len(self.known) < self.remember:
                    self.known[segments[i]] = found[i]
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and score of each text."""
        counts, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in slices(pc.fill_null(texts, "")):
            split = pc.split_pattern(part, " ")
            words = split.flatten().dictionary_encode()
            found = self._of([SPACE + word for word in words.dictionary.to_pylist()])
            index, rows = words.indices.to_numpy(), split.offsets.to_numpy()
            n, score = (np.array([x[i] for x in found])[index] if len(index) else np.zeros(0) for i in (0, 1))
            n, score = (np.add.reduceat(values, rows[:-1] - rows[0]) for values in (n, score))
            # Runs of spaces can form pieces of their own.
            for i in np.flatnonzero(pc.match_substring_regex(part, f"^ |  |{SPACE}").to_numpy(zero_copy_only=False)):
                found = self._of(SEGMENT.findall(SPACE + part[i].as_py().replace(" ", SPACE)))
                n[i], score[i] = sum(x[0] for x in found), sum(x[1] for x in found)
            empty = pc.equal(part, "").to_numpy(zero_copy_only=False)
            n[empty], score[empty] = 0, 0.0
            counts.append(n.astype(np.int64))
            scores.append(score.astype(float))
        return np.concatenate(counts), np.concatenate(scores)


@lru_cache(maxsize=2)
def _counter(path: str) -> Counter:
    return Counter(read_vocabulary(path))


def token_count(text: Column, model_path: str) -> Column:
    """Struct of ``n_tokens`` and ``score``."""

    @F.arrow_udf("struct<n_tokens long, score double>")
    def counted(texts: pa.Array) -> pa.Array:
        n, score = _counter(model_path)(texts)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(score)], ["n_tokens", "score"])

    return counted(text)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of its tokens and the score of that cut."""
    return docs.select("doc_id", token_count(F.col("text"), model_path).alias("found")).select("doc_id", "found.n_tokens", "found.score")
