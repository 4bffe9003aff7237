"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model counts runs of one to three characters per language, hashed into a
fixed number of columns. Its table of log probabilities goes to every task,
which scores each whole text as a sparse row of counts times that table.

The counts come from a sample of at most about ``SAMPLE`` texts of each
language, chosen by a hash of the id, so the table can be learned from a corpus
of any size; of its labels the ``LANGUAGES`` most frequent are learned. A null text, or one without a letter, is ``und`` with score 0, and
so is every text if nothing was learned. Repeated rows get the same answer.

The best of the learned languages can still be a wrong one. ``fit`` tells how much
better it explains a text than equally likely n-grams do. N-grams of another
language hit columns at random, and explain the text worse than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = 1 << 15
SAMPLE = 5_000
LANGUAGES = 500
UNDETERMINED = "und"
#: Held-out texts of learned languages had a fit of 2.7 or more, half of those in a related language less than 1.5, other scripts less than 0.
MIN_FIT = 1.5
#: Characters of a text that are hashed at once.
CHUNK = 1 << 20

_LETTER = re.compile(r"[^\W\d_]")
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


class Model(NamedTuple):
    languages: tuple[str, ...]
    priors: np.ndarray
    #: Log probability of each column (rows) in each language (columns).
    log_p: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """How often each column occurs in ``text``: its 1-, 2- and 3-grams in lower case, ASCII non-letters as spaces."""
    counts = np.zeros(COLUMNS, np.int64)
    text = text.lower()
    for at in range(0, len(text), CHUNK):
        # Two characters more, for the n-grams that start in this chunk and end in the next.
        codes = np.frombuffer(text[at : at + CHUNK + 2].encode("utf-32-le", "replace"), np.uint32)
        letters = (codes >= 128) | ((codes >= ord("a")) & (codes <= ord("z")))
        codes = np.where(letters, codes, np.uint32(ord(" ")))
        value = np.zeros(len(codes) + 1, np.uint32)
        for size, multiplier in enumerate(_MULTIPLIERS[: len(codes)]):
            value = value[:-1] + codes[size:] * np.uint32(multiplier)
            own = value[:CHUNK]
            mixed = (own ^ (own >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(17), minlength=COLUMNS)
    return counts


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model:
    """The model of the rows of ``labelled`` that have a text and a language."""
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).filter("text is not null and lang is not null")
    labels = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    sizes = {row.lang: row["count"] for row in labels.collect()}
    if not sizes:
        return Model((), np.zeros(0), np.zeros((COLUMNS, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.filter(F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
                ["lang", "column", "n"],
            )

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, column int, n long")
    table = counted.groupBy("lang", "column").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sizes))
    counts = np.ones((COLUMNS, len(languages)))  # one more of each, so that nothing is impossible
    counts[table["column"].to_numpy(), np.searchsorted(languages, table["lang"].to_numpy(str)) if len(table) else []] += table["n"]
    total = np.array([sizes[lang] for lang in languages], float)
    return Model(languages, np.log(total / total.sum()), np.log(counts / counts.sum(axis=0)))


def predict(text: str | None, model: Model) -> tuple[str, float, float]:
    """Language, its probability among the learned ones, and how well it fits (per n-gram, in nats above equal chances)."""
    if text is None or not model.languages or not _LETTER.search(text):
        return UNDETERMINED, 0.0, 0.0
    counts = ngram_counts(text)
    seen = np.flatnonzero(counts)
    likelihoods = counts[seen] @ model.log_p[seen]
    scores = model.priors + likelihoods
    best = int(scores.argmax())
    fit = likelihoods[best] / counts[seen].sum() + np.log(COLUMNS)
    return model.languages[best], float(1 / np.exp(scores - scores[best]).sum()), float(fit)


def language_of(text: Column, model: Model) -> Column:
    """Struct of ``lang``, ``score`` and ``fit`` (see ``predict``)."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double, fit double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [predict(value.as_py(), shared.value) for value in texts]
        columns = zip(*found, strict=True) if found else ((), (), ())
        kinds = (pa.string(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), ["lang", "score", "fit"])

    return identified(text)


def in_fold(id_col: str, folds: int = 5) -> Column:
    """Whether a row belongs to the share that is held out, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Per document its predicted language; a fifth of the documents is held out of the model."""
    held_out = in_fold("doc_id")
    model = learn(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(docs: DataFrame, min_fit: float = MIN_FIT) -> DataFrame:
    """``docs`` without the texts in no learned language; without labels to learn from, all that have a letter stay."""
    model = learn(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), model)
    return docs.filter((found["lang"] != UNDETERMINED) & (found["fit"] > min_fit))
