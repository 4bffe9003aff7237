"""Exact deduplication that splits frequent texts from the rest.

Texts are equal if they are the same after all ASCII white space is removed. A
text that makes up a large part of the corpus would fill one task of a plain
shuffle, so frequent digests are found first (Misra-Gries counters in every
task, then added up) and their winners, a bounded number, are broadcast. Rows
with those digests are decided where they are read. The others are shuffled by
digest; none of them has more than ``2 / COUNTERS`` of all rows.

Null counts as empty text. Of equal texts the row with the longest original
stays (in characters), then the smallest id; null ids come last, and of rows
that repeat both, one stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergewatch.llm.texts import ASCII_SPACE, keep_chosen, stored, text_hash, text_or_empty

#: Digests counted at once in a task; also the most that can be frequent, and so be broadcast.
COUNTERS = 1000


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, digest of the text without white space, length, and what tells rows apart."""
    text = text_or_empty(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(F.regexp_replace(text, ASCII_SPACE + "+", ""), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        text_hash(text_col).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    )


def shrink(counts: Counter, size: int) -> Counter:
    """At most ``size`` counters: the next largest count is taken from all."""
    if len(counts) <= size:
        return counts
    least = sorted(counts.values(), reverse=True)[size]
    return Counter({key: n - least for key, n in counts.items() if n > least})


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests of at least ``2 / (counters + 1)`` of all rows, and at most ``counters + 1`` digests.

    A task's counter falls short of the true count by at most its rows divided
    by ``counters + 1``. So all counters of a digest together fall short by at
    most the same share of all rows, which is the bound they are held to.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            values = pc.value_counts(batch.column(0))
            counts.update(dict(zip(values.field(0).to_pylist(), values.field(1).to_pylist(), strict=True)))
            counts = shrink(counts, counters)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        )

    found = rows.select("digest").mapInArrow(count, "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") * (counters + 1) >= rows.count()).select("digest")


def decide(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash``."""
    rows = stored(digests(docs, id_col, text_col), "digests")
    frequent = stored(frequent_digests(rows, counters), "frequent-digests")
    order = [-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")]
    rank = F.struct(*[value.alias(name) for name, value in zip(("length", "no_id", "id", "row"), order, strict=True)])
    winners = stored(
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.min(rank).alias("best"), F.count("*").alias("group_size")),
        "frequent-winners",
    )
    marked = rows.join(F.broadcast(winners), "digest", "left")
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest", "text_hash"]
    frequent_rows = marked.filter(F.col("best").isNotNull()).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest", "text_hash"
    )
    same = Window.partitionBy("digest")
    first = same.orderBy(*order)
    others = (
        rows.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("keep_id", F.first("doc_id").over(first))
        .withColumn("kept", F.row_number().over(first) == 1)
        .withColumn("group_size", F.count("*").over(same))
    )
    return frequent_rows.unionByName(others.select(columns))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat another's text."""
    return keep_chosen(docs, stored(decide(docs, id_col, text_col), "dedup"), id_col, text_col)
