"""Helpers shared by the text operators: stored intermediates and row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.session import scratch_path

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    It is computed once however often it is read, a lost executor does not
    force a new computation, and Spark knows its true size when it joins it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def text_hash(column: str = "text") -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text_or_empty(column))


def keep_chosen(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` has one row per row of ``docs``: ``doc_id``, ``text_hash``
    and ``kept``. Only the ids of dropped rows are joined, so a small set of
    them is broadcast (Spark checks its stored size) and the texts then are not
    shuffled. Of rows that repeat both id and text, one stays.
    """
    key = ["doc_id", "text_hash"]
    marks = decisions.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "kept")
    dropped = stored(marks.filter(~F.col("kept")).select("_id", "_hash"), "dropped")
    same = docs[id_col].eqNullSafe(dropped["_id"]) & (text_hash(text_col) == dropped["_hash"])
    kept = docs.join(dropped, same, "left_anti")
    repeated = stored(
        decisions.filter("kept")
        .select(*key)
        .join(dropped, F.col("doc_id").eqNullSafe(dropped["_id"]) & (F.col("text_hash") == dropped["_hash"]), "left_semi"),
        "repeated",
    )
    if repeated.isEmpty():
        return kept
    same = docs[id_col].eqNullSafe(repeated["doc_id"]) & (text_hash(text_col) == repeated["text_hash"])
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
