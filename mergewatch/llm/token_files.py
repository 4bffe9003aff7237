"""Tokenized corpora as Parquet files of id lists.

A corpus is written in ascending document order, one row per document: its ids
as a list column, beside the number of ids and their place in the corpus. Ids
are dictionary- or delta-encoded, row groups have a chosen size, and the files
carry page indexes. A reader can therefore fetch the counts alone, or the ids
of a range of documents, and skips everything else.

Null and empty texts are written with the end id only. Rows with equal ids
follow each other; null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergewatch.llm.texts import text_hash
from mergewatch.llm.words import PartEncoder, WordTokens

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


@lru_cache(maxsize=2)
def _words(path: str, attached_space: bool) -> WordTokens:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return WordTokens(PartEncoder(tokenizer, attached_space), attached_space)


def encoded(texts: pa.Array, path: str, attached_space: bool, end_id: int = END_ID):
    """For each slice of ``texts``: all ids with ``end_id`` after each text, and where each text starts (one more at the end)."""
    for n, ids, counts in _words(path, attached_space)(texts):
        ends = np.cumsum(counts)
        starts = np.concatenate([[0], ends + np.arange(1, n + 1)])
        yield np.insert(ids, ends, end_id).astype(np.int32), starts


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    attached_space: bool,
    end_id: int = END_ID,
    encoding: str = "dictionary",
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Write the ids of ``docs`` (doc_id, text) to the new folder ``path``.

    ``encoding`` is ``dictionary`` or ``delta``. Each file holds one range of
    document ids; ``file`` numbers them in order, and ``start_in_file`` counts
    the ids before a document within it.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding is dictionary or delta, not {encoding}")
    ordered = docs.select("doc_id", "text", text_hash().alias("text_hash")).repartitionByRange("doc_id", "text_hash")
    ordered = ordered.sortWithinPartitions("doc_id", "text_hash")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for ids, starts in encoded(batch.column(1), tokenizer_path, attached_space, end_id):
                rows = pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids))
                columns = [
                    batch.column(0).slice(at, len(rows)),
                    pa.array(np.full(len(rows), file, np.int32)),
                    pa.array(before + starts[:-1]),
                    pa.array(np.diff(starts)),
                    rows,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "start_in_file", "n_tokens", "ids"])
                at, before = at + len(rows), before + len(ids)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, file int, start_in_file long, n_tokens long, ids array<int>"
    options = {
        "parquet.enable.dictionary": str(encoding == "dictionary").lower(),
        "parquet.writer.version": "v2",  # without a dictionary, integers are delta-encoded
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.size": str(PAGE_BYTES),
        "compression": "zstd",
    }
    ordered.select("doc_id", "text").mapInArrow(place, schema).write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before."""
    rows = spark.read.parquet(path)
    # One row for each file, so that one task can add them up.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = totals.select("file", before.alias("before"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of ids as little-endian 32-bit numbers."""

    @F.arrow_udf("long")
    def checksum(rows: pa.Array) -> pa.Array:
        values, starts = rows.flatten().to_numpy().astype("<i4", copy=False), rows.offsets.to_numpy() - rows.offsets[0].as_py()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.int64())

    return checksum(ids)
