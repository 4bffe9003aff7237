"""Archived repository documents ingested as they arrive, upserted by PR.

Each micro-batch of documents is flattened to its elements (null ``pr_id``
dropped), tagged with the document's ``repo`` and ``written_at`` and applied
to a table keyed by ``pr_id``. The winner per PR is decided by the rows' own
``(written_at, source_repo)``, so the order of arrival does not matter and a
document delivered twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergewatch.schemas import FACT_COLUMNS
from mergewatch.streaming.upsert import UpsertTable


def documents_by_pr_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["pr_id"], ["written_at", "source_repo"])


def document_elements(documents: DataFrame) -> DataFrame:
    """Elements with a ``pr_id``, as the twelve fields plus ``source_repo`` and ``written_at``."""
    return (
        documents.select("repo", "written_at", F.explode("pull_requests").alias("e"))
        .filter(F.col("e.pr_id").isNotNull())
        .select(*[F.col("e")[c].alias(c) for c in FACT_COLUMNS], F.col("repo").alias("source_repo"), "written_at")
    )


def start_document_ingest(
    document_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    table = documents_by_pr_table(document_stream.sparkSession, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    writer = (
        document_elements(document_stream)
        .writeStream.outputMode("append")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
