"""Approval counts kept current while reviews stream in.

Reviews arrive in fetch order. Each approving ``review_id`` is counted once
per PR (a re-fetched review is a duplicate), whatever its lateness: the
de-duplication and the per-PR counts live in Spark's state store, keyed by
the review and by the PR, so a micro-batch touches only its own keys. Each
micro-batch upserts the changed counts into a table keyed by
``(repo_id, pr_number)``.

Whether the reviews could be fetched comes from ``review_fetches`` as it
stands; ``current_approvals`` combines the two into the batch result of
``count_approvals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergewatch.operators.reviews import PR_KEY, review_fetch_status
from mergewatch.streaming.upsert import UpsertTable


def approval_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, PR_KEY)


def start_review_approvals(
    review_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream: approvals de-duplicated by review, counted per PR, upserted."""
    spark = review_stream.sparkSession
    table = approval_counts_table(spark, table_path)
    counts = (
        review_stream.filter(F.col("state") == "APPROVED")
        .select(*PR_KEY, "review_id")
        .dropDuplicates([*PR_KEY, "review_id"])
        .groupBy(*PR_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_approvals(spark: SparkSession, review_fetches: DataFrame, table_path: str) -> DataFrame:
    """``repo_id, pr_number, approvers`` as of the reviews streamed so far."""
    counts = approval_counts_table(spark, table_path).current()
    fetched = review_fetch_status(review_fetches)
    if counts is None:
        counts = spark.createDataFrame([], "repo_id bigint, pr_number bigint, n bigint")
    return fetched.join(counts, PR_KEY, "left").select(
        *PR_KEY,
        F.when(F.col("fetched"), F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("approvers"),
    )
