"""Which list pages a crawl may use, decided while its responses arrive in any order.

A page counts only if no earlier page of its list failed or was empty, and that
page may arrive later. So nothing is decided for good before the end: responses are
stored as they come, and beside them a small table keeps, for each list, the first
stopping page seen so far. The usable pages at any time are the stored ones before
their list's stop. The order of arrival, the size of the batches and restarts do not
matter, because a minimum does not depend on them.

Each body is parsed once, in the batch it arrives in. A batch that is run again
after a failure replaces what it had stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergewatch.sources import payloads
from mergewatch.streaming.upsert import UpsertTable


def _stops_table(spark: SparkSession, path: str) -> UpsertTable:
    # The greatest order wins, which is the smallest page.
    return UpsertTable(spark, f"{path.rstrip('/')}/stops", payloads.LIST_KEY, ["earliness"])


def start_valid_pages(response_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the responses of the stream and their lists' stops under ``path``."""
    stops = _stops_table(response_stream.sparkSession, path)

    def store(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path.rstrip('/')}/responses/batch={int(batch_id)}"
        batch.distinct().write.mode("overwrite").parquet(folder)
        lists = payloads.list_pages(batch.sparkSession.read.schema(batch.schema).parquet(folder))
        usable = payloads.is_usable_list_page(F.col("http_status"), F.col("body"))
        found = payloads.list_stops(lists, usable).filter(F.col("_stop").isNotNull())
        stops.apply(found.withColumn("earliness", -F.col("_stop")), batch_id)

    writer = response_stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_valid_pages(spark: SparkSession, path: str) -> DataFrame:
    """What ``payloads.valid_pages`` gives for all responses that have arrived."""
    rows = spark.read.parquet(f"{path.rstrip('/')}/responses").drop("batch").distinct()
    others = rows.filter(~F.coalesce(F.col("endpoint").isin(*payloads.LIST_ENDPOINTS), F.lit(False)))
    stops = _stops_table(spark, path).current().drop("earliness")
    return payloads.pages_before_stop(payloads.list_pages(rows), stops).unionByName(others)
