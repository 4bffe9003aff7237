"""Failed API requests reported continuously while a crawl's responses are stored.

Responses stream in fetch order; failures (HTTP status other than 200) are
de-duplicated on the full request key plus ``fetched_at`` (a re-stored copy
counts once) and appended to a Parquet folder. The file sink and the query's
checkpoint together make each micro-batch land exactly once, so a restart
neither repeats nor skips a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mergewatch.schemas import RESPONSE_KEY


def start_fetch_failures(
    response_stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    failures = (
        response_stream.filter(F.col("http_status") != 200)
        .select(*RESPONSE_KEY, "http_status", "fetched_at")
        .dropDuplicates([*RESPONSE_KEY, "fetched_at"])
    )
    writer = (
        failures.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
