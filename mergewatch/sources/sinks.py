"""Writing reports.

The report is stored as Parquet at a path the caller chooses, replacing what
was there; one organisation's report never touches another's path. Rows are
written in report order (latest merge first): the global sort range-partitions
by ``merged_at``, so each task writes one ordered slice and no single task
handles the whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mergewatch.plans.facts import newest_first
from mergewatch.session import session_conf

# Microsecond timestamps carry min/max statistics in Parquet (the default
# INT96 encoding does not), so date-window reads of a stored report skip row
# groups; with the rows in merged_at order, most of them.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the report as Parquet, newest merge first."""
    with session_conf(report.sparkSession, _WRITE_SETTINGS):
        newest_first(report).write.mode("overwrite").parquet(path)
