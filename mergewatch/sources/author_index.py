"""Finding people in a stored report without reading every file of it.

``index_authors`` stores, inside the report's own folder, which files hold which
author. The name of that folder starts with ``_``, so readers of the report skip
it, and replacing the report removes it: an index never outlives its files.

``lookup_authors`` reads the index for the names asked about and then only the
files it names. How the report is spread over files changes the cost of a lookup,
never its result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewatch.plans.facts import COMPLIANCE_REPORT_SQL
from mergewatch.schemas import REPORT_COLUMNS, REPORT_ROW


def _index_path(report_path: str) -> str:
    return f"{report_path.rstrip('/')}/_authors/files"


def index_authors(spark: SparkSession, report_path: str) -> None:
    """Store which files of the report hold which author; reads only that column.

    The index is sorted by login, so a lookup skips most of its row groups.
    """
    held = spark.read.schema(REPORT_ROW).parquet(report_path).filter(F.col("author").isNotNull())
    files = held.select(F.lower("author").alias("login"), "author", F.col("_metadata.file_name").alias("file")).distinct()
    files.orderBy("login", "file").write.mode("overwrite").parquet(_index_path(report_path))


def lookup_authors(spark: SparkSession, report_path: str, names: Iterable[str]) -> DataFrame:
    """Report rows of each name, as ``asked`` and the report's columns; a name without rows gives one row of nulls.

    A name is a whole login, compared ignoring case; white space counts. What
    reaches the driver are the names found and the files and spellings they occur in.
    """
    logins = {name: name.lower() for name in names}
    wanted = F.col("login").isin(sorted(set(logins.values())))
    found = spark.read.parquet(_index_path(report_path)).filter(wanted).agg(
        F.collect_set("login").alias("logins"), F.collect_set("author").alias("authors"), F.collect_set("file").alias("files")
    ).first()

    asked = spark.createDataFrame(list(logins.items()), "asked string, _login string")
    rows = spark.read.schema(REPORT_ROW).parquet(report_path).filter(
        F.col("_metadata.file_name").isin(found.files) & F.col("author").isin(found.authors)
    )
    hits = rows.join(F.broadcast(asked), F.lower("author") == F.col("_login")).select("asked", *REPORT_COLUMNS)
    unknown = asked.filter(~F.col("_login").isin(found.logins)).select("asked")
    return hits.unionByName(unknown, allowMissingColumns=True)


# The result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

LOOKUP_AUTHORS_SQL = f"""
SELECT asked, r.*
FROM (VALUES ('dev-kaka'), ('DEV-RIKA'), ('dev-luka'), (' dev-moka'), ('nobody-here')) names(asked)
LEFT JOIN ({COMPLIANCE_REPORT_SQL}) r ON lower(r.author) = lower(asked)
"""
