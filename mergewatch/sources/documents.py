"""Repository documents on storage: the JSON folder layout and the Parquet archive.

Layout: one JSON document per repository at ``<root>/org=<org>/repo=<repo>/``.
Folder names are Spark partition values, so names such as ``.github``,
``_config`` or ``007`` survive (a bare file named ``.github.json`` would be
skipped as hidden, and ``007`` would be inferred as a number; the read schema
declares both folder columns as strings, so nothing is inferred).

* Null fields are written out, not omitted.
* Timestamps are written with microseconds, so they read back equal.
* Rewriting an organisation replaces all its documents and leaves other
  organisations alone. One Spark job writes any number of organisations. The file
  of a repository renamed or gone since the last run becomes empty, and an empty
  file reads as no document.
* Folders that hold a plain ``<org>/<repo>.json`` for each repository can be
  read too (``plain_files``), through a data source that finds names starting with
  ``.`` or ``_`` as well.
* Reading uses the fixed schema. An ill-typed field is null and costs nothing
  else; a truncated file gives no row. In strict mode both fail the read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from mergewatch.schemas import DOCUMENT_BODY, DOCUMENT_FILE, FACT_COLUMNS, FACT_ELEMENT
from mergewatch.session import materialize, session_conf
from mergewatch.sources.crawl_files import CrawlFiles

# Timestamps are written with microseconds and an explicit zone; whole seconds are read as well.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_TIMESTAMP_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# The archive table of documents written by earlier crawls.
DOCUMENT_ARCHIVE = T.StructType(
    [
        T.StructField("org", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("pull_requests", T.ArrayType(FACT_ELEMENT)),
    ]
)

_ORG_NAME = re.compile(r"[A-Za-z0-9._-]+")


def read_document_archive(spark: SparkSession, root: str) -> DataFrame:
    """The ``repo_documents`` archive table, read with the fixed schema."""
    return spark.read.schema(DOCUMENT_ARCHIVE).parquet(f"{root.rstrip('/')}/repo_documents.parquet")


def write_documents(documents: DataFrame, root: str) -> list[str]:
    """Write each ``(org, repo, pull_requests)`` row as one JSON file; returns the orgs written.

    Two documents for one repository are refused. The rows are read more than
    once, so pass stored ones.
    """
    documents = documents.select("org", "repo", "pull_requests")
    repeated = documents.groupBy("org", "repo").count().filter("count > 1").first()
    if repeated:
        raise ValueError(f"{repeated['count']} documents for {repeated.org}/{repeated.repo}; one file can hold one")
    orgs = _orgs(documents)
    gone = _vanished(documents, root, orgs)
    options = {"ignoreNullFields": False, "timestampFormat": JSON_TIMESTAMP_FORMAT}
    _replacing(documents).options(**options).json(root)
    _replacing(gone).text(root)
    return orgs


def write_fact_documents(facts: DataFrame, root: str) -> list[str]:
    """Write one JSON document per ``(org_name, repo_name)`` of PR fact rows; returns the orgs written.

    The same documents as ``write_documents(nest_by_repo(facts), root)``
    (elements in ascending ``pr_id``, null fields written out), but a
    repository's facts are never gathered into one row: each element is
    rendered as one line of JSON text, and the lines of a repository are
    sorted and streamed into its file by the task that writes it, so a
    repository holding a large share of all PRs costs disk and time in one
    task, not memory. The same sort tells the first and last element, which carry
    the text around them. Files are named ``part-*.txt`` (Spark's text writer) and
    hold one JSON object each. Pass stored ``facts``.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    rows = facts.select(
        F.col("org_name").alias("org"),
        F.col("repo_name").alias("repo"),
        "pr_id",
        F.to_json(F.struct(*[F.col(c) for c in FACT_COLUMNS]), options).alias("json"),
    )
    elements = Window.partitionBy("org", "repo").orderBy("pr_id")
    opening = F.when(F.row_number().over(elements) == 1, '{"pull_requests":[').otherwise(",")
    closing = F.when(F.lead(F.lit(True)).over(elements).isNull(), "]}").otherwise("")
    orgs = _orgs(rows)
    gone = _vanished(rows, root, orgs)
    _replacing(rows.select("org", "repo", F.concat(opening, "json", closing).alias("value"))).text(root)
    _replacing(gone).text(root)
    return orgs


def _orgs(rows: DataFrame) -> list[str]:
    return [_checked(row.org) for row in rows.select("org").distinct().toLocalIterator()]


def _replacing(rows: DataFrame) -> DataFrameWriter:
    """A writer that replaces the folders of the repositories in ``rows`` and no others."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("org", "repo")


def _vanished(documents: DataFrame, root: str, orgs: list[str]) -> DataFrame:
    """An empty line for each repository of ``orgs`` that has a folder under ``root`` but no document any more."""
    spark = documents.sparkSession
    # Folder names are taken as text, so that "007" stays as it is. Only names are read, no contents.
    with session_conf(spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        try:
            there = spark.read.format("binaryFile").load(root)
        except AnalysisException:  # nothing was written there yet
            there = None
    if there is None or not {"org", "repo"} <= set(there.columns):
        return spark.createDataFrame([], "org string, repo string, value string")
    folders = there.filter(F.col("org").isin(orgs)).select("org", "repo").distinct()
    gone = folders.join(documents.select("org", "repo").distinct(), ["org", "repo"], "left_anti")
    # The folders change while documents are written.
    return materialize(gone.withColumn("value", F.lit("")))


def _checked(org: str) -> str:
    # Organisation logins are letters, digits, '.', '_' and '-', which need no
    # escaping in a folder name; anything else is refused.
    if not org or not _ORG_NAME.fullmatch(org):
        raise ValueError(f"unexpected organisation name {org!r}")
    return org


def _org_folder(root: str, org: str) -> str:
    return f"{root.rstrip('/')}/org={_checked(org)}"


def read_documents(
    spark: SparkSession, root: str, org: str | None = None, strict: bool = False, plain_files: bool = False
) -> DataFrame:
    """Documents under ``root`` as ``pull_requests, org, repo`` rows, one per file.

    With ``org``, only that organisation's folder is listed and read. With
    ``plain_files`` they are ``<org>/<repo>.json`` instead of partition folders.
    """
    fields = DOCUMENT_BODY if plain_files else DOCUMENT_FILE
    schema = fields if strict else T.StructType([*fields.fields, T.StructField("_unread", T.StringType())])
    options = {
        "timestampFormat": JSON_TIMESTAMP_READ_FORMAT,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "columnNameOfCorruptRecord": "_unread",
    }
    if plain_files:
        spark.dataSource.register(CrawlFiles)
        reader = spark.read.format(CrawlFiles.name())
        files = (reader if org is None else reader.option("org", _checked(org))).load(root)
        docs = files.select(F.from_json("content", schema, options).alias("document"), "org", "repo").select("document.*", "org", "repo")
    else:
        reader = spark.read.schema(schema).options(**options, multiLine=True, pathGlobFilter="*.{json,txt}")
        docs = reader.option("basePath", root).json(root if org is None else _org_folder(root, org))
    if strict:
        return docs
    return docs.filter(F.col("_unread").isNull() | F.col("pull_requests").isNotNull()).drop("_unread")
