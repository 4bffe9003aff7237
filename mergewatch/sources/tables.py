"""Reading the landed crawl tables.

A crawl lands one Parquet dataset per table under a root folder:
``repositories``, ``pull_requests``, ``pr_reviews``, ``review_fetches``,
``commit_statuses`` (the crawl of one set of organisations),
``repo_documents`` (archived per-repository documents) and ``api_responses``
(raw API pages). Readers are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan, so a job reads only what it uses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CRAWL_TABLES = ("repositories", "pull_requests", "pr_reviews", "review_fetches", "commit_statuses")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a lazy DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Crawl(NamedTuple):
    """The five tables of one crawl."""

    repositories: DataFrame
    pull_requests: DataFrame
    pr_reviews: DataFrame
    review_fetches: DataFrame
    commit_statuses: DataFrame


def read_crawl(spark: SparkSession, root: str) -> Crawl:
    return Crawl(*(read_table(spark, root, name) for name in CRAWL_TABLES))
