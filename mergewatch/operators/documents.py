"""Repository documents: one nested row per repository holding its PR facts.

A document is ``(org, repo, pull_requests)`` where ``pull_requests`` is an
array of the twelve-field fact struct. Documents are the crawler's exchange
format (one JSON file per repository); the archive table ``repo_documents``
adds ``written_at``. Flattening is a generator (``inline`` / ``posexplode``)
with no shuffle.

Nesting is the one place where a repository's facts meet in one row. That is
what the one-file-per-repository format is; the audit report itself never
goes through documents, so it has no such bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergewatch.schemas import FACT_COLUMNS


def flatten_documents(documents: DataFrame) -> DataFrame:
    """One row per array element, the twelve fields as columns; null or empty arrays give none."""
    return documents.select(F.inline("pull_requests")).select(*FACT_COLUMNS)


def flatten_with_position(documents: DataFrame, keep: tuple[str, ...] = ("org", "repo")) -> DataFrame:
    """``keep`` columns, ``pos`` (1-based position in the array) and the twelve fields."""
    return documents.select(
        *keep, F.posexplode("pull_requests").alias("_pos", "_e")
    ).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        *[F.col("_e")[c].alias(c) for c in FACT_COLUMNS],
    )


def nest_by_repo(facts: DataFrame) -> DataFrame:
    """One document per (org_name, repo_name) with facts: ``org, repo, pull_requests``.

    Elements are in ascending ``pr_id`` order. ``collect_list`` is combined
    map-side; the sort happens once per document.
    """
    element = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    return (
        facts.groupBy(F.col("org_name").alias("org"), F.col("repo_name").alias("repo"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("pr_id").alias("k"), element.alias("e")))).alias("_items"))
        .select("org", "repo", F.transform("_items", lambda x: x["e"]).alias("pull_requests"))
    )


def _non_null_elements(documents: DataFrame) -> DataFrame:
    return (
        documents.select("org", "repo", "written_at", F.explode("pull_requests").alias("e"))
        .filter(F.col("e.pr_id").isNotNull())
        .select("org", "repo", "written_at", "e.*")
    )


def merge_documents_by_pr(documents: DataFrame) -> DataFrame:
    """The current row of each PR over all documents: the latest-written document wins.

    Ties on ``written_at`` go to the greater ``repo``. Equivalent to applying
    the documents one at a time in ``written_at`` order as upserts on ``pr_id``.
    """
    window = Window.partitionBy("pr_id").orderBy(F.col("written_at").desc(), F.col("repo").desc())
    return (
        _non_null_elements(documents)
        .withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .select(*FACT_COLUMNS, F.col("repo").alias("source_repo"), "written_at")
    )


def document_pr_conflicts(documents: DataFrame) -> DataFrame:
    """PRs held by two or more documents: how many, which repos, and whether all copies agree.

    ``same`` compares all twelve fields with nulls equal to nulls (grouping
    semantics of a distinct count over the struct). The collected repository
    names are per PR, so a group holds only the few documents sharing a PR.
    """
    element = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    return (
        _non_null_elements(documents)
        .groupBy("pr_id")
        .agg(
            F.countDistinct("org", "repo").alias("documents"),
            F.array_sort(F.collect_set("repo")).alias("repos"),
            (F.countDistinct(element) == 1).alias("same"),
        )
        .filter(F.col("documents") >= 2)
    )


def element_problem() -> Column:
    """Name of the first missing required field of a document element, else NULL."""
    return (
        F.when(F.col("pr_id").isNull(), F.lit("missing_pr_id"))
        .when(F.col("repo_id").isNull(), F.lit("missing_repo_id"))
        .when(F.col("merged_at").isNull(), F.lit("missing_merged_at"))
    )


def classify_elements(documents: DataFrame) -> DataFrame:
    """Every element with its document's org and repo and its ``problem`` (NULL when valid)."""
    return (
        documents.select("org", "repo", F.inline("pull_requests"))
        .withColumn("problem", element_problem())
    )


def invalid_elements(documents: DataFrame) -> DataFrame:
    """Elements lacking an id, a repository or a merge time: ``org, repo, pr_id, problem``."""
    return classify_elements(documents).filter(F.col("problem").isNotNull()).select(
        "org", "repo", "pr_id", "problem"
    )


def valid_elements(documents: DataFrame) -> DataFrame:
    """Elements that continue to the report, unchanged (the twelve fields)."""
    return classify_elements(documents).filter(F.col("problem").isNull()).select(*FACT_COLUMNS)
