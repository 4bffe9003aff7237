"""The audit itself: one fact row per merged pull request, then the report.

``build_pr_facts`` answers, for every merged PR: which repository and
organisation, who authored it, when it merged, how many approving reviews it
had (NULL if the reviews could not be fetched) and whether its head commit had
checks and whether they passed. ``compliance_report`` adds the two verdicts.

Plan shape (all lazy, one plan): the current listing of each PR (partial
top-1 per ``pr_id`` before the shuffle), the repository lookup (size-checked
broadcast, salted beyond the bound), then two left joins keyed on the PR and on
the head commit. The approval counts and check flags are aggregated *before*
they are joined, so both joins are many-to-one and never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.filters import repo_contains
from mergewatch.functions.verdicts import with_verdicts
from mergewatch.operators.joins import lookup_join
from mergewatch.operators.listings import (
    CURRENT_LISTINGS_SQL,
    MERGED_PULLS_SQL,
    merged_listings,
    repository_dimension,
)
from mergewatch.operators.reviews import APPROVALS_IN_FORCE_SQL, COUNT_APPROVALS_SQL, count_approvals
from mergewatch.operators.statuses import COMMIT_CHECK_FLAGS_SQL, commit_check_flags
from mergewatch.schemas import FACT_COLUMNS, REPORT_COLUMNS
from mergewatch.sources.tables import Crawl


def _audited_repos(repositories: DataFrame, org: str | None, repo: str | None) -> DataFrame:
    repos = repository_dimension(repositories)
    if org is not None:
        repos = repos.filter(F.col("org_name") == org)
    if repo:
        repos = repos.filter(repo_contains(repo))
    return repos


def _restrict_to_repos(ids: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The rows of the given repositories. The range of ids reaches the Parquet scans, which skip row groups outside it."""
    low, high = ids.agg(F.min("repo_id"), F.max("repo_id")).first()
    within = F.col("repo_id").between(low, high)
    return [lookup_join(t.filter(within), ids, ["repo_id"], "left_semi", spread=["repo_id", "fetched_at"]) for t in tables]


def approved_merges(crawl: Crawl, org: str | None = None, repo: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Every merged PR of a known repository with its approval count and ``head_sha``, and the status rows to look that up in.

    With ``org``, only that organisation's repositories (``org_name`` exactly as
    requested) are audited; with ``repo``, only those whose name contains it
    (ignoring case). The listing, review and status tables are then cut to
    these repositories in the scan, before anything is shuffled.
    """
    repos = _audited_repos(crawl.repositories, org, repo)
    reviews, fetches, statuses = crawl.pr_reviews, crawl.review_fetches, crawl.commit_statuses
    pulls = crawl.pull_requests
    if org is not None or repo:
        pulls, reviews, fetches, statuses = _restrict_to_repos(
            repos.select("repo_id"), pulls, reviews, fetches, statuses
        )

    merged = merged_listings(pulls).select(
        "pr_id",
        "repo_id",
        F.col("number").alias("pr_number"),
        "title",
        F.col("author_login").alias("author"),
        "merged_at",
        "head_sha",
    )
    facts = lookup_join(merged, repos, ["repo_id"])
    return join_approvals(facts, count_approvals(reviews, fetches)), statuses


def build_pr_facts(crawl: Crawl, org: str | None = None, repo: str | None = None) -> DataFrame:
    """The twelve fact columns for every merged PR of a known repository (see ``approved_merges`` for the options)."""
    merges, statuses = approved_merges(crawl, org, repo)
    return join_commit_status(merges, commit_check_flags(statuses)).select(*FACT_COLUMNS)


def join_approvals(prs: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach ``approvers`` by ``(repo_id, pr_number)``; PRs without a count keep NULL.

    ``counts`` has one row per PR (``count_approvals``), so the join never
    multiplies rows. Both sides end up hash-partitioned on the PR key.
    """
    return prs.join(counts, ["repo_id", "pr_number"], "left")


def join_commit_status(prs: DataFrame, flags: DataFrame) -> DataFrame:
    """Attach ``has_checks`` and ``CHECKS_PASSED`` of each PR's head commit.

    Matched on ``(repo_id, head_sha)``; a PR whose head commit has no status
    row is treated as a failed fetch (no checks, ``'false'``). PRs sharing a
    head commit each get its flags.
    """
    marked = flags.withColumnRenamed("sha", "head_sha").withColumn("_status_found", F.lit(True))
    found = F.col("_status_found").isNotNull()
    joined = prs.join(marked, ["repo_id", "head_sha"], "left")
    return joined.withColumn(
        "has_checks", F.when(found, F.col("has_checks")).otherwise(F.lit(False))
    ).withColumn(
        "CHECKS_PASSED", F.when(found, F.col("CHECKS_PASSED")).otherwise(F.lit("false"))
    ).drop("_status_found")


def compliance_report(crawl: Crawl, org: str | None = None, repo: str | None = None) -> DataFrame:
    """All 14 report columns, unordered (see ``newest_first``)."""
    return with_verdicts(build_pr_facts(crawl, org, repo)).select(*REPORT_COLUMNS)


def newest_first(report: DataFrame) -> DataFrame:
    """Latest merge first, PRs without a merge time last.

    A global sort: Spark samples ``merged_at`` and range-partitions, so every
    task sorts one slice and the output files are in order.
    """
    return report.orderBy(F.col("merged_at").desc_nulls_last(), F.col("pr_id").asc())


def latest_merges(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent merges, newest first; planned as a top-k, not a full sort."""
    return newest_first(report).limit(n)


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

BUILD_PR_FACTS_SQL = f"""
WITH merged AS (
  SELECT pr_id, repo_id, number AS pr_number, title, author_login AS author,
         merged_ts AS merged_at, head_sha
  FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed AND merged_ts IS NOT NULL
)
SELECT m.repo_id, r.repo_name, r.owner_login AS repo_owner, r.org_name, m.pr_id, m.pr_number,
       m.title, m.author, m.merged_at, a.approvers,
       coalesce(f.has_checks, false) AS has_checks,
       CASE WHEN f.sha IS NULL THEN 'false' ELSE f.CHECKS_PASSED END AS CHECKS_PASSED
FROM merged m
JOIN repositories r ON m.repo_id = r.repo_id
LEFT JOIN ({COUNT_APPROVALS_SQL}) a ON a.repo_id = m.repo_id AND a.pr_number = m.pr_number
LEFT JOIN ({COMMIT_CHECK_FLAGS_SQL}) f ON f.repo_id = m.repo_id AND f.sha = m.head_sha
"""

COMPLIANCE_REPORT_SQL = f"""
SELECT *,
       CASE WHEN approvers > 0 AND has_checks THEN 'true' ELSE 'false' END AS passed_CR,
       CASE WHEN CHECKS_PASSED IS NULL THEN 'NULL'
            WHEN approvers > 0 AND CHECKS_PASSED = 'true' THEN 'true'
            ELSE 'false' END AS is_compliant
FROM ({BUILD_PR_FACTS_SQL})
"""

JOIN_APPROVALS_SQL = f"""
SELECT m.pr_id, m.repo_id, m.pr_number, a.approvers
FROM ({MERGED_PULLS_SQL}) m
LEFT JOIN ({COUNT_APPROVALS_SQL}) a ON a.repo_id = m.repo_id AND a.pr_number = m.pr_number
"""

JOIN_COMMIT_STATUS_SQL = f"""
SELECT m.pr_id, m.repo_id, m.head_sha, coalesce(f.has_checks, false) AS has_checks,
       CASE WHEN f.sha IS NULL THEN 'false' ELSE f.CHECKS_PASSED END AS CHECKS_PASSED
FROM ({MERGED_PULLS_SQL}) m
LEFT JOIN ({COMMIT_CHECK_FLAGS_SQL}) f ON f.repo_id = m.repo_id AND f.sha = m.head_sha
"""

APPROVALS_IN_FORCE_AT_MERGE_SQL = f"""
WITH report AS ({COMPLIANCE_REPORT_SQL})
SELECT * FROM ({APPROVALS_IN_FORCE_SQL})
"""
