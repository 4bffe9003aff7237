"""Pull-request listings: the current listing of each PR, and what follows from it.

The listing endpoint is paged and re-read, so ``pull_requests`` holds repeats
(exact copies, or the same PR again on the next page with a later
``fetched_at``). Everything here starts from the *current* listing of each
``pr_id``: its row with the latest ``fetched_at``.

A PR is *closed* when its current state is ``closed`` or missing (the listing
asks for closed PRs, so a missing state means closed), and *merged* when it is
closed and its ``merged_at`` text is an ISO-8601 instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.instants import parse_instant
from mergewatch.operators.dedup import latest_rows
from mergewatch.operators.joins import lookup_join


def current_listings(pull_requests: DataFrame) -> DataFrame:
    """One row per ``pr_id``: its latest-fetched listing, all columns kept."""
    return latest_rows(pull_requests, ["pr_id"], ["fetched_at", "page"])


def is_closed() -> F.Column:
    return F.col("state").isNull() | (F.col("state") == "closed")


def closed_pulls(pull_requests: DataFrame) -> DataFrame:
    """Closed PRs: ``pr_id, repo_id, pr_number``."""
    return (
        current_listings(pull_requests)
        .filter(is_closed())
        .select("pr_id", "repo_id", F.col("number").alias("pr_number"))
    )


def merged_listings(pull_requests: DataFrame) -> DataFrame:
    """Current listings of merged PRs, with ``merged_at`` parsed to a timestamp.

    Keeps the listing's other columns (``title``, ``author_login``, ...) so the
    report can take them from the same row.
    """
    return (
        current_listings(pull_requests)
        .withColumn("merged_at", parse_instant("merged_at"))
        .filter(is_closed() & F.col("merged_at").isNotNull())
    )


def repo_pull_summary(pull_requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per repository: closed PRs, merged PRs, and the latest merge; repositories without PRs included."""
    merged_at = parse_instant("merged_at")
    totals = (
        current_listings(pull_requests)
        .filter(is_closed())
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("total_prs"),
            F.count(merged_at).alias("merged_prs"),
            F.max(merged_at).alias("last_merged_at"),
        )
    )
    repos = repositories.select("repo_id", "org_name", "repo_name")
    return repos.join(totals, "repo_id", "left").fillna(0, ["total_prs", "merged_prs"])


def merged_pulls(pull_requests: DataFrame) -> DataFrame:
    """Merged PRs before any review or status lookup.

    ``pr_id, repo_id, pr_number, merged_at, head_sha``; PRs sharing a head
    commit each keep it.
    """
    return merged_listings(pull_requests).select(
        "pr_id", "repo_id", F.col("number").alias("pr_number"), "merged_at", "head_sha"
    )


def repository_dimension(repositories: DataFrame) -> DataFrame:
    """``repo_id, repo_name, repo_owner, org_name``: one row per repository."""
    return repositories.select(
        "repo_id", "repo_name", F.col("owner_login").alias("repo_owner"), "org_name"
    )


def join_repos(pull_requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """Every listed PR (any state) of a known repository, with its repository fields."""
    listed = current_listings(pull_requests).select(
        "pr_id", "repo_id", F.col("number").alias("pr_number")
    )
    return lookup_join(listed, repository_dimension(repositories), ["repo_id"]).select(
        "pr_id", "repo_id", "pr_number", "repo_name", "repo_owner", "org_name"
    )


def _merged_repo_ids(pull_requests: DataFrame) -> DataFrame:
    # The distinct is aggregated map-side first, so a repository with a huge
    # share of PRs contributes one row per task to the shuffle.
    return merged_pulls(pull_requests).select("repo_id").distinct()


def repos_with_merges(repositories: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Repositories with at least one merged PR: ``repo_id, org_name, repo_name``."""
    return repositories.join(_merged_repo_ids(pull_requests), "repo_id", "left_semi").select(
        "repo_id", "org_name", "repo_name"
    )


def repos_without_merges(repositories: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Repositories with no merged PR (or no listing at all); they get no report rows."""
    return repositories.join(_merged_repo_ids(pull_requests), "repo_id", "left_anti").select(
        "repo_id", "org_name", "repo_name", "archived"
    )


def duplicate_pr_listings(pull_requests: DataFrame) -> DataFrame:
    """PRs listed more than once: ``pr_id, listings`` (rows) and ``pages`` (distinct)."""
    return (
        pull_requests.groupBy("pr_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("page").alias("pages"))
        .filter(F.col("listings") >= 2)
    )


def shared_head_shas(pull_requests: DataFrame) -> DataFrame:
    """Head commits shared by two or more merged PRs of one repository."""
    return (
        merged_pulls(pull_requests)
        .groupBy("repo_id", "head_sha")
        .agg(F.countDistinct("pr_id").alias("prs"))
        .filter(F.col("prs") >= 2)
    )


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

# An ISO-8601 instant such as 2024-03-01T10:00:00Z or 2024-03-01T10:00:00.5+01:00.
ISO_INSTANT_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"

CURRENT_LISTINGS_SQL = f"""
SELECT *,
       CASE WHEN regexp_full_match(merged_at, '{ISO_INSTANT_REGEX}')
            THEN try_cast(merged_at AS TIMESTAMPTZ) END AS merged_ts,
       (state IS NULL OR state = 'closed') AS is_closed
FROM pull_requests
QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY fetched_at DESC, page DESC) = 1
"""

CLOSED_PULLS_SQL = f"""
SELECT pr_id, repo_id, number AS pr_number
FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed
"""

MERGED_PULLS_SQL = f"""
SELECT pr_id, repo_id, number AS pr_number, merged_ts AS merged_at, head_sha
FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed AND merged_ts IS NOT NULL
"""

JOIN_REPOS_SQL = f"""
SELECT l.pr_id, l.repo_id, l.number AS pr_number, r.repo_name, r.owner_login AS repo_owner, r.org_name
FROM ({CURRENT_LISTINGS_SQL}) l JOIN repositories r ON l.repo_id = r.repo_id
"""

REPO_PULL_SUMMARY_SQL = f"""
SELECT r.repo_id, r.org_name, r.repo_name, count(l.pr_id) AS total_prs, count(l.merged_ts) AS merged_prs,
       max(l.merged_ts) AS last_merged_at
FROM repositories r LEFT JOIN (SELECT * FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed) l ON l.repo_id = r.repo_id
GROUP BY r.repo_id, r.org_name, r.repo_name
"""

REPOS_WITH_MERGES_SQL = f"""
SELECT repo_id, org_name, repo_name FROM repositories
WHERE repo_id IN (SELECT repo_id FROM ({MERGED_PULLS_SQL}))
"""

REPOS_WITHOUT_MERGES_SQL = f"""
SELECT repo_id, org_name, repo_name, archived FROM repositories
WHERE repo_id NOT IN (SELECT repo_id FROM ({MERGED_PULLS_SQL}))
"""

DUPLICATE_PR_LISTINGS_SQL = """
SELECT pr_id, count(*) AS listings, count(DISTINCT page) AS pages
FROM pull_requests GROUP BY pr_id HAVING count(*) >= 2
"""

SHARED_HEAD_SHAS_SQL = f"""
SELECT repo_id, head_sha, count(DISTINCT pr_id) AS prs
FROM ({MERGED_PULLS_SQL}) GROUP BY repo_id, head_sha HAVING count(DISTINCT pr_id) >= 2
"""
