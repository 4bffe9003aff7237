"""Head-commit statuses: whether checks exist and passed, and how fetches failed.

``commit_statuses`` holds one row per status request of a head commit; a
commit may be requested more than once, and the latest fetch is the one that
counts. A commit is identified by ``(repo_id, sha)``: the same SHA in another
repository is a different commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.verdicts import checks_passed, has_checks
from mergewatch.operators.dedup import latest_rows

COMMIT_KEY = ["repo_id", "sha"]


def latest_statuses(commit_statuses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Latest status fetch per commit: ``repo_id, sha, http_status, state, n_statuses``.

    The list of individual checks is reduced to its length before the shuffle
    unless ``keep`` names the ``statuses`` array itself, or other columns.
    """
    cols = [
        *COMMIT_KEY,
        "http_status",
        "state",
        F.coalesce(F.array_size("statuses"), F.lit(0)).alias("n_statuses"),
        "fetched_at",
        *keep,
    ]
    return latest_rows(commit_statuses.select(*cols), COMMIT_KEY).drop("fetched_at")


def commit_check_flags(commit_statuses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``repo_id, sha, has_checks, CHECKS_PASSED`` per fetched head commit, and the columns to ``keep``."""
    latest = latest_statuses(commit_statuses, keep)
    status, n, state = F.col("http_status"), F.col("n_statuses"), F.col("state")
    return latest.select(
        *COMMIT_KEY,
        has_checks(status, n).alias("has_checks"),
        checks_passed(status, n, state).alias("CHECKS_PASSED"),
        *keep,
    )


def status_failures_by_repo(commit_statuses: DataFrame) -> DataFrame:
    """Per repository and failing HTTP status: ``commits`` whose latest status fetch failed."""
    latest = latest_statuses(commit_statuses)
    return (
        latest.filter(F.col("http_status") != 200)
        .groupBy("repo_id", "http_status")
        .agg(F.countDistinct("sha").alias("commits"))
    )


def check_context_outcomes(commit_statuses: DataFrame) -> DataFrame:
    """Per (check context, check state): ``checks`` run and ``commits`` holding one.

    Over the latest successful status fetch of each commit; null context or
    state forms its own group.
    """
    latest = latest_statuses(commit_statuses, ["statuses"]).filter(F.col("http_status") == 200)
    checks = latest.select(*COMMIT_KEY, F.explode("statuses").alias("c")).select(
        *COMMIT_KEY, F.col("c.context").alias("context"), F.col("c.state").alias("state")
    )
    return checks.groupBy("context", "state").agg(
        F.count(F.lit(1)).alias("checks"),
        F.countDistinct(*COMMIT_KEY).alias("commits"),
    )


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

LATEST_STATUSES_SQL = """
SELECT repo_id, sha, http_status, state, statuses, coalesce(len(statuses), 0) AS n_statuses
FROM commit_statuses
QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY fetched_at DESC) = 1
"""

COMMIT_CHECK_FLAGS_SQL = f"""
SELECT repo_id, sha,
       coalesce(http_status = 200 AND n_statuses > 0, false) AS has_checks,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'false'
            WHEN n_statuses = 0 THEN NULL
            WHEN state IS NOT DISTINCT FROM 'success' THEN 'true'
            ELSE 'false' END AS CHECKS_PASSED
FROM ({LATEST_STATUSES_SQL})
"""

STATUS_FAILURES_BY_REPO_SQL = f"""
SELECT repo_id, http_status, count(DISTINCT sha) AS commits
FROM ({LATEST_STATUSES_SQL}) WHERE http_status <> 200 GROUP BY repo_id, http_status
"""

CHECK_CONTEXT_OUTCOMES_SQL = f"""
SELECT c.context AS context, c.state AS state, count(*) AS checks,
       count(DISTINCT (repo_id, sha)) AS commits
FROM (SELECT repo_id, sha, unnest(statuses) AS c FROM ({LATEST_STATUSES_SQL}) WHERE http_status = 200)
GROUP BY ALL
"""
