"""Compliance by the checks that a repository requires before a merge.

The combined state of a commit says whether all its checks succeeded. Branch
protection asks for less: only the named checks count, and others may fail. A
merged pull request satisfies its repository if no required check is missing
from the succeeded ones of its head commit.

Required checks are few for each repository, so their names are one array, looked
up by repository. Each status row is cut down to those names where it is read;
what is shuffled is one short array for each commit, and nothing is multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.verdicts import is_compliant
from mergewatch.operators.dedup import latest_rows
from mergewatch.operators.joins import lookup_join
from mergewatch.operators.statuses import LATEST_STATUSES_SQL, commit_check_flags
from mergewatch.plans.facts import BUILD_PR_FACTS_SQL, approved_merges, join_commit_status
from mergewatch.schemas import FACT_COLUMNS
from mergewatch.sources.tables import Crawl


def required_contexts(required_checks: DataFrame) -> DataFrame:
    """Per repository the names of its required checks, from the latest request; NULL if that failed.

    An unprotected branch (404) requires nothing.
    """
    latest = latest_rows(required_checks, ["repo_id"])
    names = F.array_distinct(F.array_compact(F.coalesce("contexts", F.array().cast("array<string>"))))
    known = F.when(F.col("http_status") == 200, names).when(F.col("http_status") == 404, F.array().cast("array<string>"))
    return latest.select("repo_id", known.alias("required_contexts"))


def counting_check(statuses: Column, context: Column) -> Column:
    """The check of a commit that counts for ``context``: the one updated last, then the first state by name.

    A struct with ``state``, or NULL if there is none.
    """


    def ranked(check: Column) -> Column:
        never = F.lit((1 << 63) - 1)
        return F.struct(F.coalesce(-F.unix_micros(check["updated_at"]), never).alias("age"), check["state"].alias("state"))

    return F.array_min(F.transform(F.filter(statuses, lambda check: check["context"] == context), ranked))


def merges_with_requirements(crawl: Crawl, required_checks: DataFrame, org: str | None = None) -> DataFrame:
    """The fact columns of every merged PR with ``required_contexts`` and those ``unmet``.

    ``unmet`` lists the required checks that had not succeeded, as structs of
    ``context`` and ``state`` (NULL if the check never ran). Both are NULL
    where the requirements are unknown. ``status_known`` tells whether the head
    commit's status could be fetched.
    """
    merges, statuses = approved_merges(crawl, org)
    required = required_contexts(required_checks)
    # Only the required checks of a commit go on, with the state that counts.
    checks = F.transform(
        "required_contexts",
        lambda context: F.struct(context.alias("context"), counting_check(F.col("statuses"), context)["state"].alias("state")),
    )
    statuses = lookup_join(statuses, required, ["repo_id"], "left", spread=["sha"])
    statuses = statuses.withColumn("checks", F.when(F.col("http_status") == 200, checks))
    flags = commit_check_flags(statuses.withColumn("status_known", F.col("http_status") == 200), ["checks", "status_known"])
    facts = lookup_join(join_commit_status(merges, flags), required, ["repo_id"], "left")
    never_ran = F.transform("required_contexts", lambda context: F.struct(context.alias("context"), F.lit(None).cast("string").alias("state")))
    states = F.when(F.col("required_contexts").isNotNull(), F.coalesce("checks", never_ran))
    return facts.select(
        *FACT_COLUMNS,
        "required_contexts",
        F.filter(states, lambda check: ~check["state"].eqNullSafe("success")).alias("unmet"),
        F.coalesce("status_known", F.lit(False)).alias("status_known"),
    )


def required_checks_report(merges: DataFrame) -> DataFrame:
    """The report by required checks, from ``merges_with_requirements``, unordered.

    ``is_compliant`` is the string ``'NULL'`` where the requirements are
    unknown; a repository that requires nothing has them all met.
    """
    passed = F.array_size("unmet") == 0
    return merges.select(
        *FACT_COLUMNS,
        F.array_size("required_contexts").alias("required"),
        F.array_size("unmet").alias("unmet"),
        passed.alias("required_passed"),
        is_compliant(F.col("approvers"), passed.cast("string")).alias("is_compliant"),
    )


def merges_past_required_checks(merges: DataFrame) -> DataFrame:
    """One row for each required check that had not succeeded when its PR was merged, from ``merges_with_requirements``."""
    return merges.select("pr_id", "repo_id", "pr_number", "author", "merged_at", "status_known", F.inline("unmet")).select(
        "pr_id", "context", "repo_id", "pr_number", "author", "merged_at", "status_known", "state"
    )


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

_REQUIREMENTS_SQL = f"""
WITH latest AS (
  SELECT * FROM required_checks QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC) = 1
), known AS (
  SELECT repo_id FROM latest WHERE http_status IN (200, 404)
), needed AS (
  SELECT DISTINCT repo_id, context
  FROM (SELECT repo_id, unnest(contexts) AS context FROM latest WHERE http_status = 200) WHERE context IS NOT NULL
), merges AS (
  SELECT f.*, l.head_sha FROM ({BUILD_PR_FACTS_SQL}) f
  JOIN (SELECT pr_id, head_sha FROM pull_requests
        QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY fetched_at DESC, page DESC) = 1) l USING (pr_id)
), statuses AS (
  SELECT * FROM ({LATEST_STATUSES_SQL}) WHERE http_status = 200
), checks AS (
  SELECT repo_id, sha, c.context AS context, c.state AS state
  FROM (SELECT repo_id, sha, unnest(statuses) AS c FROM statuses)
  QUALIFY row_number() OVER (PARTITION BY repo_id, sha, c.context
                             ORDER BY c.updated_at DESC NULLS LAST, c.state ASC NULLS FIRST) = 1
), unmet AS (
  SELECT m.pr_id, n.context, m.repo_id, m.pr_number, m.author, m.merged_at, s.sha IS NOT NULL AS status_known, c.state
  FROM merges m JOIN needed n USING (repo_id)
  LEFT JOIN statuses s ON s.repo_id = m.repo_id AND s.sha = m.head_sha
  LEFT JOIN checks c ON c.repo_id = m.repo_id AND c.sha = m.head_sha AND c.context = n.context
  WHERE c.state IS DISTINCT FROM 'success'
)
"""

MERGES_PAST_REQUIRED_CHECKS_SQL = f"{_REQUIREMENTS_SQL} SELECT * FROM unmet"

REQUIRED_CHECKS_REPORT_SQL = f"""
{_REQUIREMENTS_SQL}, counted AS (
  SELECT m.* EXCLUDE (head_sha),
         CASE WHEN k.repo_id IS NOT NULL THEN (SELECT count(*) FROM needed n WHERE n.repo_id = m.repo_id) END AS required,
         CASE WHEN k.repo_id IS NOT NULL THEN (SELECT count(*) FROM unmet u WHERE u.pr_id = m.pr_id) END AS unmet
  FROM merges m LEFT JOIN known k ON k.repo_id = m.repo_id
)
SELECT *, unmet = 0 AS required_passed,
       CASE WHEN unmet IS NULL THEN 'NULL' WHEN unmet = 0 AND approvers > 0 THEN 'true' ELSE 'false' END AS is_compliant
FROM counted
"""
