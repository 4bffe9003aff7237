"""Whether a crawl saw all pull requests of each repository.

A list is read up to its first page that failed or is empty. Only an empty page
is the list's proper end; any other stop silently shortens the report. Per
repository, this tells the state of the two lists that lead to its pull requests,
what the report misses about them, and how many pull requests lie on pages after the stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.operators.joins import lookup_join
from mergewatch.plans.extract import EXTRACT_FACTS_SQL, facts_from_responses
from mergewatch.session import materialize
from mergewatch.sources import payloads
from mergewatch.sources.payloads import DISTINCT_RESPONSES_SQL, IS_ARRAY_SQL, LIST_KEY, SCAN_REPOS_SQL, USABLE_PAGE_SQL

REPO_KEY = ["org_name", "repo_id"]


def _placed_pages(responses: DataFrame) -> DataFrame:
    """Each list response as its page's shape and element ids, with the list's first stopping page (``_stop``)."""
    shape = F.when(F.col("http_status") == 200, payloads.json_shape(F.col("body")))
    ids = F.from_json("body", "array<struct<id: bigint>>")["id"]
    pages = materialize(
        payloads.list_pages(responses).select(*LIST_KEY, "page", F.coalesce(shape, F.lit("failed")).alias("shape"), ids.alias("ids"))
    )
    stops = payloads.list_stops(pages, F.col("shape") == "list")
    return lookup_join(pages, stops, LIST_KEY, "left", spread=["page"])


def _list_states(pages: DataFrame) -> DataFrame:
    """Per list, ``complete`` if an empty page ends it and no page before that is absent, else ``cut``."""
    by_page = pages.groupBy(*LIST_KEY, "page", "_stop").agg(F.bool_and(F.col("shape") == "empty list").alias("empty"))
    page, stop = F.col("page"), F.col("_stop")
    whole = (F.count_if(page.between(1, stop)) == F.max(stop)) & F.bool_or((page == stop) & F.col("empty"))
    return by_page.groupBy(*LIST_KEY).agg(F.when(whole, "complete").otherwise("cut").alias("state"))


def _lost_pulls(pages: DataFrame) -> DataFrame:
    """Per repository, the PRs that its list holds only on pages that are not kept."""
    kept = F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))
    listed = pages.filter((F.col("endpoint") == "pulls") & (F.col("shape") == "list")).select(
        "org_name", F.col("_list_repo").alias("repo_id"), kept.alias("kept"), F.explode("ids").alias("pr_id")
    )
    seen = listed.filter(F.col("pr_id").isNotNull()).groupBy(*REPO_KEY, "pr_id").agg(F.bool_or("kept").alias("kept"))
    return seen.filter(~F.col("kept")).groupBy(*REPO_KEY).agg(F.count("*").alias("lost_prs"))


def crawl_completeness(responses: DataFrame) -> DataFrame:
    """One row per repository of the kept repository pages: its lists' states, and PRs reported, in doubt and lost.

    A list is ``missing`` if none of its pages was answered. ``reviews_unknown`` and
    ``status_unknown`` count reported PRs whose reviews or status could not be fetched.
    """
    pages = _placed_pages(responses)
    states = _list_states(pages)
    repos_lists = states.filter(F.col("endpoint") == "repos").select("org_name", F.col("state").alias("repos_list"))
    pulls_lists = states.filter(F.col("endpoint") == "pulls").select(
        "org_name", F.col("_list_repo").alias("repo_id"), F.col("state").alias("pulls_list")
    )
    reported = facts_from_responses(responses).groupBy(*REPO_KEY).agg(
        F.count("*").alias("merged_prs"),
        F.count_if(F.col("approvers").isNull()).alias("reviews_unknown"),
        F.count_if(~F.col("has_checks") & F.col("CHECKS_PASSED").eqNullSafe("false")).alias("status_unknown"),
    )
    counts = ["merged_prs", "reviews_unknown", "status_unknown", "lost_prs"]
    return (
        payloads.scan_repos(responses)
        .select(*REPO_KEY)
        .distinct()
        .join(repos_lists, "org_name")
        .join(pulls_lists, REPO_KEY, "left")
        .join(reported, REPO_KEY, "left")
        .join(_lost_pulls(pages), REPO_KEY, "left")
        .fillna("missing", ["pulls_list"])
        .fillna(0, counts)
        .select(*REPO_KEY, "repos_list", "pulls_list", *counts)
    )


# The result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

CRAWL_COMPLETENESS_SQL = f"""
WITH responses AS (
  SELECT endpoint, org_name, coalesce(repo_id, -1) AS list_repo, page, body,
         coalesce({USABLE_PAGE_SQL}, false) AS usable, coalesce(http_status = 200 AND {IS_ARRAY_SQL}, false) AS listed
  FROM ({DISTINCT_RESPONSES_SQL}) WHERE endpoint IN ('repos', 'pulls')
),
placed AS (
  SELECT *, min(CASE WHEN NOT usable THEN page END) OVER (PARTITION BY endpoint, org_name, list_repo) AS stop FROM responses
),
lists AS (
  SELECT endpoint, org_name, list_repo,
         CASE WHEN count(DISTINCT page) FILTER (WHERE page BETWEEN 1 AND stop) = max(stop)
                   AND bool_and(listed AND NOT usable) FILTER (WHERE page = stop)
              THEN 'complete' ELSE 'cut' END AS state
  FROM placed GROUP BY ALL
),
elements AS (
  SELECT org_name, list_repo, stop IS NULL OR page < stop AS kept, unnest(from_json(body, '[{{"id":"BIGINT"}}]')).id AS pr_id
  FROM placed WHERE endpoint = 'pulls' AND listed
),
lost AS (
  SELECT org_name, list_repo, count(*) AS lost_prs FROM (
    SELECT org_name, list_repo, pr_id FROM elements WHERE pr_id IS NOT NULL GROUP BY ALL HAVING NOT bool_or(kept)
  ) GROUP BY ALL
),
reported AS (
  SELECT org_name, repo_id, count(*) AS merged_prs, count(*) FILTER (WHERE approvers IS NULL) AS reviews_unknown,
         count(*) FILTER (WHERE NOT has_checks AND CHECKS_PASSED = 'false') AS status_unknown
  FROM ({EXTRACT_FACTS_SQL}) GROUP BY ALL
)
SELECT r.org_name, r.repo_id, o.state AS repos_list, coalesce(p.state, 'missing') AS pulls_list,
       coalesce(f.merged_prs, 0) AS merged_prs, coalesce(f.reviews_unknown, 0) AS reviews_unknown,
       coalesce(f.status_unknown, 0) AS status_unknown, coalesce(l.lost_prs, 0) AS lost_prs
FROM (SELECT DISTINCT org_name, repo_id FROM ({SCAN_REPOS_SQL})) r
JOIN lists o ON o.endpoint = 'repos' AND o.org_name = r.org_name
LEFT JOIN lists p ON p.endpoint = 'pulls' AND p.org_name = r.org_name AND p.list_repo = r.repo_id
LEFT JOIN reported f ON f.org_name = r.org_name AND f.repo_id = r.repo_id
LEFT JOIN lost l ON l.org_name = r.org_name AND l.list_repo = r.repo_id
"""
