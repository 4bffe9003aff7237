"""The extract step: from stored API pages to one nested document per repository.

``facts_from_responses`` turns a crawl's stored responses into PR fact rows,
as the crawler derives them: the kept repository and PR list pages, the merged
PRs among them (once per PR id), their approving reviews (NULL when the reviews
response is missing, failed or unparsable) and the latest status of their head
commit (an unparsable status counts as a failed fetch).

``nest_by_repo`` then groups a repository's facts into one document row, the
shape written as one JSON file per repository; only repositories with at least
one merged PR get a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.verdicts import checks_passed, has_checks, with_verdicts
from mergewatch.operators.dedup import latest_rows
from mergewatch.operators.documents import flatten_with_position, nest_by_repo
from mergewatch.operators.joins import lookup_join
from mergewatch.operators.listings import ISO_INSTANT_REGEX
from mergewatch.plans.facts import BUILD_PR_FACTS_SQL
from mergewatch.schemas import FACT_COLUMNS, PULLS_BODY, REPORT_COLUMNS, REPOS_BODY, REVIEWS_BODY
from mergewatch.sources import payloads
from mergewatch.sources.payloads import DISTINCT_RESPONSES_SQL, KEPT_LIST_PAGES_SQL

# DuckDB JSON structures of the list bodies (the fields the extract reads).
_REPOS_JSON = '[{"id":"BIGINT","name":"VARCHAR","owner":{"login":"VARCHAR"}}]'
_PULLS_JSON = (
    '[{"id":"BIGINT","number":"BIGINT","state":"VARCHAR","title":"VARCHAR",'
    '"user":{"login":"VARCHAR"},"merged_at":"VARCHAR","head":{"sha":"VARCHAR"}}]'
)


def documents_from_facts(facts: DataFrame) -> DataFrame:
    """``org, repo, pull_requests`` per repository with merged PRs, elements by ``pr_id``."""
    return nest_by_repo(facts)


def flat_documents(documents: DataFrame) -> DataFrame:
    """``org, repo, pos`` and the twelve fields: one row per document element."""
    return flatten_with_position(documents)


def _repositories(rows: DataFrame) -> DataFrame:
    # A repository listed on two kept pages is one repository of its org.
    repos = payloads.list_elements(rows, "repos", REPOS_BODY, ["org_name"]).select(
        "org_name",
        F.col("e.id").alias("repo_id"),
        F.col("e.name").alias("repo_name"),
        F.col("e.owner.login").alias("repo_owner"),
    )
    return repos.dropDuplicates(["org_name", "repo_id"])


def _merged_pulls(rows: DataFrame) -> DataFrame:
    listed = ["org_name", "repo_id", "fetched_at", "page"]
    pulls = payloads.list_elements(rows, "pulls", PULLS_BODY, listed).select(*listed, *payloads.pull_columns())
    merged = pulls.filter((F.col("state") == "closed") & F.col("merged_at").isNotNull())
    # A list that moves on while it is read shows a PR again on a later page.
    return latest_rows(merged, ["pr_id"], ["page", "fetched_at"]).drop("fetched_at", "page", "state")


def _approvals(rows: DataFrame) -> DataFrame:
    """Per PR with a reviews response: approving elements, NULL unless every page is usable."""
    approving = F.size(F.filter("parsed", lambda r: r["state"] == "APPROVED"))
    pages = payloads.parsed_responses(rows, "reviews", REVIEWS_BODY).select(
        "repo_id", "pr_number", "page", "fetched_at", "is_list", F.when(F.col("is_list"), approving).alias("approving")
    )
    return latest_rows(pages, ["repo_id", "pr_number", "page"]).groupBy("repo_id", "pr_number").agg(
        F.when(F.bool_and("is_list"), F.sum("approving")).cast("int").alias("approvers")
    )


def _status_flags(rows: DataFrame) -> DataFrame:
    statuses = payloads.scan_commit_status(rows)
    latest = latest_rows(statuses, ["repo_id", "head_sha"])
    # A status that was not a usable object has NULL n_statuses: a failed fetch.
    status = F.when(F.col("n_statuses").isNotNull(), F.col("http_status"))
    return latest.select(
        "repo_id",
        "head_sha",
        has_checks(status, F.col("n_statuses")).alias("has_checks"),
        checks_passed(status, F.col("n_statuses"), F.col("state")).alias("CHECKS_PASSED"),
        F.lit(True).alias("_status_found"),
    )


def facts_from_responses(responses: DataFrame) -> DataFrame:
    """The twelve fact columns for every merged PR of a kept repository of the crawl."""
    facts = lookup_join(_merged_pulls(responses), _repositories(responses), ["org_name", "repo_id"])
    facts = facts.join(_approvals(responses), ["repo_id", "pr_number"], "left")
    facts = facts.join(_status_flags(responses), ["repo_id", "head_sha"], "left")
    found = F.col("_status_found").isNotNull()
    return facts.select(
        *FACT_COLUMNS[:-2],
        F.when(found, F.col("has_checks")).otherwise(F.lit(False)).alias("has_checks"),
        F.when(found, F.col("CHECKS_PASSED")).otherwise(F.lit("false")).alias("CHECKS_PASSED"),
    )


def report_from_responses(responses: DataFrame) -> DataFrame:
    """The 14-column compliance report of the crawled organisations, unordered."""
    return with_verdicts(facts_from_responses(responses)).select(*REPORT_COLUMNS)


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

NEST_BY_REPO_SQL = f"""
SELECT org_name AS org, repo_name AS repo,
       CAST(row_number() OVER (PARTITION BY org_name, repo_name ORDER BY pr_id) AS INTEGER) AS pos,
       {", ".join(FACT_COLUMNS)}
FROM ({BUILD_PR_FACTS_SQL})
"""

EXTRACT_FACTS_SQL = f"""
WITH r AS ({DISTINCT_RESPONSES_SQL}),
repos AS (
  SELECT DISTINCT ON (org_name, e.id) org_name, e.id AS repo_id, e.name AS repo_name,
         e.owner.login AS repo_owner
  FROM (SELECT org_name, unnest(from_json(body, '{_REPOS_JSON}')) AS e
        FROM ({KEPT_LIST_PAGES_SQL}) WHERE endpoint = 'repos')
),
pulls AS (
  SELECT org_name, repo_id, fetched_at, page, e.id AS pr_id, e.number AS pr_number, e.title AS title,
         e.user.login AS author, coalesce(e.state, 'closed') AS state,
         CASE WHEN regexp_full_match(e.merged_at, '{ISO_INSTANT_REGEX}')
              THEN try_cast(e.merged_at AS TIMESTAMPTZ) END AS merged_at,
         e.head.sha AS head_sha
  FROM (SELECT org_name, repo_id, fetched_at, page, unnest(from_json(body, '{_PULLS_JSON}')) AS e
        FROM ({KEPT_LIST_PAGES_SQL}) WHERE endpoint = 'pulls')
),
merged AS (
  SELECT * FROM pulls WHERE state = 'closed' AND merged_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY page DESC, fetched_at DESC) = 1
),
review_pages AS (
  SELECT repo_id, pr_number,
         coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS ok,
         body
  FROM r WHERE endpoint = 'reviews'
  QUALIFY row_number() OVER (PARTITION BY repo_id, pr_number, page ORDER BY fetched_at DESC) = 1
),
approvals AS (
  SELECT repo_id, pr_number,
         CAST(CASE WHEN bool_and(ok) THEN sum(CASE WHEN ok THEN
           len(list_filter(from_json(body, '[{{"state":"VARCHAR"}}]'), lambda x: x.state = 'APPROVED')) END) END
           AS INTEGER) AS approvers
  FROM review_pages GROUP BY repo_id, pr_number
),
status AS (
  SELECT repo_id, head_sha,
         coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.state') END AS state,
         CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.statuses'), 0) END AS n
  FROM r WHERE endpoint = 'status'
  QUALIFY row_number() OVER (PARTITION BY repo_id, head_sha ORDER BY fetched_at DESC) = 1
)
SELECT m.repo_id, p.repo_name, p.repo_owner, m.org_name, m.pr_id, m.pr_number, m.title, m.author,
       m.merged_at, a.approvers,
       coalesce(s.ok AND s.n > 0, false) AS has_checks,
       CASE WHEN NOT coalesce(s.ok, false) THEN 'false'
            WHEN s.n = 0 THEN NULL
            WHEN s.state = 'success' THEN 'true' ELSE 'false' END AS CHECKS_PASSED
FROM merged m
JOIN repos p ON p.org_name = m.org_name AND p.repo_id = m.repo_id
LEFT JOIN approvals a ON a.repo_id = m.repo_id AND a.pr_number = m.pr_number
LEFT JOIN status s ON s.repo_id = m.repo_id AND s.head_sha = m.head_sha
"""

EXTRACT_ORG_DOCUMENTS_SQL = f"""
SELECT org_name AS org, repo_name AS repo,
       CAST(row_number() OVER (PARTITION BY org_name, repo_name ORDER BY pr_id) AS INTEGER) AS pos,
       {", ".join(FACT_COLUMNS)}
FROM ({EXTRACT_FACTS_SQL})
"""

REPORT_FROM_RESPONSES_SQL = f"""
SELECT *,
       CASE WHEN approvers > 0 AND has_checks THEN 'true' ELSE 'false' END AS passed_CR,
       CASE WHEN CHECKS_PASSED IS NULL THEN 'NULL'
            WHEN approvers > 0 AND CHECKS_PASSED = 'true' THEN 'true' ELSE 'false' END AS is_compliant
FROM ({EXTRACT_FACTS_SQL})
"""
