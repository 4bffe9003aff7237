"""Stored API responses: which pages a crawl may use, and the tables parsed from them.

A crawl stores every HTTP response as a row of ``api_responses``: the request
key (``endpoint, org_name, repo_id, pr_number, head_sha, page``), the HTTP
status, the body text and ``fetched_at``. Keeping failures as data is what
lets the audit tell "no reviews" from "reviews could not be fetched".

Bodies are parsed with ``from_json`` against narrow schemas, so only the
fields used are materialised. A body's shape is checked first (``json_shape``): a
list body must be a JSON array, a status body a JSON object, and nothing may
follow it. Single quotes and raw control characters, which Spark's JSON functions
let pass by default, make a body invalid.

List endpoints (``repos``, ``pulls``) are paged. A list is read in page order
until the first page that failed or is not a non-empty array; pages after it
are not used even when they hold rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.instants import parse_instant
from mergewatch.operators.joins import lookup_join
from mergewatch.operators.listings import ISO_INSTANT_REGEX
from mergewatch.session import materialize
from mergewatch.schemas import (
    PULLS_BODY,
    REPOS_BODY,
    RESPONSE_KEY,
    REVIEWS_BODY,
    STATUS_BODY,
)

LIST_ENDPOINTS = ("repos", "pulls")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses with exact repeats removed (a re-stored page counts once).

    A hash aggregation on whole rows: combined map-side, no sort. Filters on
    a response's own values commute with it, so callers filter first and
    shuffle only the rows they keep.
    """
    return responses.distinct()


_STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false"}
_END = "end of body"


def json_shape(body: Column) -> Column:
    """``list``, ``empty list`` or ``object`` if the text is exactly one such JSON value, else NULL.

    The body is parsed once, as the first of two elements of an array: text
    that is no single value gives an invalid array or another number of elements.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), "array<string>", _STRICT_JSON)
    opening = F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)

    def shape(values: Column) -> Column:
        single = (F.array_size(values) == 2) & (F.get(values, F.lit(1)) == _END)
        listed = F.when(F.get(values, F.lit(0)) == "[]", "empty list").otherwise("list")
        return F.when(single & (opening == "["), listed).when(single & (opening == "{"), "object")

    return F.transform(F.array(elements), shape)[0]


def is_json_array(body: Column) -> Column:
    """True iff ``body`` is exactly one JSON array (possibly empty)."""
    return F.coalesce(json_shape(body).isin("list", "empty list"), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True iff ``body`` is exactly one JSON object."""
    return F.coalesce(json_shape(body) == "object", F.lit(False))


def is_usable_list_page(status: Column, body: Column) -> Column:
    """A list page that lets the crawl continue: HTTP 200 and a non-empty array."""
    return F.coalesce((status == 200) & (json_shape(body) == "list"), F.lit(False))


def parsed_responses(responses: DataFrame, endpoint: str, schema) -> DataFrame:
    """Responses of one endpoint with ``parsed`` in place of the body, repeats kept.

    A digest of the body stays, so that exact repeats can be told from other
    answers without shuffling the text. ``usable_page`` is ``is_usable_list_page``.
    """
    body = F.col("body")
    rows = responses.filter(F.col("endpoint") == endpoint).select(
        *RESPONSE_KEY,
        "http_status",
        "fetched_at",
        F.sha2(body, 256).alias("body_digest"),
        F.when(F.col("http_status") == 200, json_shape(body)).alias("shape"),
        F.from_json(body, schema).alias("parsed"),
    )
    shape = F.coalesce("shape", F.lit(""))
    return rows.withColumns(
        {"usable_page": shape == "list", "is_list": shape.isin("list", "empty list"), "is_object": shape == "object"}
    ).drop("shape")


LIST_KEY = ["endpoint", "org_name", "_list_repo"]


def list_pages(rows: DataFrame) -> DataFrame:
    """The rows of list endpoints, with ``LIST_KEY``."""
    lists = rows.filter(F.col("endpoint").isin(*LIST_ENDPOINTS))
    return lists.withColumn("_list_repo", F.coalesce(F.col("repo_id"), F.lit(-1)))


def list_stops(lists: DataFrame, usable: Column) -> DataFrame:
    """Per list its first page that stops it (``_stop``); NULL if none does.

    A hash aggregation, combined map-side, so a repository with a huge PR list
    reduces to one partial row per task.
    """
    return lists.groupBy(*LIST_KEY).agg(F.min(F.when(~usable, F.col("page"))).alias("_stop"))


def pages_before_stop(lists: DataFrame, stops: DataFrame) -> DataFrame:
    """The pages of ``lists`` before their list's stopping page.

    Stops are joined through ``lookup_join``: broadcast while the number of lists
    is bounded, salted beyond, so a hot list never lands in one task.
    """
    joined = lookup_join(lists, stops, LIST_KEY, "left", spread=["page", "fetched_at"])
    return joined.filter(F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))).drop("_stop", "_list_repo")


def kept_list_pages(rows: DataFrame, usable: Column | None = None) -> DataFrame:
    """List pages of ``rows`` before their list's stopping page; ``usable`` tells pages that do not stop it."""
    lists = list_pages(rows)
    if usable is None:
        usable = is_usable_list_page(F.col("http_status"), F.col("body"))
    # One small row per list, stored once: the size check and the join then
    # read it instead of parsing every page body twice.
    return pages_before_stop(lists, materialize(list_stops(lists, usable)))


def valid_pages(responses: DataFrame) -> DataFrame:
    """List pages before the first failed or empty page of their list; other endpoints unchanged.

    A list is the ``repos`` pages of one organisation or the ``pulls`` pages of
    one ``(org_name, repo_id)``.
    """
    rows = distinct_responses(responses)
    others = rows.filter(~F.coalesce(F.col("endpoint").isin(*LIST_ENDPOINTS), F.lit(False)))
    return kept_list_pages(rows).unionByName(others)


def list_elements(responses: DataFrame, endpoint: str, schema, keep: list[str]) -> DataFrame:
    """``keep`` and one element ``e`` for each entry of the kept ``endpoint`` pages (``repos`` or ``pulls``), repeated pages removed."""
    pages = kept_list_pages(parsed_responses(responses, endpoint, schema), F.col("usable_page"))
    return pages.distinct().select(*keep, F.explode("parsed").alias("e"))


def scan_repos(responses: DataFrame) -> DataFrame:
    """One row per repository element of the kept ``repos`` pages, tagged with the requested org."""
    return list_elements(responses, "repos", REPOS_BODY, ["org_name"]).select(
        F.col("e.id").alias("repo_id"),
        F.col("e.name").alias("repo_name"),
        F.col("e.owner.login").alias("repo_owner"),
        "org_name",
    )


def pull_columns() -> list[Column]:
    return [
        F.col("e.id").alias("pr_id"),
        F.col("e.number").alias("pr_number"),
        F.col("e.title").alias("title"),
        F.col("e.user.login").alias("author"),
        F.coalesce(F.col("e.state"), F.lit("closed")).alias("state"),
        parse_instant(F.col("e.merged_at")).alias("merged_at"),
        F.col("e.head.sha").alias("head_sha"),
    ]


def scan_pulls(responses: DataFrame) -> DataFrame:
    """One row per PR element of the kept ``pulls`` pages; a missing state means closed."""
    return list_elements(responses, "pulls", PULLS_BODY, ["repo_id"]).select(
        "repo_id", *pull_columns()
    )


def scan_reviews(responses: DataFrame) -> DataFrame:
    """Reviewer and state of every review in a successful reviews response (case kept)."""
    good = parsed_responses(responses, "reviews", REVIEWS_BODY).filter("is_list").distinct()
    return good.select("repo_id", "pr_number", F.explode("parsed").alias("e")).select(
        "repo_id",
        "pr_number",
        F.col("e.user.login").alias("reviewer"),
        F.col("e.state").alias("state"),
    )


def review_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per PR with reviews responses: could its reviews be fetched?

    ``ok`` iff every response is HTTP 200 with an array body; ``http_status``
    is 200 or the smallest failing status; ``pages`` counts distinct pages.
    """
    reviews = responses.filter(F.col("endpoint") == "reviews")  # repeats change none of the values below
    status = F.col("http_status")
    good = F.coalesce((status == 200) & is_json_array(F.col("body")), F.lit(False))
    return reviews.groupBy("repo_id", "pr_number").agg(
        F.coalesce(F.min(F.when(status != 200, status)), F.lit(200)).alias("http_status"),
        F.bool_and(good).alias("ok"),
        F.countDistinct("page").cast("int").alias("pages"),
    )


def scan_commit_status(responses: DataFrame) -> DataFrame:
    """Combined state and number of checks per status response; failed fetches kept with NULLs."""
    rows = parsed_responses(responses, "status", STATUS_BODY).distinct()
    usable, parsed = F.col("is_object"), F.col("parsed")
    return rows.select(
        "repo_id",
        "head_sha",
        "http_status",
        F.when(usable, parsed["state"]).alias("state"),
        F.when(usable, F.coalesce(F.array_size(parsed["statuses"]), F.lit(0))).cast("int").alias("n_statuses"),
        "fetched_at",
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Every failed request (HTTP status other than 200) with its request key."""
    failed = responses.filter(F.col("http_status") != 200)
    return distinct_responses(failed.select(*RESPONSE_KEY, "http_status", "fetched_at"))


def body_problem() -> Column:
    """True for a successful response whose body is not JSON of its endpoint's shape."""
    body = F.col("body")
    shape_ok = F.when(F.col("endpoint") == "status", is_json_object(body)).otherwise(is_json_array(body))
    return (F.col("http_status") == 200) & ~shape_ok


def malformed_bodies(responses: DataFrame) -> DataFrame:
    """Successful responses with an unusable body: request key, ``fetched_at``, ``body_chars``."""
    bad = responses.filter(body_problem())
    return distinct_responses(
        bad.select(*RESPONSE_KEY, "fetched_at", F.char_length("body").cast("int").alias("body_chars"))
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """All responses except the malformed successful ones, unchanged."""
    return distinct_responses(responses).filter(~F.coalesce(body_problem(), F.lit(False)))


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

DISTINCT_RESPONSES_SQL = "SELECT DISTINCT * FROM api_responses"

IS_ARRAY_SQL = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)"
_IS_OBJECT = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
USABLE_PAGE_SQL = f"(http_status = 200 AND {IS_ARRAY_SQL} AND json_array_length(CASE WHEN {IS_ARRAY_SQL} THEN body END) > 0)"

KEPT_LIST_PAGES_SQL = f"""
SELECT endpoint, org_name, repo_id, pr_number, head_sha, page, http_status, body, fetched_at FROM (
  SELECT *, min(CASE WHEN NOT coalesce({USABLE_PAGE_SQL}, false) THEN page END)
              OVER (PARTITION BY endpoint, org_name, repo_id) AS stop
  FROM ({DISTINCT_RESPONSES_SQL}) WHERE endpoint IN ('repos', 'pulls')
) WHERE stop IS NULL OR page < stop
"""

VALID_PAGES_SQL = f"""
{KEPT_LIST_PAGES_SQL}
UNION ALL
SELECT * FROM ({DISTINCT_RESPONSES_SQL}) WHERE endpoint NOT IN ('repos', 'pulls')
"""

SCAN_REPOS_SQL = f"""
SELECT e.id AS repo_id, e.name AS repo_name, e.owner.login AS repo_owner, org_name
FROM (SELECT org_name, unnest(from_json(body, '[{{"id":"BIGINT","name":"VARCHAR","owner":{{"login":"VARCHAR"}}}}]')) AS e
      FROM ({KEPT_LIST_PAGES_SQL}) WHERE endpoint = 'repos')
"""

SCAN_PULLS_SQL = f"""
SELECT repo_id, e.id AS pr_id, e.number AS pr_number, e.title AS title, e.user.login AS author,
       coalesce(e.state, 'closed') AS state,
       CASE WHEN regexp_full_match(e.merged_at, '{ISO_INSTANT_REGEX}') THEN try_cast(e.merged_at AS TIMESTAMPTZ) END
         AS merged_at,
       e.head.sha AS head_sha
FROM (SELECT repo_id, unnest(from_json(body, '[{{"id":"BIGINT","number":"BIGINT","state":"VARCHAR","title":"VARCHAR","user":{{"login":"VARCHAR"}},"merged_at":"VARCHAR","head":{{"sha":"VARCHAR"}}}}]')) AS e
      FROM ({KEPT_LIST_PAGES_SQL}) WHERE endpoint = 'pulls')
"""

SCAN_REVIEWS_SQL = f"""
SELECT repo_id, pr_number, e.user.login AS reviewer, e.state AS state
FROM (SELECT repo_id, pr_number, unnest(from_json(body, '[{{"user":{{"login":"VARCHAR"}},"state":"VARCHAR"}}]')) AS e
      FROM ({DISTINCT_RESPONSES_SQL})
      WHERE endpoint = 'reviews' AND http_status = 200 AND {IS_ARRAY_SQL})
"""

REVIEW_FETCH_OUTCOMES_SQL = f"""
SELECT repo_id, pr_number,
       coalesce(min(http_status) FILTER (WHERE http_status <> 200), 200) AS http_status,
       bool_and(coalesce(http_status = 200 AND {IS_ARRAY_SQL}, false)) AS ok,
       CAST(count(DISTINCT page) AS INTEGER) AS pages
FROM ({DISTINCT_RESPONSES_SQL}) WHERE endpoint = 'reviews' GROUP BY repo_id, pr_number
"""

SCAN_COMMIT_STATUS_SQL = f"""
SELECT repo_id, head_sha, http_status,
       CASE WHEN http_status = 200 AND {_IS_OBJECT} THEN json_extract_string(body, '$.state') END AS state,
       CAST(CASE WHEN http_status = 200 AND {_IS_OBJECT}
                 THEN coalesce(json_array_length(body, '$.statuses'), 0) END AS INTEGER) AS n_statuses,
       fetched_at
FROM ({DISTINCT_RESPONSES_SQL}) WHERE endpoint = 'status'
"""

FETCH_FAILURES_SQL = f"""
SELECT endpoint, org_name, repo_id, pr_number, head_sha, page, http_status, fetched_at
FROM ({DISTINCT_RESPONSES_SQL}) WHERE http_status <> 200
"""

MALFORMED_BODIES_SQL = f"""
SELECT endpoint, org_name, repo_id, pr_number, head_sha, page, fetched_at,
       CAST(length(body) AS INTEGER) AS body_chars
FROM ({DISTINCT_RESPONSES_SQL})
WHERE http_status = 200
  AND NOT CASE WHEN endpoint = 'status' THEN {_IS_OBJECT} ELSE {IS_ARRAY_SQL} END
"""
