"""What the report said about each pull request at any time, and since when.

Evidence arrives late: a review page that failed is fetched again, a status turns
up a day after the listing. The report of an instant is built from what had been
fetched by then, so each piece of evidence holds from its own fetch to the next
one for the same thing:

* a listing, until the PR is listed again
* whether the PR is approved, until a review page's outcome or the first approval changes it
* the checks of a commit, until its status is fetched again

The times a PR was listed as merged are cut wherever its approval or its checks
change, and neighbouring pieces with equal verdicts are joined. Every step is keyed
by the PR or the commit. No report is computed twice and no instant is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergewatch.functions.instants import parse_instant
from mergewatch.functions.verdicts import checks_passed, has_checks, with_verdicts
from mergewatch.operators.joins import lookup_join
from mergewatch.operators.listings import ISO_INSTANT_REGEX, is_closed
from mergewatch.operators.reviews import PR_KEY
from mergewatch.session import materialize
from mergewatch.sources.tables import Crawl

COMMIT = ["repo_id", "head_sha"]
VERDICTS = ["passed_CR", "is_compliant"]


def _until_next(rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """``since`` and ``until`` (NULL: to the end) in place of ``fetched_at``: each row holds until its key's next row.

    Of rows fetched at the same instant only the last one holds for any time.
    """
    following = F.lead("fetched_at").over(Window.partitionBy(*key).orderBy("fetched_at", *order))
    held = rows.withColumn("until", following).withColumnRenamed("fetched_at", "since")
    return held.filter(F.col("until").isNull() | (F.col("since") < F.col("until")))


def merged_periods(pull_requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """When each PR of a known repository was listed as merged, with its number and head commit."""
    merged = is_closed() & parse_instant("merged_at").isNotNull()
    listed = pull_requests.select(
        "pr_id", "repo_id", F.col("number").alias("pr_number"), "head_sha", "fetched_at", "page", merged.alias("merged")
    )
    periods = _until_next(listed, ["pr_id"], ["page"]).filter("merged").drop("page", "merged")
    return lookup_join(periods, repositories.select("repo_id"), ["repo_id"], "left_semi")


def approval_periods(pr_reviews: DataFrame, review_fetches: DataFrame) -> DataFrame:
    """When each PR counted as approved or not.

    It is approved while it has an approving review and no review page whose
    latest fetch failed. Only the first approval matters, and the failed pages are
    counted by adding up how each fetch changes its page.
    """
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True)).cast("int")
    before = F.lag(failed, 1, 0).over(Window.partitionBy(*PR_KEY, "page").orderBy("fetched_at"))
    # Dealt by the PR, pages need no shuffle of their own.
    fetches = review_fetches.repartition(*PR_KEY).select(
        *PR_KEY, "fetched_at", (failed - before).alias("failed_pages"), F.lit(1).alias("fetches"), F.lit(0).alias("approvals")
    )
    approvals = pr_reviews.filter(F.col("state") == "APPROVED").groupBy(*PR_KEY).agg(F.min("fetched_at").alias("fetched_at"))
    events = fetches.unionByName(
        approvals.withColumns({"failed_pages": F.lit(0), "fetches": F.lit(0), "approvals": F.lit(1)})
    )
    # Ordered by time alone, a running sum takes in all events of the same instant.
    so_far = Window.partitionBy(*PR_KEY).orderBy("fetched_at")

    def total(name: str) -> Column:
        return F.sum(name).over(so_far)

    approved = (total("failed_pages") == 0) & (total("fetches") > 0) & (total("approvals") > 0)
    return _until_next(events.select(*PR_KEY, "fetched_at", approved.alias("approved")), PR_KEY)


def check_periods(commit_statuses: DataFrame) -> DataFrame:
    """When each commit had which check flags, as the struct ``checks``."""
    status, count = F.col("http_status"), F.coalesce(F.array_size("statuses"), F.lit(0))
    flags = F.struct(
        has_checks(status, count).alias("has_checks"), checks_passed(status, count, F.col("state")).alias("CHECKS_PASSED")
    )
    rows = commit_statuses.select("repo_id", F.col("sha").alias("head_sha"), "fetched_at", flags.alias("checks"))
    return _until_next(rows, COMMIT)


def _changes_within(merged: DataFrame, evidence: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Each ``value`` that held during a merged period, at the instant (``at``) from which it did."""
    m, e = merged.alias("m"), evidence.alias("e")
    overlap = [
        *[F.col(f"m.{name}") == F.col(f"e.{name}") for name in key],
        F.col("e.until").isNull() | (F.col("e.until") > F.col("m.since")),
        F.col("m.until").isNull() | (F.col("e.since") < F.col("m.until")),
    ]
    return m.join(e, overlap).select(
        "m.pr_id", "m.since", "m.until", F.greatest("m.since", "e.since").alias("at"), F.col(f"e.{value}").alias(value)
    )


def verdict_history(crawl: Crawl) -> DataFrame:
    """``pr_id, valid_from, valid_to, passed_CR, is_compliant``: one row per longest period with the same verdicts.

    ``valid_to`` is the first instant after the period, NULL if it lasts. A PR that a
    later listing shows as not merged has no verdict until it is listed as merged again.
    """
    merged = materialize(merged_periods(crawl.pull_requests, crawl.repositories))  # read three times below
    changes = (
        merged.select("pr_id", "since", "until", F.col("since").alias("at"))
        .unionByName(
            _changes_within(merged, approval_periods(crawl.pr_reviews, crawl.review_fetches), PR_KEY, "approved"),
            allowMissingColumns=True,
        )
        .unionByName(_changes_within(merged, check_periods(crawl.commit_statuses), COMMIT, "checks"), allowMissingColumns=True)
        .repartition("pr_id")  # serves all windows below
    )
    period = Window.partitionBy("pr_id", "since").orderBy("at")
    approved = F.last("approved", ignorenulls=True).over(period)
    checks = F.last("checks", ignorenulls=True).over(period)
    known = changes.select(
        "pr_id",
        F.col("at").alias("valid_from"),
        F.coalesce(F.lead("at").over(period), "until").alias("valid_to"),
        approved.cast("int").alias("approvers"),
        checks.alias("checks"),
    ).filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    pieces = with_verdicts(
        known.select(
            "pr_id",
            "valid_from",
            "valid_to",
            "approvers",
            F.coalesce("checks.has_checks", F.lit(False)).alias("has_checks"),
            F.when(F.col("checks").isNull(), "false").otherwise(F.col("checks.CHECKS_PASSED")).alias("CHECKS_PASSED"),
        )
    )

    in_time = Window.partitionBy("pr_id").orderBy("valid_from")
    goes_on = F.lag(F.struct("valid_to", *VERDICTS)).over(in_time) == F.struct(F.col("valid_from").alias("valid_to"), *VERDICTS)
    started = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    numbered = pieces.withColumn("_started", started).withColumn("_period", F.sum("_started").over(in_time))
    return numbered.groupBy("pr_id", "_period", *VERDICTS).agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")
    ).select("pr_id", "valid_from", "valid_to", *VERDICTS)


# The result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests:
# the report is evaluated anew at every instant at which anything about a PR was fetched.

VERDICT_HISTORY_SQL = f"""
WITH instants AS (
  SELECT pr_id, fetched_at AS t FROM pull_requests
  UNION SELECT p.pr_id, f.fetched_at FROM pull_requests p JOIN review_fetches f ON f.repo_id = p.repo_id AND f.pr_number = p.number
  UNION SELECT p.pr_id, r.fetched_at FROM pull_requests p JOIN pr_reviews r ON r.repo_id = p.repo_id AND r.pr_number = p.number
  UNION SELECT p.pr_id, s.fetched_at FROM pull_requests p JOIN commit_statuses s ON s.repo_id = p.repo_id AND s.sha = p.head_sha
),
listed AS (
  SELECT i.pr_id, i.t, p.repo_id, p.number, p.head_sha,
         (p.state IS NULL OR p.state = 'closed') AND p.repo_id IN (SELECT repo_id FROM repositories)
           AND CASE WHEN regexp_full_match(p.merged_at, '{ISO_INSTANT_REGEX}')
                    THEN try_cast(p.merged_at AS TIMESTAMPTZ) END IS NOT NULL AS merged
  FROM instants i JOIN pull_requests p ON p.pr_id = i.pr_id AND p.fetched_at <= i.t
  QUALIFY row_number() OVER (PARTITION BY i.pr_id, i.t ORDER BY p.fetched_at DESC, p.page DESC) = 1
),
fetched AS (
  SELECT pr_id, t, bool_and(http_status = 200) AS ok FROM (
    SELECT l.pr_id, l.t, f.page, arg_max(f.http_status, f.fetched_at) AS http_status
    FROM listed l JOIN review_fetches f ON f.repo_id = l.repo_id AND f.pr_number = l.number AND f.fetched_at <= l.t
    GROUP BY ALL
  ) GROUP BY ALL
),
approved AS (
  SELECT DISTINCT l.pr_id, l.t
  FROM listed l JOIN pr_reviews r ON r.repo_id = l.repo_id AND r.pr_number = l.number AND r.fetched_at <= l.t
  WHERE r.state = 'APPROVED'
),
status AS (
  SELECT l.pr_id, l.t, s.http_status = 200 AS ok, s.state, coalesce(len(s.statuses), 0) AS n
  FROM listed l JOIN commit_statuses s ON s.repo_id = l.repo_id AND s.sha = l.head_sha AND s.fetched_at <= l.t
  QUALIFY row_number() OVER (PARTITION BY l.pr_id, l.t ORDER BY s.fetched_at DESC) = 1
),
verdicts AS (
  SELECT l.pr_id, l.t,
         CASE WHEN l.merged THEN
           CASE WHEN f.ok AND a.t IS NOT NULL AND s.ok AND s.n > 0 THEN 'true' ELSE 'false' END END AS passed_CR,
         CASE WHEN l.merged THEN
           CASE WHEN s.ok AND s.n = 0 THEN 'NULL'
                WHEN f.ok AND a.t IS NOT NULL AND s.ok AND s.state = 'success' THEN 'true' ELSE 'false' END END AS is_compliant
  FROM listed l LEFT JOIN fetched f USING (pr_id, t) LEFT JOIN approved a USING (pr_id, t) LEFT JOIN status s USING (pr_id, t)
),
changes AS (
  SELECT * FROM verdicts
  WINDOW w AS (PARTITION BY pr_id ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR (passed_CR, is_compliant) IS DISTINCT FROM (lag(passed_CR) OVER w, lag(is_compliant) OVER w)
)
SELECT pr_id, t AS valid_from, lead(t) OVER (PARTITION BY pr_id ORDER BY t) AS valid_to, passed_CR, is_compliant
FROM changes QUALIFY passed_CR IS NOT NULL
"""
