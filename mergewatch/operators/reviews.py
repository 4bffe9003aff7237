"""Reviews: approvals, their counts, and the review patterns an auditor checks.

An approval is a review whose state is exactly ``APPROVED`` (a lower-case
``approved`` does not count). ``review_id`` identifies a review; a review
re-read on a later fetch counts once. The approval count of a PR counts
approving *reviews*, not people: a reviewer approving twice counts twice, a
later rejection does not cancel an approval, and self- or post-merge approvals
still count.

"No reviews" and "reviews unknown" are kept apart: a PR whose latest fetch of
any review page failed has an unknown (NULL) approval count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.verdicts import is_compliant
from mergewatch.operators.dedup import latest_rows
from mergewatch.operators.listings import CURRENT_LISTINGS_SQL, merged_listings

PR_KEY = ["repo_id", "pr_number"]


def _approvals(pr_reviews: DataFrame) -> DataFrame:
    return pr_reviews.filter(F.col("state") == "APPROVED")


def approved_reviews(pr_reviews: DataFrame) -> DataFrame:
    """One row per approving ``review_id``: ``review_id, repo_id, pr_number, reviewer_login, submitted_at``."""
    return latest_rows(_approvals(pr_reviews), ["review_id"]).select(
        "review_id", "repo_id", "pr_number", "reviewer_login", "submitted_at"
    )


def review_fetch_status(review_fetches: DataFrame) -> DataFrame:
    """Per PR with review fetches: ``fetched`` is true iff every page's latest fetch was 200."""
    latest_per_page = review_fetches.groupBy(*PR_KEY, "page").agg(
        F.max_by("http_status", "fetched_at").alias("http_status")
    )
    return latest_per_page.groupBy(*PR_KEY).agg(
        F.bool_and(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("fetched")
    )


def approval_counts(pr_reviews: DataFrame) -> DataFrame:
    """Per PR with at least one approval: ``n`` distinct approving review ids.

    Planned as two hash aggregations (distinct, then count), both combined
    map-side, so a PR with very many reviews never gathers them in one task.
    """
    return (
        _approvals(pr_reviews)
        .select(*PR_KEY, "review_id")
        .distinct()
        .groupBy(*PR_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_approvals(pr_reviews: DataFrame, review_fetches: DataFrame) -> DataFrame:
    """``repo_id, pr_number, approvers`` for every PR whose reviews were requested.

    ``approvers`` is NULL when the reviews could not be fetched, else the number
    of approving reviews (0 when there is none).
    """
    return (
        review_fetch_status(review_fetches)
        .join(approval_counts(pr_reviews), PR_KEY, "left")
        .select(
            *PR_KEY,
            F.when(F.col("fetched"), F.coalesce(F.col("n"), F.lit(0)))
            .cast("int")
            .alias("approvers"),
        )
    )


def review_state_counts(pr_reviews: DataFrame) -> DataFrame:
    """Per reviewed PR, distinct reviews by state: approved, changes_requested, commented, other."""
    known = F.col("state").isin("APPROVED", "CHANGES_REQUESTED", "COMMENTED")
    kind = F.when(known, F.lower("state")).otherwise("other")
    distinct = pr_reviews.select(*PR_KEY, kind.alias("kind"), "review_id").distinct()
    return distinct.groupBy(*PR_KEY).agg(
        *[F.count_if(F.col("kind") == name).alias(name) for name in ("approved", "changes_requested", "commented", "other")]
    )


def _named_approvals(pr_reviews: DataFrame) -> DataFrame:
    return _approvals(pr_reviews).filter(F.col("reviewer_login").isNotNull())


def repeat_approvals(pr_reviews: DataFrame) -> DataFrame:
    """Reviewers who approved one PR more than once: ``approvals`` distinct review ids."""
    return (
        _named_approvals(pr_reviews)
        .select(*PR_KEY, "reviewer_login", "review_id")
        .distinct()
        .groupBy(*PR_KEY, "reviewer_login")
        .agg(F.count(F.lit(1)).alias("approvals"))
        .filter(F.col("approvals") >= 2)
    )


def approvals_per_reviewer(pr_reviews: DataFrame) -> DataFrame:
    """Per reviewer login: approvals given, PRs approved, repositories touched."""
    reviews = _named_approvals(pr_reviews).select("reviewer_login", *PR_KEY, "review_id").distinct()
    prs = reviews.groupBy("reviewer_login", *PR_KEY).agg(F.count("*").alias("approvals"))
    repos = prs.groupBy("reviewer_login", "repo_id").agg(F.sum("approvals").alias("approvals"), F.count("*").alias("prs"))
    return repos.groupBy("reviewer_login").agg(
        F.sum("approvals").alias("approvals"), F.sum("prs").alias("prs"), F.count("*").alias("repos")
    )


def _approvals_on_merged(pr_reviews: DataFrame, pull_requests: DataFrame, condition) -> DataFrame:
    merged = merged_listings(pull_requests).select(
        "pr_id", "repo_id", F.col("number").alias("pr_number"), "merged_at", "author_login"
    )
    approvals = approved_reviews(pr_reviews).alias("r")
    m = merged.alias("m")
    cond = [
        F.col("r.repo_id") == F.col("m.repo_id"),
        F.col("r.pr_number") == F.col("m.pr_number"),
        condition,
    ]
    return approvals.join(m, cond, "inner")


def self_approvals(pr_reviews: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Approvals of merged PRs by the PR's own author (logins compared ignoring case)."""
    same_login = F.lower(F.col("r.reviewer_login")) == F.lower(F.col("m.author_login"))
    return _approvals_on_merged(pr_reviews, pull_requests, same_login).select(
        F.col("r.review_id").alias("review_id"),
        F.col("m.pr_id").alias("pr_id"),
        F.col("r.repo_id").alias("repo_id"),
        F.col("r.pr_number").alias("pr_number"),
        F.col("r.reviewer_login").alias("login"),
    )


def post_merge_approvals(pr_reviews: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Approvals submitted after the PR was merged, with ``hours_after`` the merge."""
    later = F.col("r.submitted_at") > F.col("m.merged_at")
    return _approvals_on_merged(pr_reviews, pull_requests, later).select(
        F.col("r.review_id").alias("review_id"),
        F.col("m.pr_id").alias("pr_id"),
        F.col("r.submitted_at").alias("submitted_at"),
        F.col("m.merged_at").alias("merged_at"),
        (
            (F.unix_micros(F.col("r.submitted_at")) - F.unix_micros(F.col("m.merged_at")))
            / F.lit(3_600_000_000.0)
        ).alias("hours_after"),
    )


def self_approved_only_merges(pr_reviews: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Merged PRs whose every approval came from the PR's own author (no second pair of eyes).

    The approval count treats these PRs as approved; an auditor applying the
    four-eyes rule does not. Logins compare ignoring case; an approval by a
    deleted account (NULL login) is not the author's. ``approvals`` counts the
    distinct approving reviews.
    """
    merged = merged_listings(pull_requests).select(
        "pr_id", "repo_id", F.col("number").alias("pr_number"), F.col("author_login").alias("author")
    )
    approvals = _approvals(pr_reviews).select(*PR_KEY, "review_id", "reviewer_login").distinct()
    joined = approvals.join(merged, PR_KEY, "inner")
    by_author = F.coalesce(F.lower(F.col("reviewer_login")) == F.lower(F.col("author")), F.lit(False))
    return (
        joined.groupBy("pr_id", *PR_KEY, "author")
        .agg(F.countDistinct("review_id").alias("approvals"), F.bool_and(by_author).alias("_only"))
        .filter(F.col("_only"))
        .drop("_only")
    )


def review_turnaround_by_repo(
    pr_reviews: DataFrame, pull_requests: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per repository: hours from opening a merged PR to its first approval, median and 90th percentile.

    Over merged PRs with at least one approval that has a submission time;
    ``prs`` is their number. Percentiles are approximate (rank error
    1/``accuracy``), computed with mergeable sketches.
    """
    merged = merged_listings(pull_requests).select(
        "pr_id", "repo_id", F.col("number").alias("pr_number"), "created_at"
    )
    first = (
        _approvals(pr_reviews)
        .filter(F.col("submitted_at").isNotNull())
        .groupBy(*PR_KEY)
        .agg(F.min("submitted_at").alias("first_approval"))
    )
    hours = (F.unix_micros("first_approval") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (
        merged.join(first, PR_KEY, "inner")
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("prs"),
            F.percentile_approx(hours, 0.5, accuracy).alias("median_hours"),
            F.percentile_approx(hours, 0.9, accuracy).alias("p90_hours"),
        )
    )


def decisive_reviews(pr_reviews: DataFrame) -> DataFrame:
    """Reviews that approve, block or were dismissed, by named reviewers, each as it was last fetched."""
    decisive = F.col("state").isin("APPROVED", "CHANGES_REQUESTED", "DISMISSED")
    columns = ["review_id", *PR_KEY, "reviewer_login", "state", "submitted_at", "fetched_at"]
    return latest_rows(pr_reviews.select(columns), ["review_id"]).filter(decisive & F.col("reviewer_login").isNotNull()).drop("fetched_at")


def approvals_in_force(report: DataFrame, pr_reviews: DataFrame) -> DataFrame:
    """Per PR of the report, how many others approved or blocked it when it was merged, and the verdict on that.

    A reviewer's last decisive review up to the merge counts: a later request
    for changes takes an approval back, comments do not. The author's own
    reviews never count (logins compare ignoring case). Both numbers are NULL
    where the reviews could not be fetched.

    The report is joined with its reviews once. What follows aggregates by PR
    and reviewer and then by PR, so a PR with very many reviews is reduced
    where its rows are read.
    """
    r, m = F.lower("r.reviewer_login"), F.lower("m.author")
    before_merge = F.col("r.submitted_at") <= F.col("m.merged_at")
    same_pr = [F.col(f"r.{key}") == F.col(f"m.{key}") for key in PR_KEY]
    columns = ["pr_id", *PR_KEY, "approvers", "is_compliant", "CHECKS_PASSED"]
    joined = report.alias("m").join(decisive_reviews(pr_reviews).alias("r"), [*same_pr, before_merge, ~r.eqNullSafe(m)], "left")
    last = joined.groupBy(*[F.col(f"m.{name}") for name in columns], r.alias("reviewer")).agg(
        F.max_by("r.state", F.struct("r.submitted_at", "r.review_id")).alias("state")
    )
    counts = last.groupBy(*columns).agg(
        *[F.count_if(F.col("state") == state).cast("int").alias(name) for name, state in (("in_force", "APPROVED"), ("blocking", "CHANGES_REQUESTED"))]
    )
    known = F.col("approvers").isNotNull()
    in_force = F.when(known, F.col("in_force"))
    return counts.select(
        "pr_id",
        *PR_KEY,
        "approvers",
        "is_compliant",
        in_force.alias("in_force"),
        F.when(known, F.col("blocking")).alias("blocking"),
        is_compliant(in_force, F.col("CHECKS_PASSED")).alias("compliant_in_force"),
    )


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

APPROVED_REVIEWS_SQL = """
SELECT review_id, repo_id, pr_number, reviewer_login, submitted_at FROM pr_reviews
WHERE state = 'APPROVED'
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC) = 1
"""

COUNT_APPROVALS_SQL = """
WITH page_status AS (
  SELECT repo_id, pr_number, page, arg_max(http_status, fetched_at) AS http_status
  FROM review_fetches GROUP BY ALL
), fetched AS (
  SELECT repo_id, pr_number, bool_and(coalesce(http_status = 200, false)) AS ok
  FROM page_status GROUP BY ALL
), approvals AS (
  SELECT repo_id, pr_number, count(DISTINCT review_id) AS n
  FROM pr_reviews WHERE state = 'APPROVED' GROUP BY ALL
)
SELECT f.repo_id, f.pr_number,
       CAST(CASE WHEN f.ok THEN coalesce(a.n, 0) END AS INTEGER) AS approvers
FROM fetched f LEFT JOIN approvals a USING (repo_id, pr_number)
"""

REVIEW_STATE_COUNTS_SQL = """
SELECT repo_id, pr_number,
       count(DISTINCT review_id) FILTER (WHERE state = 'APPROVED') AS approved,
       count(DISTINCT review_id) FILTER (WHERE state = 'CHANGES_REQUESTED') AS changes_requested,
       count(DISTINCT review_id) FILTER (WHERE state = 'COMMENTED') AS commented,
       count(DISTINCT review_id) FILTER (WHERE state IS NULL
             OR state NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED')) AS other
FROM pr_reviews GROUP BY repo_id, pr_number
"""

REPEAT_APPROVALS_SQL = """
SELECT repo_id, pr_number, reviewer_login, count(DISTINCT review_id) AS approvals
FROM pr_reviews WHERE state = 'APPROVED' AND reviewer_login IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT review_id) >= 2
"""

APPROVALS_PER_REVIEWER_SQL = """
SELECT reviewer_login, count(DISTINCT review_id) AS approvals,
       count(DISTINCT (repo_id, pr_number)) AS prs, count(DISTINCT repo_id) AS repos
FROM pr_reviews WHERE state = 'APPROVED' AND reviewer_login IS NOT NULL
GROUP BY reviewer_login
"""

_MERGED_WITH_AUTHOR_SQL = f"""
SELECT pr_id, repo_id, number AS pr_number, merged_ts AS merged_at, author_login
FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed AND merged_ts IS NOT NULL
"""

SELF_APPROVALS_SQL = f"""
SELECT r.review_id, m.pr_id, r.repo_id, r.pr_number, r.reviewer_login AS login
FROM ({APPROVED_REVIEWS_SQL}) r JOIN ({_MERGED_WITH_AUTHOR_SQL}) m
  ON r.repo_id = m.repo_id AND r.pr_number = m.pr_number
WHERE lower(r.reviewer_login) = lower(m.author_login)
"""

POST_MERGE_APPROVALS_SQL = f"""
SELECT r.review_id, m.pr_id, r.submitted_at, m.merged_at,
       (epoch_us(r.submitted_at) - epoch_us(m.merged_at)) / 3600000000.0 AS hours_after
FROM ({APPROVED_REVIEWS_SQL}) r JOIN ({_MERGED_WITH_AUTHOR_SQL}) m
  ON r.repo_id = m.repo_id AND r.pr_number = m.pr_number
WHERE r.submitted_at > m.merged_at
"""

SELF_APPROVED_ONLY_MERGES_SQL = f"""
WITH merged AS (
  SELECT pr_id, repo_id, number AS pr_number, author_login AS author
  FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed AND merged_ts IS NOT NULL
), approvals AS (
  SELECT DISTINCT repo_id, pr_number, review_id, reviewer_login FROM pr_reviews WHERE state = 'APPROVED'
)
SELECT m.pr_id, m.repo_id, m.pr_number, m.author, count(DISTINCT a.review_id) AS approvals
FROM approvals a JOIN merged m ON a.repo_id = m.repo_id AND a.pr_number = m.pr_number
GROUP BY m.pr_id, m.repo_id, m.pr_number, m.author
HAVING bool_and(coalesce(lower(a.reviewer_login) = lower(m.author), false))
"""

# Exact turnaround hours per merged PR, for checking the approximate percentiles.
TURNAROUND_HOURS_SQL = f"""
WITH merged AS (
  SELECT repo_id, number AS pr_number, created_at
  FROM ({CURRENT_LISTINGS_SQL}) WHERE is_closed AND merged_ts IS NOT NULL
), first AS (
  SELECT repo_id, pr_number, min(submitted_at) AS first_approval FROM pr_reviews
  WHERE state = 'APPROVED' AND submitted_at IS NOT NULL GROUP BY ALL
)
SELECT m.repo_id, list((epoch_us(f.first_approval) - epoch_us(m.created_at)) / 3600000000.0) AS hours
FROM merged m JOIN first f ON f.repo_id = m.repo_id AND f.pr_number = m.pr_number
GROUP BY m.repo_id
"""

# Takes the report as a view named "report".
APPROVALS_IN_FORCE_SQL = """
WITH latest AS (
  SELECT * FROM pr_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC) = 1
), last AS (
  SELECT m.pr_id, r.state
  FROM report m JOIN latest r ON r.repo_id = m.repo_id AND r.pr_number = m.pr_number
  WHERE r.submitted_at <= m.merged_at AND r.state IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED')
    AND r.reviewer_login IS NOT NULL AND lower(r.reviewer_login) IS DISTINCT FROM lower(m.author)
  QUALIFY row_number() OVER (PARTITION BY m.pr_id, lower(r.reviewer_login) ORDER BY r.submitted_at DESC, r.review_id DESC) = 1
), counted AS (
  SELECT m.*,
         CASE WHEN approvers IS NOT NULL THEN
           CAST((SELECT count(*) FROM last l WHERE l.pr_id = m.pr_id AND l.state = 'APPROVED') AS INTEGER) END AS in_force,
         CASE WHEN approvers IS NOT NULL THEN
           CAST((SELECT count(*) FROM last l WHERE l.pr_id = m.pr_id AND l.state = 'CHANGES_REQUESTED') AS INTEGER) END AS blocking
  FROM report m
)
SELECT pr_id, repo_id, pr_number, approvers, is_compliant, in_force, blocking,
       CASE WHEN CHECKS_PASSED IS NULL THEN 'NULL' WHEN in_force > 0 AND CHECKS_PASSED = 'true' THEN 'true' ELSE 'false' END
         AS compliant_in_force
FROM counted
"""
