"""The audit's rules on small hand-built rows, odd rows included.

All logins, ids and SHAs below are made up for the tests.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mergewatch.functions.filters import apply_filters, parse_day
from mergewatch.functions.verdicts import with_verdicts
from mergewatch.operators.joins import lookup_join
from mergewatch.operators.listings import closed_pulls, merged_pulls
from mergewatch.operators.reviews import count_approvals
from mergewatch.operators.statuses import commit_check_flags
from mergewatch.plans.facts import latest_merges, newest_first

UTC = timezone.utc


def ts(*parts):
    return datetime(*parts, tzinfo=UTC)


STATUS_DDL = (
    "repo_id bigint, sha string, http_status int, state string, "
    "statuses array<struct<context:string,state:string,updated_at:timestamp>>, fetched_at timestamp"
)


def test_check_flags_truth_table(spark):
    check = [("ci", "success", None)]
    rows = [
        (1, "a", 200, "success", check, ts(2026, 1, 1)),
        (1, "b", 200, "failure", check * 2, ts(2026, 1, 1)),
        (1, "c", 200, "pending", check, ts(2026, 1, 1)),
        (1, "d", 200, None, check, ts(2026, 1, 1)),
        (1, "e", 200, "success", [], ts(2026, 1, 1)),
        (1, "f", 200, "pending", None, ts(2026, 1, 1)),
        (1, "g", 404, None, None, ts(2026, 1, 1)),
        # A later fetch replaces an earlier one.
        (1, "h", 500, None, None, ts(2026, 1, 1)),
        (1, "h", 200, "success", check, ts(2026, 1, 2)),
        # The same SHA in another repository is another commit.
        (2, "a", 200, "failure", check, ts(2026, 1, 1)),
    ]
    got = {
        (r.repo_id, r.sha): (r.has_checks, r.CHECKS_PASSED)
        for r in commit_check_flags(spark.createDataFrame(rows, STATUS_DDL)).collect()
    }
    assert got == {
        (1, "a"): (True, "true"),
        (1, "b"): (True, "false"),
        (1, "c"): (True, "false"),
        (1, "d"): (True, "false"),
        (1, "e"): (False, None),
        (1, "f"): (False, None),
        (1, "g"): (False, "false"),
        (1, "h"): (True, "true"),
        (2, "a"): (True, "false"),
    }


def test_verdict_truth_table(spark):
    cases = [
        # approvers, has_checks, CHECKS_PASSED -> passed_CR, is_compliant
        (2, True, "true", "true", "true"),
        (1, True, "false", "true", "false"),
        (1, False, None, "false", "NULL"),
        (1, False, "false", "false", "false"),
        (0, True, "true", "false", "false"),
        (0, True, "false", "false", "false"),
        (0, False, None, "false", "NULL"),
        (0, False, "false", "false", "false"),
        (None, True, "true", "false", "false"),
        (None, None, None, "false", "NULL"),
        (1, False, "true", "false", "true"),
    ]
    df = spark.createDataFrame(
        [(i, a, h, c) for i, (a, h, c, _, _) in enumerate(cases)],
        "i int, approvers int, has_checks boolean, CHECKS_PASSED string",
    )
    got = {r.i: (r.passed_CR, r.is_compliant) for r in with_verdicts(df).collect()}
    assert got == {i: (p, c) for i, (_, _, _, p, c) in enumerate(cases)}


REVIEW_DDL = "review_id bigint, repo_id bigint, pr_number bigint, reviewer_login string, state string, fetched_at timestamp"
FETCH_DDL = "repo_id bigint, pr_number bigint, page int, http_status int, fetched_at timestamp"


def test_count_approvals_rules(spark):
    t = ts(2026, 1, 1)
    reviews = spark.createDataFrame(
        [
            (1, 7, 1, "Rev-A", "APPROVED", t),
            (2, 7, 1, "Rev-A", "APPROVED", t),  # same reviewer again: counts
            (2, 7, 1, "Rev-A", "APPROVED", t),  # exact repeat: once
            (3, 7, 1, "Rev-A", "CHANGES_REQUESTED", t),  # does not cancel
            (4, 7, 2, "Rev-B", "approved", t),  # lower case: not an approval
            (5, 7, 2, None, "COMMENTED", t),
            (6, 8, 1, None, "APPROVED", t),  # other repository, same number; deleted account counts
            (7, 7, 3, "Rev-C", "APPROVED", t),
        ],
        REVIEW_DDL,
    )
    fetches = spark.createDataFrame(
        [
            (7, 1, 1, 200, t),
            (7, 2, 1, 200, t),
            (8, 1, 1, 200, t),
            (7, 3, 1, 500, t),  # failed, then fetched again fine
            (7, 3, 1, 200, ts(2026, 1, 2)),
            (7, 4, 1, 200, t),
            (7, 4, 2, 502, t),  # one page failed: unknown
            (7, 5, 1, 200, t),  # fetched, no reviews
        ],
        FETCH_DDL,
    )
    got = {(r.repo_id, r.pr_number): r.approvers for r in count_approvals(reviews, fetches).collect()}
    assert got == {(7, 1): 2, (7, 2): 0, (8, 1): 1, (7, 3): 1, (7, 4): None, (7, 5): 0}


PULL_DDL = (
    "pr_id bigint, repo_id bigint, number bigint, title string, author_login string, state string, "
    "merged_at string, head_sha string, page int, fetched_at timestamp"
)


def test_merged_pulls_take_the_latest_listing(spark):
    t1, t2 = ts(2026, 1, 1), ts(2026, 1, 2)
    pulls = spark.createDataFrame(
        [
            (1, 9, 1, "a", "Dev", "closed", "2024-03-01T10:00:00Z", "s1", 1, t1),
            (1, 9, 1, "a", "Dev", "closed", "2024-03-01T10:00:00Z", "s1", 1, t1),  # exact copy
            (2, 9, 2, "b", "Dev", "open", None, "s2", 1, t1),
            (2, 9, 2, "b", "Dev", "closed", "2024-03-02T00:00:00Z", "s2", 2, t2),  # later listing wins
            (3, 9, 3, "c", "Dev", None, "2024-03-03T00:00:00Z", "s3", 1, t1),  # missing state: closed
            (4, 9, 4, "d", "Dev", "closed", "", "s4", 1, t1),  # empty: not merged
            (5, 9, 5, "e", "Dev", "closed", None, "s5", 1, t1),
            (6, 9, 6, "f", "Dev", "closed", "not a time", "s6", 1, t1),
            (7, 9, 7, "g", "Dev", "open", "2024-03-04T00:00:00Z", "s7", 1, t1),
            (8, 9, 8, "h", "Dev", "Closed", "2024-03-04T00:00:00Z", "s8", 1, t1),  # compared exactly
        ],
        PULL_DDL,
    )
    merged = {r.pr_id: r.merged_at for r in merged_pulls(pulls).collect()}
    assert set(merged) == {1, 2, 3}
    assert merged[2] == datetime(2024, 3, 2, 0, 0)
    assert {r.pr_id for r in closed_pulls(pulls).collect()} == {1, 2, 3, 4, 5, 6}


REPORT_DDL = "pr_id bigint, author string, repo_name string, merged_at timestamp, passed_CR string, CHECKS_PASSED string, is_compliant string"


@pytest.fixture
def report(spark):
    rows = [
        (1, "Dev-One", "Billing_API", ts(2024, 2, 29, 23, 59, 59), "true", "true", "true"),
        (2, "Dev-One", "Billing-API", ts(2024, 3, 1, 0, 0, 0), "false", None, "NULL"),
        (3, "dev-one2", "billing_api_v2", ts(2024, 3, 1, 23, 59, 59), "true", "false", "false"),
        (4, " dev-one", "docs", ts(2024, 3, 2, 0, 0, 0), "false", "false", "false"),
        (5, None, "a%b", None, "false", None, "NULL"),
    ]
    return spark.createDataFrame(rows, REPORT_DDL)


def _ids(df):
    return sorted(r.pr_id for r in df.collect())


def test_report_filters(report):
    assert _ids(apply_filters(report, start_date="2024-03-01")) == [2, 3, 4]
    assert _ids(apply_filters(report, end_date="2024-03-01")) == [1, 2, 3]
    assert _ids(apply_filters(report, author="DEV-ONE")) == [1, 2]
    assert _ids(apply_filters(report, repo="g_a")) == [1, 3]
    assert _ids(apply_filters(report, repo="%")) == [5]
    assert _ids(apply_filters(report, passed_CR=True)) == [1, 3]
    assert _ids(apply_filters(report, passed_checks=True)) == [1]
    assert _ids(apply_filters(report, is_compliant=True)) == [1]
    assert _ids(apply_filters(report, PR_merged=True)) == [1, 2, 3, 4]
    assert _ids(apply_filters(report, author="", repo=None)) == [1, 2, 3, 4, 5]
    assert _ids(apply_filters(report, start_date="2024-03-01", end_date="2024-03-01", passed_CR=True)) == [3]


@pytest.mark.parametrize("bad", ["2024-3-1", "2024/03/01", "2024-02-30", "yesterday", " 2024-03-01"])
def test_days_are_validated(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


def test_newest_first_puts_null_merges_last(report):
    assert [r.pr_id for r in newest_first(report).collect()] == [4, 3, 2, 1, 5]
    assert [r.pr_id for r in latest_merges(report, 2).collect()] == [4, 3]


def test_salted_join_equals_broadcast_join(spark):
    facts = spark.range(0, 5000).select(
        F.col("id").alias("pr_id"),
        # One hot repository holding most rows, plus a few others and an unknown one.
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("repo_id"),
    )
    dim = spark.createDataFrame([(1, "hot"), (2, "b"), (3, "c"), (4, "d")], "repo_id long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        a = sorted(map(tuple, lookup_join(facts, dim, ["repo_id"], how).collect()))
        b = sorted(map(tuple, lookup_join(facts, dim, ["repo_id"], how, max_broadcast_rows=0).collect()))
        assert a == b and a, how
