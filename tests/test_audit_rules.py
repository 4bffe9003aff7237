"""Required checks, approvals in force, comparison and sampling, on rows written by hand.

All repositories, logins and dates are made up for the tests.
"""

from datetime import datetime, timedelta, timezone
from hashlib import sha256

import pytest

from mergewatch.operators.reviews import approvals_in_force
from mergewatch.plans.comparison import audit_sample, compare_reports
from mergewatch.plans.required_checks import merges_past_required_checks, merges_with_requirements, required_checks_report
from mergewatch.sources.tables import Crawl

T0 = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


REQUIRED = "repo_id long, http_status int, contexts array<string>, fetched_at timestamp"
CHECKS = "array<struct<context: string, state: string, updated_at: timestamp>>"


def crawl(spark, statuses):
    """One approved and merged PR in each of the repositories 1 to 7; ``statuses`` maps repositories to (HTTP status, checks)."""
    ids = range(1, 8)
    return Crawl(
        spark.createDataFrame([(i, f"r{i}", "Acme", "acme") for i in ids], "repo_id long, repo_name string, owner_login string, org_name string"),
        spark.createDataFrame(
            [(100 + i, i, 1, "t", "Dev", "closed", "2024-05-01T12:00:00Z", "sha", 1, T0) for i in ids],
            "pr_id long, repo_id long, number long, title string, author_login string, state string, merged_at string, head_sha string, page int, fetched_at timestamp",
        ),
        spark.createDataFrame(
            [(i, i, 1, "Rev", "APPROVED", at(-1), T0) for i in ids],
            "review_id long, repo_id long, pr_number long, reviewer_login string, state string, submitted_at timestamp, fetched_at timestamp",
        ),
        spark.createDataFrame([(i, 1, 1, 200, T0) for i in ids], "repo_id long, pr_number long, page int, http_status int, fetched_at timestamp"),
        spark.createDataFrame(
            [(i, "sha", status, "failure", checks, T0) for i, (status, checks) in statuses.items()],
            f"repo_id long, sha string, http_status int, state string, statuses {CHECKS}, fetched_at timestamp",
        ),
    )


def test_required_checks_decide(spark):
    good = [("build", "success", at(0)), ("lint", "failure", at(0))]
    again = [("build", "success", at(0)), ("build", "failure", at(1)), ("build", "success", None)]
    tied = [("build", "success", at(0)), ("build", "error", at(0))]
    statuses = {1: (200, good), 2: (200, again), 3: (502, None), 4: (200, good), 5: (200, good), 7: (200, tied)}
    required = [
        (1, 200, ["build", "build", None], at(1)),
        (1, 200, ["lint"], at(0)),  # asked again later, with another answer
        (2, 200, ["build"], at(0)),
        (3, 200, ["build", "lint"], at(0)),
        (4, 404, None, at(0)),  # not protected
        (5, 502, None, at(0)),  # unknown
        (6, 200, ["build"], at(0)),  # no status was fetched
        (7, 200, ["build"], at(0)),
    ]
    merges = merges_with_requirements(crawl(spark, statuses), spark.createDataFrame(required, REQUIRED))
    rows = {r.repo_id: (r.required, r.unmet, r.required_passed, r.is_compliant) for r in required_checks_report(merges).collect()}
    assert rows == {
        1: (1, 0, True, "true"),  # a failed check that is not required does not matter
        2: (1, 1, False, "false"),
        3: (2, 2, False, "false"),
        4: (0, 0, True, "true"),
        5: (None, None, None, "NULL"),
        6: (1, 1, False, "false"),
        7: (1, 1, False, "false"),
    }
    past = sorted((r.repo_id, r.context, r.status_known, r.state) for r in merges_past_required_checks(merges).collect())
    assert past == [(2, "build", True, "failure"), (3, "build", False, None), (3, "lint", False, None), (6, "build", False, None), (7, "build", True, "error")]


def test_a_repository_without_an_answer_has_unknown_requirements(spark):
    merges = merges_with_requirements(crawl(spark, {1: (200, [])}), spark.createDataFrame([], REQUIRED))
    assert {r.is_compliant for r in required_checks_report(merges).collect()} == {"NULL"}


@pytest.mark.parametrize(
    "reviews, expected",
    [
        ([("Ann", "APPROVED", -2)], (1, 0, "true")),
        ([("Ann", "APPROVED", -2), ("ann", "CHANGES_REQUESTED", -1)], (0, 1, "false")),
        ([("Ann", "APPROVED", -2), ("Ann", "DISMISSED", -1)], (0, 0, "false")),
        ([("Ann", "CHANGES_REQUESTED", -2), ("Ann", "APPROVED", -1), ("Ann", "COMMENTED", 0)], (1, 0, "true")),
        ([("Ann", "CHANGES_REQUESTED", -1), ("Ann", "APPROVED", -1)], (1, 0, "true")),  # a tie: the later review id
        ([("Ann", "APPROVED", 0), ("Bob", "APPROVED", 1)], (1, 0, "true")),  # after the merge is too late
        ([("DEV", "APPROVED", -1), (None, "APPROVED", -1), ("Ann", "approved", -1)], (0, 0, "false")),
        ([("Ann", "PENDING", None)], (0, 0, "false")),
    ],
)
def test_approvals_that_stood_at_the_merge(spark, reviews, expected):
    report = spark.createDataFrame(
        [(1, 7, 3, "Dev", T0, 1, "true", "true"), (2, 7, 4, None, T0, None, "true", "false")],
        "pr_id long, repo_id long, pr_number long, author string, merged_at timestamp, approvers int, CHECKS_PASSED string, is_compliant string",
    )
    rows = [(i, 7, 3, login, state, None if hours is None else at(hours), T0) for i, (login, state, hours) in enumerate(reviews)]
    table = spark.createDataFrame(
        rows + rows[:1], "review_id long, repo_id long, pr_number long, reviewer_login string, state string, submitted_at timestamp, fetched_at timestamp"
    )
    found = {r.pr_id: (r.in_force, r.blocking, r.compliant_in_force) for r in approvals_in_force(report, table).collect()}
    assert found == {1: expected, 2: (None, None, "false")}


def test_comparison_of_reports(spark):
    columns = "pr_id long, repo_id long, pr_number long, passed_CR string, is_compliant string"
    earlier = spark.createDataFrame([(1, 1, 1, "true", "true"), (2, 1, 2, "true", "NULL"), (3, 1, 3, "true", "true")], columns)
    later = spark.createDataFrame([(1, 1, 1, "true", "true"), (2, 1, 2, "true", "false"), (4, 1, 4, "false", "NULL")], columns)
    forth = {r.pr_id: tuple(r)[3:] for r in compare_reports(earlier, later).collect()}
    assert forth == {
        2: ("changed", "true", "true", "NULL", "false"),
        3: ("removed", "true", None, "true", None),
        4: ("added", None, "false", None, "NULL"),
    }
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {r.pr_id: (swapped[r.change], r.passed_CR_after, r.passed_CR_before, r.is_compliant_after, r.is_compliant_before) for r in compare_reports(later, earlier).collect()}
    assert back == forth
    assert compare_reports(later, later).count() == 0


def test_samples_are_reproducible_and_nested(spark):
    rows = [(i, "big" if i % 10 else "small", "r", i, "a", T0, 1, "true", "true") for i in range(500)]
    report = spark.createDataFrame(
        rows, "pr_id long, org_name string, repo_name string, pr_number long, author string, merged_at timestamp, approvers int, CHECKS_PASSED string, is_compliant string"
    )
    small, large = (audit_sample(report.repartition(parts), size, seed=7).collect() for parts, size in ((3, 20), (7, 60)))
    assert {r.pr_id for r in small} < {r.pr_id for r in large}
    assert {(r.org_name, r.population) for r in large} == {("big", 450), ("small", 50)} and len(large) == 110
    draws = sorted((sha256(f"7:{i}".encode()).hexdigest(), i) for i in range(500) if i % 10)
    assert sorted((r.draw, r.pr_id) for r in small if r.org_name == "big") == draws[:20]
