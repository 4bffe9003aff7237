"""Hand-written cases: JSON validity, review counts, verdicts without ANSI mode, upserts, list ends."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mergewatch.operators.reviews import approvals_per_reviewer, review_state_counts
from mergewatch.operators.statuses import commit_check_flags
from mergewatch.session import session_conf
from mergewatch.sources import payloads
from mergewatch.sources.fetch import RESPONSE_SCHEMA, list_progress, page_progress

T0 = datetime(2024, 1, 1)


@pytest.mark.parametrize(
    "body, array, object_",
    [
        ("[]", True, False), (' [{"id": 1}] ', True, False), ('{"a": [1]}', False, True), ("{}", False, True),
        ('[{"id":1}] junk]', False, False), ('{"a":1} x}', False, False), ("[1] [2]", False, False), ("[1],[2]", False, False),
        ('[{"id":1}', False, False), ("", False, False), ("1", False, False), ("null", False, False), (None, False, False),
    ],
)
def test_a_body_is_one_json_value(spark, body, array, object_):
    row = spark.createDataFrame([(body,)], "body string").select(
        payloads.is_json_array(F.col("body")), payloads.is_json_object(F.col("body"))
    )
    assert tuple(row.first()) == (array, object_)


def test_malformed_bodies_go_and_all_others_stay(spark):
    rows = [("repos", "acme", None, None, None, page, status, body, T0) for page, status, body in [(1, 200, "[1]"), (2, 200, "[1] x"), (3, 500, "?")]]
    responses = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    assert [r.page for r in payloads.malformed_bodies(responses).collect()] == [2]
    assert sorted(r.page for r in payloads.usable_responses(responses).collect()) == [1, 3]


def test_short_pages_do_not_end_a_list(spark):
    body = "[" + ",".join(["{}"] * 50) + "]"
    pages = [("pulls", "acme", 1, None, None, page, 200, body, T0) for page in (1, 2)]
    ended = [("pulls", "acme", 2, None, None, page, 200, text, T0) for page, text in ((1, body), (2, "[]"))]
    found = list_progress(page_progress(spark.createDataFrame(pages + ended, RESPONSE_SCHEMA))).collect()
    assert {r._repo: (r._last, r._ended) for r in found} == {1: (2, False), 2: (2, True)}


REVIEWS = [
    (1, 5, 10, "a", "PENDING"), (1, 5, 10, "a", "DISMISSED"), (1, 5, 11, "a", "APPROVED"), (1, 5, 11, "a", "APPROVED"),
    (1, 6, 12, "a", "APPROVED"), (2, 5, 13, "a", "APPROVED"), (1, 5, 14, "b", "approved"), (1, 5, 15, None, "COMMENTED"),
]


def test_a_review_counts_once_per_kind(spark):
    reviews = spark.createDataFrame(REVIEWS, "repo_id long, pr_number long, review_id long, reviewer_login string, state string")
    found = {(r.repo_id, r.pr_number): tuple(r)[2:] for r in review_state_counts(reviews).collect()}
    assert found == {(1, 5): (1, 0, 1, 2), (1, 6): (1, 0, 0, 0), (2, 5): (1, 0, 0, 0)}
    workload = approvals_per_reviewer(reviews)
    assert [tuple(r) for r in workload.collect()] == [("a", 3, 3, 2)]
    assert "Expand" not in workload._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_commits_without_checks_have_no_verdict(spark, ansi):
    schema = "repo_id long, sha string, http_status int, state string, statuses array<struct<context: string>>, fetched_at timestamp"
    rows = [(1, "none", 200, "success", None, T0), (1, "empty", 200, "success", [], T0), (1, "one", 200, "success", [("ci",)], T0)]
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        found = {r.sha: (r.has_checks, r.CHECKS_PASSED) for r in commit_check_flags(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"none": (False, None), "empty": (False, None), "one": (True, "true")}
