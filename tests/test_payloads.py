"""Stored API responses built by hand: paging, failures and unusable bodies.

All organisations, repositories, logins and bodies are made up for the tests.
"""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from mergewatch.plans.extract import facts_from_responses
from mergewatch.sources.documents import read_documents
from mergewatch.sources.payloads import (
    fetch_failures,
    json_shape,
    malformed_bodies,
    review_fetch_outcomes,
    scan_commit_status,
    scan_pulls,
    scan_reviews,
    valid_pages,
)

T0 = datetime(2026, 1, 15, tzinfo=timezone.utc)
DDL = (
    "endpoint string, org_name string, repo_id bigint, pr_number bigint, head_sha string, "
    "page int, http_status int, body string, fetched_at timestamp"
)
SHA = "a" * 40


def _pr(number, merged="2024-03-01T10:00:00Z"):
    return {"id": 900 + number, "number": number, "state": "closed", "title": "t", "user": {"login": "Dev"},
            "merged_at": merged, "head": {"sha": SHA}}


def _responses(spark, review_pages, status=(200, {"state": "success", "statuses": [{"context": "ci"}]})):
    rows = [
        ("repos", "acme", None, None, None, 1, 200, json.dumps([{"id": 1, "name": "r", "owner": {"login": "Acme"}}])),
        ("repos", "acme", None, None, None, 2, 200, "[]"),
        ("pulls", "acme", 1, None, None, 1, 200, json.dumps([_pr(1)])),
        ("pulls", "acme", 1, None, None, 2, 403, '{"message": "rate limited"}'),
        ("pulls", "acme", 1, None, None, 3, 200, json.dumps([_pr(2)])),  # after a failed page: not used
        ("status", "acme", 1, None, SHA, 1, status[0], json.dumps(status[1]) if isinstance(status[1], dict) else status[1]),
    ]
    for page, (code, body) in enumerate(review_pages, 1):
        rows.append(("reviews", "acme", 1, 1, None, page, code, body))
    return spark.createDataFrame(
        [(*r, T0 + timedelta(seconds=i)) for i, r in enumerate(rows)] + [(*rows[0], T0)], DDL
    )


def _approve(n):
    return json.dumps([{"id": i, "user": {"login": f"Rev-{i}"}, "state": "APPROVED"} for i in range(n)])


def test_review_pages_add_up_and_a_failed_page_makes_the_count_unknown(spark):
    ok = facts_from_responses(_responses(spark, [(200, _approve(2)), (200, _approve(1))])).collect()
    assert [(r.pr_id, r.approvers, r.has_checks, r.CHECKS_PASSED) for r in ok] == [(901, 3, True, "true")]
    failed = facts_from_responses(_responses(spark, [(200, _approve(2)), (502, '{"message": "x"}')])).collect()
    assert [r.approvers for r in failed] == [None]
    missing = facts_from_responses(_responses(spark, [])).collect()
    assert [r.approvers for r in missing] == [None]


def test_unparsable_status_counts_as_a_failed_fetch(spark):
    rows = facts_from_responses(_responses(spark, [(200, "[]")], status=(200, '{"state": "succ'))).collect()
    assert [(r.approvers, r.has_checks, r.CHECKS_PASSED) for r in rows] == [(0, False, "false")]


def test_lists_stop_at_the_first_failed_page(spark):
    responses = _responses(spark, [(200, "[]")], status=(200, '{"state": "succ'))
    assert [r.pr_id for r in scan_pulls(responses).collect()] == [901]
    kept = {(r.endpoint, r.page) for r in valid_pages(responses).collect()}
    assert ("pulls", 3) not in kept and ("pulls", 1) in kept and ("repos", 2) not in kept
    assert {(r.endpoint, r.page, r.http_status) for r in fetch_failures(responses).collect()} == {("pulls", 2, 403)}
    assert [(r.endpoint, r.body_chars) for r in malformed_bodies(responses).collect()] == [("status", 15)]


def test_an_empty_document_folder_reads_as_no_rows(spark, scratch):
    assert read_documents(spark, scratch).count() == 0


def test_only_valid_json_of_the_right_shape_counts(spark):
    shapes = {
        "[]": "empty list", ' [ ] ': "empty list", '[{"a": 1, "a": 2}]': "list", ' \n[1, "x"]\t': "list", '[["a]", {}]]': "list",
        "{}": "object", '{"a": [1], "a": 2}': "object",
        "['a']": None, "{'a': 1}": None, '["a\tb"]': None, '{"a": "b\nc"}': None, "[1": None, "[1]]": None, "[1] x": None,
        "{} {}": None, "[1,]": None, "1, 2": None, '"[a"': None, "null": None, "7": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(body,) for body in shapes], "body string")
    assert {r.body: r.shape for r in rows.select("body", json_shape(F.col("body")).alias("shape")).collect()} == shapes


def test_bodies_with_single_quotes_are_quarantined_everywhere(spark):
    quoted = "[{'id': 3, 'user': {'login': 'Rev'}, 'state': 'APPROVED'}]"
    responses = _responses(spark, [(200, quoted)], status=(200, "{'state': 'success', 'statuses': [{'context': 'ci'}]}"))
    assert {r.endpoint for r in malformed_bodies(responses).collect()} == {"reviews", "status"}
    assert scan_reviews(responses).count() == 0
    assert [(r.state, r.n_statuses) for r in scan_commit_status(responses).collect()] == [(None, None)]
    assert [r.ok for r in review_fetch_outcomes(responses).collect()] == [False]
    fact = facts_from_responses(responses).first()
    assert (fact.approvers, fact.has_checks, fact.CHECKS_PASSED) == (None, False, "false")
