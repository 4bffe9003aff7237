"""Verdicts over time, people found through the report's index, and gaps of a crawl, on rows written by hand.

All organisations, repositories, logins and dates are made up for the tests.
"""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from mergewatch.plans.completeness import crawl_completeness
from mergewatch.plans.verdict_history import verdict_history
from mergewatch.schemas import REPORT_COLUMNS, REPORT_ROW
from mergewatch.sources.author_index import index_authors, lookup_authors
from mergewatch.sources.tables import Crawl

T0 = datetime(2026, 1, 10, tzinfo=timezone.utc)
MERGED = "2025-05-01T12:00:00Z"


def day(n):
    return T0 + timedelta(days=n)


def history(spark, listings, fetches=(), approvals=(), statuses=()):
    """The periods of PR 1 as (first day, day after the last or None, passed_CR, is_compliant)."""
    crawl = Crawl(
        spark.createDataFrame([(7,)], "repo_id long"),
        spark.createDataFrame(
            [(1, 7, 3, "closed", merged, sha, page, day(n)) for n, merged, sha, page in listings],
            "pr_id long, repo_id long, number long, state string, merged_at string, head_sha string, page int, fetched_at timestamp",
        ),
        spark.createDataFrame([(7, 3, "APPROVED", day(n)) for n in approvals], "repo_id long, pr_number long, state string, fetched_at timestamp"),
        spark.createDataFrame(
            [(7, 3, page, status, day(n)) for n, page, status in fetches],
            "repo_id long, pr_number long, page int, http_status int, fetched_at timestamp",
        ),
        spark.createDataFrame(
            [(7, sha, 200, state, ["ci"] if state else [], day(n)) for n, sha, state in statuses],
            "repo_id long, sha string, http_status int, state string, statuses array<string>, fetched_at timestamp",
        ),
    )
    rows = verdict_history(crawl).orderBy("valid_from").collect()

    def number(instant):
        return instant and (instant.astimezone(timezone.utc) - T0).days

    return [(number(r.valid_from), number(r.valid_to), r.passed_CR, r.is_compliant) for r in rows]


LISTED = [(0, MERGED, "a", 1)]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ({"listings": LISTED}, [(0, None, "false", "false")]),
        ({"listings": [(0, None, "a", 1)]}, []),
        # the review page fails at first, and fails again later
        (
            {"listings": LISTED * 2, "fetches": [(1, 1, 502), (2, 1, 200), (4, 1, 500)], "approvals": [2], "statuses": [(0, "a", "success")]},
            [(0, 2, "false", "false"), (2, 4, "true", "true"), (4, None, "false", "false")],
        ),
        # every page counts, and one good page does not make up for a failed one
        (
            {"listings": LISTED, "fetches": [(0, 1, 200), (1, 2, 403), (3, 2, 200)], "approvals": [0], "statuses": [(0, "a", "failure")]},
            [(0, 1, "true", "false"), (1, 3, "false", "false"), (3, None, "true", "false")],
        ),
        # another head commit without checks; evidence fetched before the listing counts from the listing on
        (
            {"listings": [(2, MERGED, "a", 1), (5, MERGED, "b", 1)], "fetches": [(0, 1, 200)], "approvals": [0], "statuses": [(1, "a", "success"), (5, "b", None)]},
            [(2, 5, "true", "true"), (5, None, "false", "NULL")],
        ),
        # no longer merged, then merged again: two periods with the same verdicts
        ({"listings": [(0, MERGED, "a", 1), (1, None, "a", 1), (3, "", "a", 1), (4, MERGED, "a", 1)]}, [(0, 1, "false", "false"), (4, None, "false", "false")]),
        # of two pages read at once the later page counts
        ({"listings": [(0, MERGED, "a", 1), (0, None, "a", 2)]}, []),
        # news that changes no verdict does not end a period
        ({"listings": [(0, MERGED, "a", 1), (1, MERGED, "a", 2)], "fetches": [(2, 1, 200)], "statuses": [(3, "a", "failure")]}, [(0, None, "false", "false")]),
    ],
)
def test_verdicts_over_time(spark, rows, expected):
    assert history(spark, **rows) == expected


def _report(spark, authors, first_id=0):
    rows = [(1, "r", "Acme", "acme", first_id + i, i, "t", author, T0, 1, True, "true", "true", "true") for i, author in enumerate(authors)]
    return spark.createDataFrame(rows, REPORT_ROW)


def _found(df):
    return sorted((r.asked, r.pr_id if r.pr_id is not None else -1) for r in df.collect())


def test_a_lookup_opens_only_files_that_hold_the_name(spark, scratch):
    path = os.path.join(scratch, "a report")
    _report(spark, ["Ann", None, "bob"]).coalesce(1).write.parquet(path)
    _report(spark, ["ANN", " ann"], 10).coalesce(1).write.mode("append").parquet(path)
    unread = set(os.listdir(path))
    _report(spark, ["cleo"], 20).coalesce(1).write.mode("append").parquet(path)
    index_authors(spark, path)
    assert _found(lookup_authors(spark, path, ["ann", "Ann", "cleo", "dan", "ann"])) == [
        ("Ann", 0), ("Ann", 10), ("ann", 0), ("ann", 10), ("cleo", 20), ("dan", -1),
    ]
    for name in unread:  # these files can no longer be read
        if name.startswith("part-"):
            with open(os.path.join(path, name), "wb") as file:
                file.write(b"no Parquet file")
            if os.path.exists(os.path.join(path, f".{name}.crc")):
                os.truncate(os.path.join(path, f".{name}.crc"), 0)
    rows = lookup_authors(spark, path, ["CLEO", ""])
    assert rows.columns == ["asked", *REPORT_COLUMNS]
    assert _found(rows) == [("", -1), ("CLEO", 20)]


def test_a_report_stored_anew_takes_its_index_along(spark, scratch):
    path = os.path.join(scratch, "report")
    for author in ("ann", "bob"):
        _report(spark, [author]).write.mode("overwrite").parquet(path)
        assert not os.path.exists(os.path.join(path, "_authors"))
        index_authors(spark, path)
    assert _found(lookup_authors(spark, path, ["ann", "bob"])) == [("ann", -1), ("bob", 0)]
    assert spark.read.parquet(path).count() == 1
    _report(spark, []).write.mode("overwrite").parquet(path)
    index_authors(spark, path)
    assert _found(lookup_authors(spark, path, ["ann"])) == [("ann", -1)]
    assert _found(lookup_authors(spark, path, [])) == []


def test_gaps_of_a_crawl(spark):
    def ids(*numbers):
        return json.dumps([{"id": n, "number": n, "state": "open"} for n in numbers])

    lists = {
        1: [(1, 200, ids(1, 2)), (2, 200, "[]")],
        2: [(1, 200, ids(3)), (2, 502, "{}"), (3, 200, ids(3, 4, 4, 5)), (4, 200, "[]")],
        3: [(1, 200, ids(6)), (3, 200, "[]")],  # page 2 is absent
        4: [(1, 200, ids(7))],  # no end
        5: [(1, 200, "[]"), (1, 500, "{}")],  # answered in two ways
        7: [(1, 200, "[]"), (2, 200, ids(8))],
    }
    rows = [("pulls", "acme", repo, page, status, body) for repo, pages in lists.items() for page, status, body in pages]
    names = json.dumps([{"id": repo, "name": f"r{repo}", "owner": {"login": "Acme"}} for repo in range(1, 8)])
    rows += [("repos", "acme", None, 1, 200, names), ("repos", "acme", None, 2, 200, "[]")]
    table = spark.createDataFrame(
        [(e, org, repo, None, None, page, status, body, T0) for e, org, repo, page, status, body in rows * 2],
        "endpoint string, org_name string, repo_id long, pr_number long, head_sha string, page int, http_status int, body string, fetched_at timestamp",
    )
    found = {r.repo_id: (r.repos_list, r.pulls_list, r.lost_prs, r.merged_prs) for r in crawl_completeness(table).collect()}
    assert found == {
        1: ("complete", "complete", 0, 0),
        2: ("complete", "cut", 2, 0),
        3: ("complete", "cut", 0, 0),
        4: ("complete", "cut", 0, 0),
        5: ("complete", "cut", 0, 0),
        6: ("complete", "missing", 0, 0),
        7: ("complete", "complete", 1, 0),
    }
