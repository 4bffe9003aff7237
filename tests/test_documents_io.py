"""Repository documents on disk: layout, names, nulls, timestamps, replacement, bad files.

Organisation, repository and login names below are made up for the tests.
"""

import contextlib
import glob
import io
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mergewatch.operators.documents import flatten_documents, flatten_with_position, nest_by_repo
from mergewatch.schemas import FACT_COLUMNS, FACT_ELEMENT
from mergewatch.sources.documents import read_documents, write_documents

UTC = timezone.utc


def _fact(repo_name, pr_id, merged_at, checks="true", approvers=1, author="Dev-One"):
    return (1, repo_name, "Acme", "acme", pr_id, pr_id, "t\tüñí 🙂\n", author, merged_at, approvers, True, checks)


def _docs(spark, rows):
    element = FACT_ELEMENT.simpleString()
    return spark.createDataFrame(rows, f"org string, repo string, pull_requests array<{element}>")


def test_round_trip_keeps_names_nulls_order_and_microseconds(spark, scratch):
    t = datetime(2024, 3, 1, 10, 0, 0, 123456, tzinfo=UTC)
    rows = [
        ("acme", ".github", [_fact(".github", 3, t), _fact(".github", 1, None, checks=None, approvers=None)]),
        ("acme", "_config", [_fact("_config", 2, t, author=None)]),
        ("acme", "007", [_fact("007", 4, t)]),
        ("acme", "empty", []),
        ("other", "Billing_API", [None, _fact("Billing_API", 5, t)]),
    ]
    docs = _docs(spark, rows)
    write_documents(docs, scratch)
    assert os.path.isdir(os.path.join(scratch, "org=acme", "repo=.github"))
    back = read_documents(spark, scratch)
    expected = sorted(map(tuple, flatten_with_position(docs).collect()), key=repr)
    got = sorted(map(tuple, flatten_with_position(back).select("org", "repo", "pos", *FACT_COLUMNS).collect()), key=repr)
    assert got == expected
    # One file per document.
    assert len(glob.glob(os.path.join(scratch, "org=*", "repo=*", "*.json"))) == len(rows)


def test_rewriting_an_organisation_replaces_only_its_folder(spark, scratch):
    t = datetime(2024, 3, 1, tzinfo=UTC)
    write_documents(_docs(spark, [("acme", "old-name", [_fact("old-name", 1, t)]), ("zeta", "z", [_fact("z", 2, t)])]), scratch)
    write_documents(_docs(spark, [("acme", "new-name", [_fact("new-name", 1, t)])]), scratch)
    back = {(r.org, r.repo) for r in read_documents(spark, scratch).collect()}
    assert back == {("acme", "new-name"), ("zeta", "z")}


def test_one_organisation_is_read_by_folder(spark, scratch):
    t = datetime(2024, 3, 1, tzinfo=UTC)
    write_documents(_docs(spark, [("acme", "a", [_fact("a", 1, t)]), ("zeta", "z", [_fact("z", 2, t)])]), scratch)
    docs = read_documents(spark, scratch, org="zeta")
    assert [r.pr_id for r in flatten_documents(docs).collect()] == [2]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        docs.explain()
    scan = [line for line in out.getvalue().splitlines() if "FileScan" in line][0]
    assert "org=zeta" in scan.split("Location: ")[1]


def test_truncated_file_is_dropped_by_default_and_fails_in_strict_mode(spark, scratch):
    t = datetime(2024, 3, 1, tzinfo=UTC)
    write_documents(_docs(spark, [("acme", "good", [_fact("good", 1, t)]), ("acme", "bad", [_fact("bad", 2, t)])]), scratch)
    (bad,) = glob.glob(os.path.join(scratch, "org=acme", "repo=bad", "*.json"))
    with open(bad, encoding="utf-8") as fh:
        text = fh.read()
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write(text[: len(text) // 2])  # deliberately corrupted for the test
    # The local file system keeps a checksum beside each file; drop the now stale one.
    crc = os.path.join(os.path.dirname(bad), f".{os.path.basename(bad)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert [r.pr_id for r in flatten_documents(read_documents(spark, scratch)).collect()] == [1]
    with pytest.raises(Exception):
        read_documents(spark, scratch, strict=True).collect()


def test_flatten_undoes_nest(spark):
    t = datetime(2024, 3, 1, tzinfo=UTC)
    facts = spark.createDataFrame(
        [_fact("r1", i, t) for i in (5, 3, 9)] + [_fact("r2", 4, None)],
        FACT_ELEMENT,
    )
    nested = nest_by_repo(facts)
    assert nested.count() == 2
    flat = flatten_with_position(nested)
    r1 = [(r.pos, r.pr_id) for r in flat.filter(F.col("repo") == "r1").orderBy("pos").collect()]
    assert r1 == [(1, 3), (2, 5), (3, 9)]
    assert sorted(map(tuple, flat.select(*FACT_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, facts.collect()), key=repr
    )


def test_document_report_quarantines_incomplete_elements(spark, scratch):
    from mergewatch import jobs

    t = datetime(2024, 3, 1, tzinfo=UTC)
    missing_repo = (None, "r", "Acme", "acme", 7, 7, "x", "Dev-One", t, 1, True, "true")
    rows = [("acme", "r", [_fact("r", 1, t), _fact("r", 2, None), None, missing_repo])]
    write_documents(_docs(spark, rows), f"{scratch}/docs")
    report = jobs.run_document_report(
        spark, f"{scratch}/docs", f"{scratch}/report", show_rows=0, quarantine_path=f"{scratch}/quarantine"
    )
    assert [r.pr_id for r in report.collect()] == [1]
    bad = {(r.pr_id, r.problem) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert bad == {(2, "missing_merged_at"), (None, "missing_pr_id"), (7, "missing_repo_id")}


def test_fact_documents_are_streamed_into_one_file_per_repository(spark, scratch):
    from mergewatch.sources.documents import write_fact_documents

    t = datetime(2024, 3, 1, 10, 0, 0, 123456, tzinfo=UTC)
    # One repository holding most facts, odd names and null fields.
    rows = [_fact("hot", i, t if i % 3 else None, checks=None if i % 5 == 0 else "true") for i in range(1, 400)]
    rows += [_fact(".github", 7, t, author=None), _fact("007", 3, t, approvers=None)]
    facts = spark.createDataFrame(rows, FACT_ELEMENT).repartition(7)
    write_fact_documents(facts, scratch)
    files = glob.glob(os.path.join(scratch, "org=acme", "repo=*", "part-*"))
    assert len([f for f in files if not f.endswith(".crc")]) == 3
    back = flatten_with_position(read_documents(spark, scratch, strict=True))
    expected = flatten_with_position(nest_by_repo(facts))
    assert sorted(map(tuple, back.select("org", "repo", "pos", *FACT_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )


def test_whole_second_times_and_ill_typed_fields_are_read(spark, scratch):
    # Made-up documents: as other tools write them, with one wrong field, and cut off.
    element = '{"repo_id": 7, "pr_id": %d, "merged_at": "2024-03-01T10:00:00Z", "approvers": %s, "CHECKS_PASSED": true}'
    texts = {
        "good": '{\n    "pull_requests": [\n' + element % (1, "2") + "]\n}",
        "typed": '{"pull_requests": [' + element % (2, '"two"') + "," + element % (3, "1") + "]}",
        "cut": '{"pull_requests": [' + element % (4, "2") + ', {"repo_id"',
    }
    for repo, text in texts.items():
        folder = os.path.join(scratch, "org=acme", f"repo={repo}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.json"), "w") as file:
            file.write(text)
    rows = flatten_documents(read_documents(spark, scratch, org="acme")).orderBy("pr_id").collect()
    time = datetime(2024, 3, 1, 10)
    assert [(r.pr_id, r.merged_at, r.approvers, r.CHECKS_PASSED) for r in rows] == [
        (1, time, 2, "true"), (2, time, None, "true"), (3, time, 1, "true"),
    ]


def test_two_documents_for_one_repository_are_refused(spark, scratch):
    t = datetime(2024, 3, 1, tzinfo=UTC)
    docs = _docs(spark, [("acme", "a", [_fact("a", 1, t)]), ("acme", "a", [_fact("a", 2, t)])])
    with pytest.raises(ValueError, match="acme/a"):
        write_documents(docs, scratch)


def test_plain_files_are_read_by_organisation(spark, scratch):
    # Made-up documents, indented as a JSON writer of another tool leaves them; one is cut off.
    text = """{
    "pull_requests": [
        {"repo_id": 7, "repo_name": "%s", "org_name": "%s", "pr_id": %d,
         "merged_at": "2024-03-01T10:00:00Z", "approvers": 2, "has_checks": true, "CHECKS_PASSED": true}
    ]
}"""
    for org, repo, pr_id in (("acme", "Billing_API", 1), ("acme", "007", 2), ("acme", "cut", 3), ("zeta", "z.js", 4)):
        os.makedirs(os.path.join(scratch, org), exist_ok=True)
        whole = text % (repo, org, pr_id)
        with open(os.path.join(scratch, org, f"{repo}.json"), "w") as file:
            file.write(whole[:-60] if repo == "cut" else whole)
    time = datetime(2024, 3, 1, 10)

    def rows(org=None):
        docs = read_documents(spark, scratch, org, plain_files=True)
        elements = docs.select("org", "repo", F.explode("pull_requests").alias("e"))
        return sorted((r.org, r.repo, r.e.pr_id, r.e.merged_at, r.e.CHECKS_PASSED) for r in elements.collect())

    acme = [("acme", "007", 2, time, "true"), ("acme", "Billing_API", 1, time, "true")]
    assert rows("acme") == acme
    assert rows() == [*acme, ("zeta", "z.js", 4, time, "true")]


def test_repositories_gone_from_a_crawl_leave_no_document(spark, scratch):
    from mergewatch.sources.documents import write_fact_documents

    t = datetime(2024, 3, 1, tzinfo=UTC)
    first = [(org, repo, [_fact(repo, 1, t)]) for org, repo in (("acme", "007"), ("acme", "gone"), ("acme", ".x"), ("beta", "b"), ("zeta", "z"))]
    write_documents(_docs(spark, first), scratch)
    second = spark.createDataFrame([_fact("007", 5, t), (1, "new", "Beta", "beta", 6, 6, "t", None, t, 1, True, None)], FACT_ELEMENT)
    for _ in range(2):  # storing a crawl again changes nothing
        assert sorted(write_fact_documents(second, scratch)) == ["acme", "beta"]
        for strict in (False, True):
            rows = read_documents(spark, scratch, strict=strict).select("org", "repo", F.explode("pull_requests.pr_id").alias("pr")).collect()
            assert sorted(map(tuple, rows)) == [("acme", "007", 5), ("beta", "new", 6), ("zeta", "z", 1)]
        assert read_documents(spark, scratch).count() == 3


def test_plain_files_of_any_name_are_read(spark, scratch):
    # Made-up documents: hidden names, a wrong type, one cut off, and files that are none.
    element = '{"pr_id": %d, "approvers": %s, "CHECKS_PASSED": false}'
    texts = {"acme/.github.json": element % (1, 1), "acme/_config.json": element % (2, '"two"') + "," + element % (3, 1), "acme/.json": element % (4, 1)}
    for place, text in {**texts, "acme/notes.txt": "x", "acme/deep/er.json": "x", "zeta/z.json": element % (5, 1)}.items():
        os.makedirs(os.path.dirname(f"{scratch}/{place}"), exist_ok=True)
        with open(f"{scratch}/{place}", "w") as file:
            file.write('{\n "pull_requests": [' + text + "]}")
    acme = read_documents(spark, scratch, "acme", plain_files=True)
    rows = acme.select("repo", F.inline("pull_requests")).select("repo", "pr_id", "approvers", "CHECKS_PASSED").collect()
    assert sorted(map(tuple, rows)) == [("", 4, 1, "false"), (".github", 1, 1, "false"), ("_config", 2, None, "false"), ("_config", 3, 1, "false")]
    with open(f"{scratch}/zeta/cut.json", "w") as file:
        file.write('{"pull_requests": [' + element % (6, 1))
    assert [r.repo for r in read_documents(spark, scratch, "zeta", plain_files=True).collect()] == ["z"]
    with pytest.raises(Exception):
        read_documents(spark, scratch, "zeta", strict=True, plain_files=True).collect()
    assert read_documents(spark, scratch, "nobody", plain_files=True).count() == 0
