"""The crawler against a small fake API: paging, failures, storage, resumption.

The organisation, repositories, PRs and responses are all made up for the test.
"""

import json

import pandas as pd
from pyspark.sql import functions as F

from mergewatch import jobs
from mergewatch.plans.extract import report_from_responses
from mergewatch.schemas import RESPONSE_KEY
from mergewatch.sources import fetch
from mergewatch.sources.fetch import ResponseStore, Retries, crawl, fetch_pages, pending_requests

SHA = "{:040x}"


def fake_api():
    """Path -> (status, body) for one organisation, and the transport serving it."""
    pages = {}
    repos = [{"id": 100 + i, "name": f"repo-{i}", "owner": {"login": "Acme"}} for i in range(101)]
    pages["/orgs/acme/repos?per_page=100&page=1"] = (200, json.dumps(repos[:100]))
    pages["/orgs/acme/repos?per_page=100&page=2"] = (200, json.dumps(repos[100:]))
    pulls = [
        {
            "id": 5000 + n,
            "number": n,
            "state": "closed",
            "title": f"change {n}",
            "user": {"login": "Dev-One"} if n % 7 else None,
            "merged_at": "2024-03-01T10:00:00Z" if n % 3 else None,
            "head": {"sha": SHA.format(n)},
        }
        for n in range(1, 104)
    ]
    pages["/repos/Acme/repo-0/pulls?state=closed&per_page=100&page=1"] = (200, json.dumps(pulls[:100]))
    pages["/repos/Acme/repo-0/pulls?state=closed&per_page=100&page=2"] = (200, json.dumps(pulls[100:]))
    pages["/repos/Acme/repo-1/pulls?state=closed&per_page=100&page=1"] = (502, '{"message": "Bad Gateway"}')
    for pr in pulls:
        n = pr["number"]
        reviews = [{"id": n, "user": {"login": "Rev"}, "state": "APPROVED"}] if n % 2 else []
        pages[f"/repos/Acme/repo-0/pulls/{n}/reviews?per_page=100&page=1"] = (200, json.dumps(reviews))
        status = {"state": "success", "statuses": [{"context": "ci", "state": "success"}]}
        pages[f"/repos/Acme/repo-0/commits/{SHA.format(n)}/status"] = (200, json.dumps(status))

    def transport(requests: pd.DataFrame) -> pd.DataFrame:
        answers = [pages.get(path, (200, "[]") if "per_page" in path else (404, '{"message": "Not Found"}')) for path in requests["path"]]
        return pd.DataFrame({"http_status": [a[0] for a in answers], "body": [a[1] for a in answers]})

    return transport


def _report(df):
    return sorted((tuple(r) for r in report_from_responses(df).collect()), key=repr)


def test_crawl_pages_and_stops(spark, scratch):
    store = ResponseStore(spark, f"{scratch}/store")
    stored = crawl(spark, ["acme"], fake_api(), store, tasks=4)
    # Every request key was sent once.
    assert stored.groupBy(*RESPONSE_KEY).count().filter(F.col("count") > 1).count() == 0
    # The repository list took two pages; the failed PR list of repo-1 was not continued.
    repo_pages = {r.page for r in stored.filter(F.col("endpoint") == "repos").collect()}
    assert {1, 2} <= repo_pages
    repo1 = [r.page for r in stored.filter((F.col("endpoint") == "pulls") & (F.col("repo_id") == 101)).collect()]
    assert min(repo1) == 1 and all(p <= 4 for p in repo1)
    report = report_from_responses(stored)
    merged = [n for n in range(1, 104) if n % 3]
    assert report.count() == len(merged)
    approved = {r.pr_number: r.approvers for r in report.collect()}
    assert approved == {n: (1 if n % 2 else 0) for n in merged}
    assert report.filter(F.col("author").isNull()).count() == sum(1 for n in merged if n % 7 == 0)
    assert pending_requests(spark, ["acme"], stored).count() == 0


def test_a_step_plans_reviews_only_once_all_lists_are_complete(spark, scratch):
    crawl(spark, ["acme"], fake_api(), ResponseStore(spark, f"{scratch}/store"), tasks=2, pages_per_step=1)
    steps = spark.read.option("basePath", f"{scratch}/store").parquet(f"{scratch}/store/step=*")
    found = [tuple(r.e) for r in steps.groupBy("step").agg(F.sort_array(F.collect_set("endpoint")).alias("e")).orderBy("step").collect()]
    # Three pages of each list, the last one empty; then reviews, which have a second page.
    assert found == [("repos",)] * 3 + [("pulls",)] * 3 + [("reviews", "status"), ("reviews",)]


def test_merged_prs_are_gathered_once_for_all_steps(spark, scratch, monkeypatch):
    gathered = []
    monkeypatch.setattr(fetch, "merged_prs", lambda *pages, own=fetch.merged_prs: gathered.append(1) or own(*pages))
    stored = crawl(spark, ["acme"], fake_api(), ResponseStore(spark, f"{scratch}/store"), tasks=2)
    assert {r.page for r in stored.filter("endpoint = 'reviews'").select("page").distinct().collect()} == {1, 2}
    assert len(gathered) == 1


def test_an_interrupted_crawl_resumes_where_it_stopped(spark, scratch):
    full = crawl(spark, ["acme"], fake_api(), ResponseStore(spark, f"{scratch}/full"), tasks=4)
    store = ResponseStore(spark, f"{scratch}/partial")
    crawl(spark, ["acme"], fake_api(), store, tasks=4, max_steps=2)
    resumed = crawl(spark, ["acme"], fake_api(), ResponseStore(spark, f"{scratch}/partial"), tasks=4)
    assert resumed.groupBy(*RESPONSE_KEY).count().filter(F.col("count") > 1).count() == 0
    assert _report(resumed) == _report(full)


def test_a_crawl_ends_in_documents(spark, scratch):
    rows = jobs.crawl_org_documents(spark, "acme", fake_api(), f"{scratch}/store", f"{scratch}/docs", f"{scratch}/failures")
    merged = [n for n in range(1, 104) if n % 3]
    assert [(r.repo, r.pr_number, r.approvers) for r in rows.orderBy("pos").collect()] == [("repo-0", n, n % 2) for n in merged]
    failed = spark.read.parquet(f"{scratch}/failures").collect()
    assert [(r.endpoint, r.repo_id, r.page, r.http_status) for r in failed] == [("pulls", 101, 1, 502)]
    # An organisation that the API does not know has no documents.
    assert jobs.crawl_org_documents(spark, "nobody", fake_api(), f"{scratch}/other").count() == 0


def flaky(refusals):
    """The fake API, but each request is refused the given number of times first."""
    answer = fake_api()

    def transport(requests):
        answers = answer(requests)
        refused = requests["attempt"] <= refusals
        return answers.assign(http_status=answers["http_status"].where(~refused.to_numpy(), 503), body=answers["body"].where(~refused.to_numpy(), "{}"))

    return transport


def test_failed_requests_are_repeated_within_a_budget(spark):
    paths = ["/orgs/acme/repos?per_page=100&page=2", "/repos/Acme/repo-1/pulls?state=closed&per_page=100&page=1"]
    requests = spark.createDataFrame(
        [("repos", "acme", None, None, None, page, path) for page, path in enumerate(paths)],
        "endpoint string, org_name string, repo_id long, pr_number long, head_sha string, page int, path string",
    )

    def sent(refusals, retries):
        return [(r.http_status, r.attempts) for r in fetch_pages(requests, flaky(refusals), 1, retries).orderBy("page").collect()]

    assert sent(0, Retries()) == [(200, 1), (502, 1)]
    assert sent(1, Retries()) == [(503, 1), (503, 1)]
    assert sent(2, Retries(3, (0.0, 0.01))) == [(200, 3), (502, 4)]
    assert sent(9, Retries(2)) == [(503, 3), (503, 3)]


def test_failed_requests_are_repeated_together(spark):
    requests = spark.range(300).selectExpr(
        "'repos' endpoint", "'acme' org_name", "id repo_id", "cast(null as long) pr_number", "cast(null as string) head_sha", "1 page", "'/' path"
    )

    def transport(batch):
        """Refuses every tenth request once; a body tells how many requests were sent with it."""
        refused = (batch["repo_id"] % 10 == 0) & (batch["attempt"] == 1)
        return pd.DataFrame({"http_status": refused.map({True: 503, False: 200}), "body": str(len(batch))})

    answers = fetch_pages(requests, transport, 1, Retries(2)).collect()
    assert sorted(r.repo_id for r in answers) == list(range(300))
    assert {(r.repo_id % 10 == 0, r.attempts, r.http_status, r.body) for r in answers} == {(False, 1, 200, "100"), (True, 2, 200, "30")}


def test_an_audit_reads_each_body_once_for_its_plan(spark, scratch, monkeypatch):
    parsed = []
    monkeypatch.setattr(fetch, "page_progress", lambda rows, own=fetch.page_progress: parsed.append(rows.count()) or own(rows))
    report = jobs.audit_org(spark, "acme", fake_api(), f"{scratch}/store", report_path=f"{scratch}/report", author="dev-one")
    merged = [n for n in range(1, 104) if n % 3 and n % 7]
    assert sorted(r.pr_number for r in report.collect()) == merged
    assert spark.read.parquet(f"{scratch}/report").count() == len(merged)
    assert sum(parsed) == ResponseStore(spark, f"{scratch}/store").read().count()


def test_a_transport_is_told_what_is_known_of_each_request(spark):
    requests = spark.createDataFrame(
        [("pulls", "acme", 7, None, None, page, f"/{page}") for page in (1, 2, 3)],
        "endpoint string, org_name string, repo_id long, pr_number long, head_sha string, page int, path string",
    )
    # Made-up ETags; the last row belongs to no request.
    context = requests.filter("page < 3").drop("path").withColumn("etag", F.concat(F.lit("tag-"), "page"))
    context = context.unionByName(context.withColumn("repo_id", F.lit(8).cast("long")))

    def transport(batch):
        return pd.DataFrame({"http_status": 304, "body": batch["etag"].fillna("none")})

    answers = fetch_pages(requests, transport, 2, context=context).orderBy("page").collect()
    assert [(r.page, r.http_status, r.body) for r in answers] == [(1, 304, "tag-1"), (2, 304, "tag-2"), (3, 304, "none")]


def test_a_transport_gets_known_times_as_the_session_shows_them(spark):
    requests = spark.createDataFrame(
        [("pulls", "acme", 7, None, None, 1, "/1")],
        "endpoint string, org_name string, repo_id long, pr_number long, head_sha string, page int, path string",
    )
    context = requests.drop("path").withColumn("seen_at", F.lit("2024-03-01 10:00:00").cast("timestamp"))

    def transport(batch):
        return pd.DataFrame({"http_status": 200, "body": batch["seen_at"].astype(str)})

    assert [r.body for r in fetch_pages(requests, transport, 1, context=context).collect()] == ["2024-03-01 10:00:00"]
