"""Plan shapes: what reaches the scan, what runs where, and which operators Spark picks."""

import contextlib
import io

import pytest

from mergewatch import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(tables):
    return tables["sf0.001"]


AUDIT_JOBS = [
    jobs.compliance_report,
    jobs.build_pr_facts,
    jobs.compliance_by_repo,
    jobs.latest_merges_per_repo,
    jobs.transform_documents_report,
    jobs.valid_pages,
    jobs.scan_pulls,
    jobs.nest_by_repo,
    jobs.document_pr_conflicts,
]


@pytest.mark.parametrize("job", AUDIT_JOBS, ids=[j.__name__ for j in AUDIT_JOBS])
def test_no_python_and_no_cartesian_product(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, node


def test_latest_merges_is_a_top_k(spark, folder):
    plan = _plan(jobs.latest_merges(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_current_listing_is_limited_before_the_shuffle(spark, folder):
    plan = _plan(jobs.merged_pulls(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_date_window_and_columns_reach_the_scan(spark, folder):
    plan = _plan(jobs.merged_since(spark, folder, start_date="2024-03-01"))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "pull_requests" in block]
    assert scans
    # Only the listing columns the audit uses are read.
    assert "body" not in scans[0] and "created_at" not in scans[0]


def test_review_scan_reads_few_columns(spark, folder):
    plan = _plan(jobs.count_approvals(spark, folder))
    scan = [block for block in plan.split("\n\n") if "Scan parquet" in block and "pr_reviews" in block][0]
    assert "ReadSchema: struct<review_id:bigint,repo_id:bigint,pr_number:bigint,state:string>" in scan
    assert "EqualTo(state,APPROVED)" in scan.split("PushedFilters:")[1]


@pytest.mark.parametrize("options", [{"org": "quillfeather"}, {"repo": "billing_api"}], ids=["org", "repo"])
def test_chosen_repositories_are_cut_in_every_scan(spark, folder, options):
    plan = _plan(jobs.filtered_report(spark, folder, **options))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block]
    for table in ("pull_requests", "pr_reviews", "review_fetches", "commit_statuses"):
        block = [b for b in scans if f"{table}.parquet" in b][0]
        assert "GreaterThanOrEqual(repo_id," in block.split("PushedFilters:")[1], table


def test_repository_lookup_is_broadcast_or_salted(spark, folder):
    plan = _plan(jobs.build_pr_facts(spark, folder))
    blocks = [b for b in plan.split("\n\n") if b.lstrip().startswith("(")]
    for block in blocks:
        head = block.splitlines()[0]
        if "SortMergeJoin" in head or "ShuffledHashJoin" in head:
            keys = [line for line in block.splitlines() if line.startswith("Left keys")][0]
            # A shuffle join on the repository alone would put a hot repository in one task.
            assert not keys.startswith("Left keys [1]: [repo_id"), block
    lookups = [b for b in blocks if "BroadcastHashJoin" in b.splitlines()[0] and "Left keys [1]: [repo_id" in b]
    assert lookups


SCANS = [jobs.scan_repos, jobs.scan_pulls, jobs.scan_reviews, jobs.scan_commit_status, jobs.review_fetch_outcomes]


@pytest.mark.parametrize("job", SCANS, ids=[j.__name__ for j in SCANS])
def test_response_bodies_are_not_shuffled(spark, folder, job):
    blocks = [b for b in _plan(job(spark, folder)).split("\n\n") if ") Exchange" in b.lstrip().split("\n")[0]]
    assert blocks
    for block in blocks:
        assert "body#" not in block, block
