"""Properties of the audit that hold for any input."""

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mergewatch import jobs
from mergewatch.functions.filters import apply_filters
from mergewatch.operators.listings import merged_pulls
from mergewatch.operators.reviews import count_approvals
from mergewatch.plans.facts import build_pr_facts
from mergewatch.sources.tables import Crawl, read_crawl

OPTIONS = {
    "start_date": st.sampled_from([None, "2023-01-01", "2024-06-30", "2025-02-28"]),
    "end_date": st.sampled_from([None, "2023-12-31", "2024-12-31", "2025-03-31"]),
    "passed_CR": st.booleans(),
    "author": st.sampled_from([None, "", "dev-kaka", "DEV-RIKA"]),
    "repo": st.sampled_from([None, "billing", "_", "0x1"]),
    "passed_checks": st.booleans(),
    "is_compliant": st.booleans(),
}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(options=st.fixed_dictionaries(OPTIONS))
def test_filters_combine_as_the_intersection_of_single_filters(spark, tables, options):
    report = jobs.compliance_report(spark, tables["sf0.001"]).cache()
    combined = {r.pr_id for r in apply_filters(report, **options).collect()}
    singles = [
        {r.pr_id for r in apply_filters(report, **{k: v}).collect()} for k, v in options.items()
    ]
    assert combined == reduce(set.intersection, singles)


def test_one_fact_row_per_merged_pull_request(spark, tables):
    for which in ("sf0.01", "odd"):
        crawl = read_crawl(spark, tables[which])
        facts = build_pr_facts(crawl)
        merged = merged_pulls(crawl.pull_requests).join(
            crawl.repositories.select("repo_id"), "repo_id", "left_semi"
        )
        assert facts.count() == facts.select("pr_id").distinct().count() == merged.count()


def test_results_do_not_depend_on_input_partitioning(spark, tables):
    crawl = read_crawl(spark, tables["odd"])
    shuffled = Crawl(*(t.repartition(13, F.rand(seed=7)) for t in crawl))
    a = sorted(map(tuple, build_pr_facts(crawl).collect()), key=repr)
    b = sorted(map(tuple, build_pr_facts(shuffled).collect()), key=repr)
    assert a == b
    c1 = sorted(map(tuple, count_approvals(crawl.pr_reviews, crawl.review_fetches).collect()))
    c2 = sorted(map(tuple, count_approvals(shuffled.pr_reviews.coalesce(1), shuffled.review_fetches).collect()))
    assert c1 == c2
