"""Ready-to-run jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the landed Parquet
tables (``<root>/<table>.parquet``), reads what it needs and returns a lazy
DataFrame. Options that a caller chooses (an organisation, a day, a login)
are keyword arguments.

The jobs are thin: the work is in ``mergewatch.operators`` (single-table
operators), ``mergewatch.plans`` (the audit and its reports),
``mergewatch.sources`` (payloads, documents, sinks) and
``mergewatch.streaming`` (incremental versions).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewatch.functions.filters import apply_filters, filter_predicates
from mergewatch.functions.verdicts import with_verdicts
from mergewatch.operators import documents as docops
from mergewatch.operators import listings, reviews, statuses
from mergewatch.plans import (
    comparison,
    completeness,
    documents_report,
    extract,
    facts,
    report_views,
    required_checks,
    summaries,
    verdict_history as history,
)
from mergewatch.schemas import DOCUMENT_FILE, FACT_COLUMNS, REPORT_COLUMNS
from mergewatch.session import materialize, scratch_path
from mergewatch.sources import documents as docstore
from mergewatch.sources import author_index, fetch, payloads, sinks
from mergewatch.sources.tables import read_crawl, read_table
from mergewatch.streaming.upsert import UpsertTable


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Listings ------------------------------------------------------------------


def closed_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Closed PRs, from each PR's latest listing."""
    return listings.closed_pulls(_t(spark, root, "pull_requests"))


def merged_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Merged PRs with merge instant and head commit."""
    return listings.merged_pulls(_t(spark, root, "pull_requests"))


def join_repos(spark: SparkSession, root: str) -> DataFrame:
    """Every listed PR with its repository name, owner and organisation."""
    return listings.join_repos(_t(spark, root, "pull_requests"), _t(spark, root, "repositories"))


def repo_pull_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, its closed and merged PRs and when the last one was merged."""
    return listings.repo_pull_summary(_t(spark, root, "pull_requests"), _t(spark, root, "repositories"))


def repos_with_merges(spark: SparkSession, root: str) -> DataFrame:
    """Repositories that get a document and report rows."""
    return listings.repos_with_merges(
        _t(spark, root, "repositories"), _t(spark, root, "pull_requests")
    )


def repos_without_merges(spark: SparkSession, root: str) -> DataFrame:
    """Repositories with no merged PR."""
    return listings.repos_without_merges(
        _t(spark, root, "repositories"), _t(spark, root, "pull_requests")
    )


def duplicate_pr_listings(spark: SparkSession, root: str) -> DataFrame:
    """PRs the listing returned more than once."""
    return listings.duplicate_pr_listings(_t(spark, root, "pull_requests"))


def shared_head_shas(spark: SparkSession, root: str) -> DataFrame:
    """Head commits shared by several merged PRs of one repository."""
    return listings.shared_head_shas(_t(spark, root, "pull_requests"))


# Reviews -------------------------------------------------------------------


def approved_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose state is exactly APPROVED."""
    return reviews.approved_reviews(_t(spark, root, "pr_reviews"))


def count_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Approving reviews per PR; NULL where the reviews could not be fetched."""
    return reviews.count_approvals(_t(spark, root, "pr_reviews"), _t(spark, root, "review_fetches"))


def review_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of each kind per PR."""
    return reviews.review_state_counts(_t(spark, root, "pr_reviews"))


def repeat_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers who approved one PR more than once."""
    return reviews.repeat_approvals(_t(spark, root, "pr_reviews"))


def approvals_per_reviewer(spark: SparkSession, root: str) -> DataFrame:
    """Approval workload per reviewer."""
    return reviews.approvals_per_reviewer(_t(spark, root, "pr_reviews"))


def self_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Approvals of merged PRs by their own author."""
    return reviews.self_approvals(_t(spark, root, "pr_reviews"), _t(spark, root, "pull_requests"))


def post_merge_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Approvals submitted after the merge."""
    return reviews.post_merge_approvals(
        _t(spark, root, "pr_reviews"), _t(spark, root, "pull_requests")
    )


def self_approved_only_merges(spark: SparkSession, root: str) -> DataFrame:
    """Merged PRs approved only by their own author."""
    return reviews.self_approved_only_merges(_t(spark, root, "pr_reviews"), _t(spark, root, "pull_requests"))


def review_turnaround_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Hours from opening to first approval of merged PRs, per repository."""
    return reviews.review_turnaround_by_repo(_t(spark, root, "pr_reviews"), _t(spark, root, "pull_requests"))


# Statuses ------------------------------------------------------------------


def commit_check_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each head commit has checks and whether they passed."""
    return statuses.commit_check_flags(_t(spark, root, "commit_statuses"))


def status_failures_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Failed status fetches per repository and HTTP status."""
    return statuses.status_failures_by_repo(_t(spark, root, "commit_statuses"))


def check_context_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How individual checks ended, per context and state."""
    return statuses.check_context_outcomes(_t(spark, root, "commit_statuses"))


# The audit -----------------------------------------------------------------


def build_pr_facts(spark: SparkSession, root: str, org: str | None = None) -> DataFrame:
    """One fact row per merged PR."""
    return facts.build_pr_facts(read_crawl(spark, root), org)


def join_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Every merged PR with its approval count (NULL when unknown)."""
    prs = listings.merged_pulls(_t(spark, root, "pull_requests"))
    counts = reviews.count_approvals(_t(spark, root, "pr_reviews"), _t(spark, root, "review_fetches"))
    return facts.join_approvals(prs, counts).select("pr_id", "repo_id", "pr_number", "approvers")


def join_commit_status(spark: SparkSession, root: str) -> DataFrame:
    """Every merged PR with the check flags of its head commit."""
    prs = listings.merged_pulls(_t(spark, root, "pull_requests"))
    flags = statuses.commit_check_flags(_t(spark, root, "commit_statuses"))
    return facts.join_commit_status(prs, flags).select(
        "pr_id", "repo_id", "head_sha", "has_checks", "CHECKS_PASSED"
    )


def compliance_report(spark: SparkSession, root: str, org: str | None = None) -> DataFrame:
    """The 14-column compliance report, newest merge first."""
    return facts.newest_first(facts.compliance_report(read_crawl(spark, root), org))


def _report(spark: SparkSession, root: str, org: str | None = None, repo: str | None = None) -> DataFrame:
    return facts.compliance_report(read_crawl(spark, root), org, repo)


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The report ordered by merge time, latest first."""
    return facts.newest_first(_report(spark, root))


def latest_merges(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Preview of the ``n`` most recent merges (the report's first page)."""
    return facts.latest_merges(_report(spark, root), n)


def filtered_report(
    spark: SparkSession, root: str, org: str | None = None, **options
) -> DataFrame:
    """The report of one organisation (or all), restricted by the filter options.

    Options: ``start_date``, ``end_date`` (``YYYY-MM-DD``, UTC days, both
    inclusive), ``passed_CR``, ``PR_merged``, ``author``, ``repo``,
    ``passed_checks``, ``is_compliant``; see ``mergewatch.functions.filters``.
    """
    filter_predicates(**options)  # validate the options before reading anything
    return facts.newest_first(apply_filters(_report(spark, root, org, options.get("repo")), **options))


def passed_code_review(spark: SparkSession, root: str) -> DataFrame:
    """Report rows that passed code review (approved, with checks)."""
    return filtered_report(spark, root, passed_CR=True)


def passed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose head-commit checks passed; PRs without checks excluded."""
    return filtered_report(spark, root, passed_checks=True)


def compliant_only(spark: SparkSession, root: str) -> DataFrame:
    """Report rows that are compliant."""
    return filtered_report(spark, root, is_compliant=True)


def by_author(spark: SparkSession, root: str, author: str) -> DataFrame:
    """Report rows of one author login, ignoring case."""
    return filtered_report(spark, root, author=author)


def by_repo_text(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Report rows whose repository name contains ``text`` (literal, ignoring case)."""
    return filtered_report(spark, root, repo=text)


def merged_since(spark: SparkSession, root: str, start_date: str) -> DataFrame:
    """Report rows merged on or after a UTC day."""
    return filtered_report(spark, root, start_date=start_date)


def merged_until(spark: SparkSession, root: str, end_date: str) -> DataFrame:
    """Report rows merged on or before a UTC day, the whole day included."""
    return filtered_report(spark, root, end_date=end_date)


def org_report(spark: SparkSession, root: str, org: str) -> DataFrame:
    """The report of one organisation, as requested in the crawl."""
    return filtered_report(spark, root, org=org)


def audit_window_noncompliant(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Merged PRs of a period that were not compliant, those without checks included."""
    return facts.newest_first(
        report_views.audit_window_noncompliant(_report(spark, root), start, end)
    )


def write_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the report as Parquet at ``path`` (replacing it) and read it back.

    Without a path, a fresh folder under the session's checkpoint root is used.
    """
    return _stored_report(spark, _report(spark, root), path or scratch_path(spark, "report"))


def _stored_report(spark: SparkSession, report: DataFrame, path: str, show_rows: int = 0) -> DataFrame:
    """Write ``report`` to ``path`` (newest first), print its first rows, return it read back in order.

    The preview is a top-k over the written Parquet, not a second run of the
    pipeline that produced it.
    """
    sinks.write_report(report, path)
    stored = facts.newest_first(spark.read.parquet(path))
    if show_rows:
        stored.limit(show_rows).show(show_rows, truncate=False)
    return stored


def run_compliance_report(
    spark: SparkSession,
    root: str,
    output_path: str | None = None,
    org: str | None = None,
    show_rows: int = 20,
    **options,
) -> DataFrame:
    """The audit as a batch job: report of one organisation (or all), filters, Parquet, preview.

    Overwrites ``output_path`` (a fresh folder under the checkpoint root when
    not given) with the report, newest merge first, prints its first
    ``show_rows`` rows and returns the written report in that order.
    """
    filter_predicates(**options)  # validate the options before reading anything
    report = apply_filters(_report(spark, root, org, options.get("repo")), **options)
    return _stored_report(spark, report, output_path or scratch_path(spark, "report"), show_rows)


def approvals_in_force_at_merge(spark: SparkSession, root: str, org: str | None = None) -> DataFrame:
    """Per merged PR, the approvals by others that still stood at the merge, and the verdict on them."""
    crawl = read_crawl(spark, root)
    return reviews.approvals_in_force(facts.compliance_report(crawl, org), crawl.pr_reviews)


def _required(spark: SparkSession, root: str, org: str | None) -> DataFrame:
    return required_checks.merges_with_requirements(read_crawl(spark, root), _t(spark, root, "required_checks"), org)


def required_checks_report(spark: SparkSession, root: str, org: str | None = None) -> DataFrame:
    """The report that decides by the checks each repository requires, newest merge first."""
    return facts.newest_first(required_checks.required_checks_report(_required(spark, root, org)))


def merges_past_required_checks(spark: SparkSession, root: str, org: str | None = None) -> DataFrame:
    """Required checks that had not succeeded when their PR was merged."""
    return required_checks.merges_past_required_checks(_required(spark, root, org))


def compare_reports(spark: SparkSession, earlier_path: str, later_path: str) -> DataFrame:
    """PRs added, removed or judged differently between two stored reports."""
    return comparison.compare_reports(spark.read.parquet(earlier_path), spark.read.parquet(later_path))


def audit_sample(spark: SparkSession, root: str, size: int = 25, seed: int = 2026) -> DataFrame:
    """A reproducible random sample of each organisation's merged PRs, with their verdicts."""
    return comparison.audit_sample(_report(spark, root), size, seed)


def lookup_authors(spark: SparkSession, root: str, names: Iterable[str], path: str | None = None) -> DataFrame:
    """Store the report with an index of its authors, then find the rows of the given logins through it.

    To look people up in a report stored earlier, call ``author_index.lookup_authors``.
    """
    path = path or scratch_path(spark, "report")
    sinks.write_report(_report(spark, root), path)
    author_index.index_authors(spark, path)
    return author_index.lookup_authors(spark, path, names)


def verdict_history(spark: SparkSession, root: str) -> DataFrame:
    """Since when, and until when, the report gave each PR which verdicts."""
    return history.verdict_history(read_crawl(spark, root))


# Summaries -----------------------------------------------------------------


def compliance_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts and compliant share per repository."""
    return summaries.compliance_by_repo(_report(spark, root))


def compliance_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per author."""
    return summaries.compliance_by_author(_report(spark, root))


def compliance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per UTC month."""
    return summaries.compliance_by_month(_report(spark, root))


def compliance_by_repo_month(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per repository and UTC month."""
    return summaries.compliance_by_repo_month(_report(spark, root))


def compliance_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Organisation summary with unknown evidence apart from negative evidence."""
    return summaries.compliance_by_org(_report(spark, root))


def daily_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merged and compliant PRs per UTC day."""
    return summaries.daily_merge_counts(_report(spark, root))


def merges_without_checks(spark: SparkSession, root: str) -> DataFrame:
    """Merged PRs without check evidence, with the reason."""
    return summaries.merges_without_checks(_report(spark, root))


def evidence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Merged PRs whose evidence must be fetched again."""
    return summaries.evidence_gaps(facts.build_pr_facts(read_crawl(spark, root)))


def unapproved_merges(spark: SparkSession, root: str) -> DataFrame:
    """Merged PRs without approval or with an unknown approval count."""
    return summaries.unapproved_merges(_report(spark, root))


def top_noncompliant_repos(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories with the most non-compliant merges."""
    return summaries.top_noncompliant_repos(_report(spark, root))


def latest_merges_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """The three latest merges of each repository."""
    return summaries.latest_merges_per_repo(_report(spark, root))


def approx_distinct_reviewers_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per repository."""
    return summaries.approx_distinct_reviewers_by_repo(_t(spark, root, "pr_reviews"))


def approx_authors_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct merging authors per UTC month."""
    return summaries.approx_authors_by_month(_report(spark, root))


def approx_median_approvers_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median approvals per merged PR, per organisation."""
    return summaries.approx_median_approvers_by_org(_report(spark, root))


# Documents -----------------------------------------------------------------


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return docstore.read_document_archive(spark, root)


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Archived documents as one flat row per PR element."""
    return docops.flatten_documents(_archive(spark, root))


def passed_cr_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Code-review verdict of each documented PR."""
    return documents_report.passed_cr_verdict(_archive(spark, root))


def compliance_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Compliance verdict of each documented PR."""
    return documents_report.compliance_verdict(_archive(spark, root))


def transform_documents_report(
    spark: SparkSession, root: str, org: str | None = None, path: str | None = None
) -> DataFrame:
    """The report of the archived documents (of one organisation), stored as Parquet.

    Written to ``path`` (a fresh folder under the checkpoint root when not
    given) newest merge first, and returned read back in that order.
    """
    docs = _archive(spark, root)
    if org is not None:
        docs = docs.filter(F.col("org") == org)
    report = documents_report.document_report(docs)
    return _stored_report(spark, report, path or scratch_path(spark, "document-report"))


def documents_with_merge_time(spark: SparkSession, root: str) -> DataFrame:
    """Document report rows that carry a merge time."""
    return facts.newest_first(
        apply_filters(documents_report.document_report(_archive(spark, root)), PR_merged=True)
    )


def transform_documents_filtered(
    spark: SparkSession, root: str, path: str | None = None, **options
) -> DataFrame:
    """The document report restricted by filter options, written as Parquet and read back."""
    report = apply_filters(documents_report.document_report(_archive(spark, root)), **options)
    return _stored_report(spark, report, path or scratch_path(spark, "document-report"))


def run_document_report(
    spark: SparkSession,
    documents_root: str,
    output_path: str | None = None,
    org: str | None = None,
    show_rows: int = 20,
    strict: bool = False,
    quarantine_path: str | None = None,
    plain_files: bool = False,
    **options,
) -> DataFrame:
    """The document transform as a batch job over a folder of JSON documents.

    Reads ``documents_root`` (only ``org``'s folder when given) with the fixed
    schema, flattens, adds the verdicts, filters, prints the first rows and
    overwrites ``output_path`` with Parquet, newest merge first. With
    ``quarantine_path``, elements lacking an id, a repository or a merge time
    are written there (with their document's org and repo) and only the valid
    elements are reported. ``plain_files`` reads ``<org>/<repo>.json`` files.
    """
    filter_predicates(**options)  # validate the options before reading anything
    docs = docstore.read_documents(spark, documents_root, org, strict, plain_files)
    if quarantine_path:
        docs = materialize(docs)
        docops.invalid_elements(docs).write.mode("overwrite").parquet(quarantine_path)
        report = with_verdicts(docops.valid_elements(docs)).select(*REPORT_COLUMNS)
    else:
        report = documents_report.document_report(docs)
    report = apply_filters(report, **options)
    return _stored_report(spark, report, output_path or scratch_path(spark, "document-report"), show_rows)


def read_org(spark: SparkSession, documents_root: str, org: str, strict: bool = False) -> DataFrame:
    """Flattened PRs of one organisation's document folder; other folders are not read."""
    return docops.flatten_documents(docstore.read_documents(spark, documents_root, org, strict))


def nest_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's merged-PR facts as one document, returned one row per element."""
    docs = extract.documents_from_facts(facts.build_pr_facts(read_crawl(spark, root)))
    return extract.flat_documents(docs)


def write_documents(spark: SparkSession, root: str, documents_root: str | None = None) -> DataFrame:
    """Write one JSON document per repository with merged PRs and read the folders back.

    The documents are streamed into their files line by line, never gathered
    into one row per repository. Without ``documents_root`` a fresh folder
    under the checkpoint root is used.
    """
    documents_root = documents_root or scratch_path(spark, "documents")
    facts_rows = materialize(facts.build_pr_facts(read_crawl(spark, root)))
    docstore.write_fact_documents(facts_rows, documents_root)
    return extract.flat_documents(docstore.read_documents(spark, documents_root))


def documents_round_trip(
    spark: SparkSession, root: str, documents_root: str | None = None
) -> DataFrame:
    """Write every archived document as its own JSON file, read all back, flatten.

    Output has ``elements`` (array length) and ``pos``; a document with a null
    or empty array still gives one row, with null ``pos`` and fields.
    """
    documents_root = documents_root or scratch_path(spark, "documents")
    docstore.write_documents(_archive(spark, root), documents_root)
    back = docstore.read_documents(spark, documents_root)
    return back.select(
        "org",
        "repo",
        F.array_size("pull_requests").cast("int").alias("elements"),
        F.posexplode_outer("pull_requests").alias("_pos", "_e"),
    ).select(
        "org",
        "repo",
        "elements",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        *[F.col("_e")[c].alias(c) for c in FACT_COLUMNS],
    )


def merge_documents_by_pr(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Upsert archived document elements into a per-PR table and return its current rows.

    The latest-written document wins; re-applying documents changes nothing.
    """
    table = UpsertTable(
        spark, table_path or scratch_path(spark, "prs-by-document"), ["pr_id"], ["written_at", "source_repo"]
    )
    table.apply(docops.merge_documents_by_pr(_archive(spark, root)), table.next_batch())
    return table.current()


def document_pr_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """PRs held by more than one archived document."""
    return docops.document_pr_conflicts(_archive(spark, root))


def validate_documents(
    spark: SparkSession, root: str, quarantine_path: str | None = None
) -> DataFrame:
    """Quarantine document elements lacking an id, a repository or a merge time.

    Writes the bad elements (with their document's org and repo) to
    ``quarantine_path`` and returns the quarantine table; the valid elements
    are ``mergewatch.operators.documents.valid_elements``.
    """
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    docops.invalid_elements(_archive(spark, root)).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


# Stored API responses --------------------------------------------------------


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "api_responses")


def valid_pages(spark: SparkSession, root: str) -> DataFrame:
    """Responses a crawl may use: list pages before their list's first failed or empty page."""
    return payloads.valid_pages(_responses(spark, root))


def scan_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories listed on the kept repository pages."""
    return payloads.scan_repos(_responses(spark, root))


def scan_pulls(spark: SparkSession, root: str) -> DataFrame:
    """PRs listed on the kept PR pages."""
    return payloads.scan_pulls(_responses(spark, root))


def scan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews in successful review responses."""
    return payloads.scan_reviews(_responses(spark, root))


def review_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per PR, whether its reviews could be fetched."""
    return payloads.review_fetch_outcomes(_responses(spark, root))


def scan_commit_status(spark: SparkSession, root: str) -> DataFrame:
    """Combined state and check count of each status response."""
    return payloads.scan_commit_status(_responses(spark, root))


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed API request with its request key."""
    return payloads.fetch_failures(_responses(spark, root))


def crawl_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, whether the crawl saw all its PRs, and how many it lost."""
    return completeness.crawl_completeness(_responses(spark, root))


def malformed_bodies(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine successful responses whose body is unusable; returns the quarantine table.

    The other responses continue unchanged (``payloads.usable_responses``).
    """
    quarantine_path = quarantine_path or scratch_path(spark, "malformed-bodies")
    payloads.malformed_bodies(_responses(spark, root)).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def extract_org_documents(
    spark: SparkSession,
    root: str,
    documents_root: str | None = None,
    failures_path: str | None = None,
    org: str | None = None,
) -> DataFrame:
    """The extract step from stored pages (of one organisation): one JSON document per repository with merges.

    Writes the documents under ``documents_root`` (each organisation's folder
    replaced whole) and the crawl's failed requests to ``failures_path``;
    returns the written documents read back, one row per element with ``pos``.
    """
    responses = _responses(spark, root)
    if org is not None:
        responses = responses.filter(F.col("org_name") == org)
    return _extracted(spark, responses, documents_root, failures_path, org)


def _extracted(
    spark: SparkSession, responses: DataFrame, documents_root: str | None, failures_path: str | None, org: str | None
) -> DataFrame:
    documents_root = documents_root or scratch_path(spark, "documents")
    failures_path = failures_path or scratch_path(spark, "fetch-failures")
    written = docstore.write_fact_documents(materialize(extract.facts_from_responses(responses)), documents_root)
    payloads.fetch_failures(responses).write.mode("overwrite").parquet(failures_path)
    if not written:
        return extract.flat_documents(spark.createDataFrame([], DOCUMENT_FILE))
    return extract.flat_documents(docstore.read_documents(spark, documents_root, org))


def crawl_org_documents(
    spark: SparkSession,
    org: str,
    transport: fetch.Transport,
    store_path: str,
    documents_root: str | None = None,
    failures_path: str | None = None,
    retries: fetch.Retries = fetch.Retries(),
    context: DataFrame | None = None,
) -> DataFrame:
    """Crawl one organisation and write its documents, as ``extract_org_documents`` does from stored pages.

    ``transport`` sends the requests and ``context`` tells it about them (see ``mergewatch.sources.fetch``). All
    responses are kept under ``store_path``; run the job again with the same
    path to go on after a stop.
    """
    responses = fetch.crawl(spark, [org], transport, fetch.ResponseStore(spark, store_path), retries=retries, context=context)
    return _extracted(spark, responses.filter(F.col("org_name") == org), documents_root, failures_path, org)


def audit_org(
    spark: SparkSession,
    org: str,
    transport: fetch.Transport,
    store_path: str,
    documents_root: str | None = None,
    report_path: str | None = None,
    failures_path: str | None = None,
    retries: fetch.Retries = fetch.Retries(),
    context: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Audit one organisation from start to end: crawl it, write its documents, report on them.

    The report is built from the documents as written, restricted by the filter
    ``options``, stored at ``report_path`` and returned newest merge first. Each
    part can be run alone: ``fetch.crawl``, ``extract_org_documents`` with
    ``org``, and ``run_document_report``. Running the job again with the same
    ``store_path`` goes on with a stopped crawl.
    """
    filter_predicates(**options)  # validate the options before sending anything
    documents = crawl_org_documents(spark, org, transport, store_path, documents_root, failures_path, retries, context)
    report = apply_filters(with_verdicts(documents).select(*REPORT_COLUMNS), **options)
    return _stored_report(spark, report, report_path or scratch_path(spark, "report"))


def compliance_report_from_responses(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    failures_path: str | None = None,
) -> DataFrame:
    """End to end from stored pages to the report, written as Parquet and read back.

    The crawl's failed requests are written to ``failures_path``.
    """
    path = path or scratch_path(spark, "report-from-responses")
    failures_path = failures_path or scratch_path(spark, "fetch-failures")
    responses = _responses(spark, root)
    stored = _stored_report(spark, extract.report_from_responses(responses), path)
    payloads.fetch_failures(responses).write.mode("overwrite").parquet(failures_path)
    return stored
