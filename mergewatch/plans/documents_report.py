"""The report built from archived repository documents instead of the crawl tables.

Documents already carry the twelve fact fields per PR, so the report is a
flatten plus the two verdict columns. Documents are not de-duplicated: a PR
held by two documents (a renamed repository whose old file remains) gives two
rows; ``merge_documents_by_pr`` is the de-duplicated view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.verdicts import is_compliant, passed_cr, with_verdicts
from mergewatch.operators.documents import flatten_documents
from mergewatch.schemas import FACT_COLUMNS, REPORT_COLUMNS


def document_report(documents: DataFrame) -> DataFrame:
    """One report row per document element, with ``passed_CR`` and ``is_compliant``."""
    return with_verdicts(flatten_documents(documents)).select(*REPORT_COLUMNS)


def passed_cr_verdict(documents: DataFrame) -> DataFrame:
    """Per element: approved at least once and has checks."""
    return flatten_documents(documents).select(
        "pr_id",
        "repo_name",
        "approvers",
        "has_checks",
        passed_cr(F.col("approvers"), F.col("has_checks")).alias("passed_CR"),
    )


def compliance_verdict(documents: DataFrame) -> DataFrame:
    """Per element: 'true', 'false' or 'NULL' (no checks)."""
    return flatten_documents(documents).select(
        "pr_id",
        "repo_name",
        "approvers",
        "CHECKS_PASSED",
        is_compliant(F.col("approvers"), F.col("CHECKS_PASSED")).alias("is_compliant"),
    )


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

_FIELDS = ", ".join(f"e.{c} AS {c}" for c in FACT_COLUMNS)

FLATTEN_DOCUMENTS_SQL = f"""
SELECT {_FIELDS} FROM (SELECT unnest(pull_requests) AS e FROM repo_documents)
"""

_PASSED_CR = "CASE WHEN approvers > 0 AND has_checks THEN 'true' ELSE 'false' END"
_IS_COMPLIANT = """CASE WHEN CHECKS_PASSED IS NULL THEN 'NULL'
     WHEN approvers > 0 AND CHECKS_PASSED = 'true' THEN 'true' ELSE 'false' END"""

PASSED_CR_VERDICT_SQL = f"""
SELECT pr_id, repo_name, approvers, has_checks, {_PASSED_CR} AS passed_CR
FROM ({FLATTEN_DOCUMENTS_SQL})
"""

COMPLIANCE_VERDICT_SQL = f"""
SELECT pr_id, repo_name, approvers, CHECKS_PASSED, {_IS_COMPLIANT} AS is_compliant
FROM ({FLATTEN_DOCUMENTS_SQL})
"""

DOCUMENT_REPORT_SQL = f"""
SELECT *, {_PASSED_CR} AS passed_CR, {_IS_COMPLIANT} AS is_compliant
FROM ({FLATTEN_DOCUMENTS_SQL})
"""

DOCUMENT_REPORT_MERGED_SQL = f"SELECT * FROM ({DOCUMENT_REPORT_SQL}) WHERE merged_at IS NOT NULL"

DOCUMENT_REPORT_2023_COMPLIANT_SQL = f"""
SELECT * FROM ({DOCUMENT_REPORT_SQL})
WHERE merged_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND is_compliant = 'true'
"""

DOCUMENTS_ROUND_TRIP_SQL = f"""
SELECT org, repo, CAST(elements AS INTEGER) AS elements, CAST(pos AS INTEGER) AS pos,
       {", ".join(f"pull_requests[pos].{c} AS {c}" for c in FACT_COLUMNS)}
FROM (
  SELECT org, repo, pull_requests, len(pull_requests) AS elements,
         unnest(CASE WHEN len(pull_requests) > 0 THEN range(1, len(pull_requests) + 1)
                     ELSE [NULL] END) AS pos
  FROM repo_documents
)
"""

DOCUMENT_PR_CONFLICTS_SQL = """
WITH elements AS (
  SELECT org, repo, unnest(pull_requests) AS e FROM repo_documents
)
SELECT e.pr_id AS pr_id, count(DISTINCT (org, repo)) AS documents,
       list_sort(list(DISTINCT repo)) AS repos, count(DISTINCT e) = 1 AS same
FROM elements WHERE e.pr_id IS NOT NULL
GROUP BY e.pr_id HAVING count(DISTINCT (org, repo)) >= 2
"""

INVALID_ELEMENTS_SQL = """
SELECT org, repo, e.pr_id AS pr_id,
       CASE WHEN e.pr_id IS NULL THEN 'missing_pr_id'
            WHEN e.repo_id IS NULL THEN 'missing_repo_id'
            ELSE 'missing_merged_at' END AS problem
FROM (SELECT org, repo, unnest(pull_requests) AS e FROM repo_documents)
WHERE e.pr_id IS NULL OR e.repo_id IS NULL OR e.merged_at IS NULL
"""

MERGE_DOCUMENTS_BY_PR_SQL = f"""
SELECT {_FIELDS}, repo AS source_repo, written_at
FROM (SELECT org, repo, written_at, unnest(pull_requests) AS e FROM repo_documents)
WHERE e.pr_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.pr_id ORDER BY written_at DESC, repo DESC) = 1
"""
