"""Filtered views of the compliance report that audits ask for repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.functions.filters import merged_on_or_after, merged_on_or_before
from mergewatch.plans.facts import COMPLIANCE_REPORT_SQL


def audit_window_noncompliant(report: DataFrame, start: str, end: str) -> DataFrame:
    """Merged between two UTC days (both whole) and not compliant, without checks included."""
    return report.filter(
        merged_on_or_after(start)
        & merged_on_or_before(end)
        & F.col("is_compliant").isin("false", "NULL")
    )


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.
# Each filter is stated on the report; the options are those the jobs use.

_REPORT = f"({COMPLIANCE_REPORT_SQL})"

FILTER_PASSED_CR_SQL = f"SELECT * FROM {_REPORT} WHERE passed_CR = 'true'"
FILTER_PASSED_CHECKS_SQL = f"SELECT * FROM {_REPORT} WHERE CHECKS_PASSED = 'true'"
FILTER_COMPLIANT_SQL = f"SELECT * FROM {_REPORT} WHERE is_compliant = 'true'"
FILTER_AUTHOR_DEV_KAKA_SQL = f"SELECT * FROM {_REPORT} WHERE lower(author) = 'dev-kaka'"
FILTER_REPO_BILLING_API_SQL = (
    f"SELECT * FROM {_REPORT} WHERE contains(lower(repo_name), 'billing_api')"
)
FILTER_START_2024_03_01_SQL = (
    f"SELECT * FROM {_REPORT} WHERE merged_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"
)
FILTER_END_2024_06_30_SQL = (
    f"SELECT * FROM {_REPORT} WHERE merged_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
)
FILTERS_2024_DEV_RIKA_PASSED_CHECKS_SQL = f"""
SELECT * FROM {_REPORT}
WHERE merged_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND lower(author) = 'dev-rika' AND CHECKS_PASSED = 'true'
"""
NONCOMPLIANT_2025_Q1_SQL = f"""
SELECT * FROM {_REPORT}
WHERE merged_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND is_compliant IN ('false', 'NULL')
"""
ORG_REPORT_QUILLFEATHER_SQL = f"SELECT * FROM {_REPORT} WHERE org_name = 'quillfeather'"
LATEST_MERGES_SQL = f"SELECT * FROM {_REPORT} ORDER BY merged_at DESC NULLS LAST, pr_id LIMIT 20"
