"""The report filter options, as column predicates.

Each option becomes one boolean ``Column``; ``apply_filters`` ANDs the chosen
ones into a single ``filter`` so Catalyst sees one predicate. Time bounds are
timestamp literals, so on Parquet input they are pushed into the scan.

Options that are absent, ``None``, ``False`` or the empty string apply no test.
"""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_day(text: str) -> date:
    """Validate a ``YYYY-MM-DD`` day; raise ``ValueError`` on anything else."""
    if not isinstance(text, str) or not _DAY.fullmatch(text):
        raise ValueError(f"expected a day as YYYY-MM-DD, got {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as err:
        raise ValueError(f"expected a day as YYYY-MM-DD, got {text!r}: {err}") from None


def _midnight_utc(day: date) -> datetime:
    return datetime.combine(day, time(0), tzinfo=timezone.utc)


def merged_on_or_after(day: str) -> Column:
    """Merged at or after midnight UTC of ``day``; a null merge time fails."""
    return F.col("merged_at") >= F.lit(_midnight_utc(parse_day(day)))


def merged_on_or_before(day: str) -> Column:
    """Merged on ``day`` or earlier, the whole UTC day included."""
    return F.col("merged_at") < F.lit(_midnight_utc(parse_day(day) + timedelta(days=1)))


def passed_code_review() -> Column:
    return F.col("passed_CR") == "true"


def has_merge_time() -> Column:
    return F.col("merged_at").isNotNull()


def by_author(name: str) -> Column:
    """Whole-login match ignoring case; white space is significant."""
    return F.lower(F.col("author")) == F.lit(name.lower())


def repo_contains(text: str) -> Column:
    """Literal, case-insensitive substring of the repository name.

    ``contains`` rather than ``LIKE``: ``_`` and ``%`` are ordinary characters.
    """
    return F.lower(F.col("repo_name")).contains(F.lit(text.lower()))


def checks_all_passed() -> Column:
    return F.col("CHECKS_PASSED") == "true"


def compliant() -> Column:
    # Compared as text: casting the string 'NULL' to boolean fails under ANSI mode.
    return F.col("is_compliant") == "true"


def filter_predicates(
    start_date: str | None = None,
    end_date: str | None = None,
    passed_CR: bool = False,
    PR_merged: bool = False,
    author: str | None = None,
    repo: str | None = None,
    passed_checks: bool = False,
    is_compliant: bool = False,
) -> list[Column]:
    """The predicates of the chosen options; dates are validated first."""
    preds: list[Column] = []
    if start_date:
        preds.append(merged_on_or_after(start_date))
    if end_date:
        preds.append(merged_on_or_before(end_date))
    if passed_CR:
        preds.append(passed_code_review())
    if PR_merged:
        preds.append(has_merge_time())
    if author:
        preds.append(by_author(author))
    if repo:
        preds.append(repo_contains(repo))
    if passed_checks:
        preds.append(checks_all_passed())
    if is_compliant:
        preds.append(compliant())
    return preds


def apply_filters(report: DataFrame, **options) -> DataFrame:
    """Keep report rows passing every chosen option (AND); no option keeps all."""
    preds = filter_predicates(**options)
    if not preds:
        return report
    return report.filter(reduce(lambda a, b: a & b, preds))
