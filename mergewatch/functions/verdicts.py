"""Evidence flags and compliance verdicts as Spark column expressions.

All of them are plain ``CASE`` expressions, so they stay inside whole-stage
code generation and can be applied to any DataFrame with the right columns:
the report built from the crawl tables, or flattened repository documents.

The semantics are deliberately the audit's own:

* ``has_checks``: the head commit's status was fetched (HTTP 200) and lists at
  least one individual check. Never NULL.
* ``CHECKS_PASSED``: text. ``'false'`` when the status could not be fetched (or
  is missing); NULL when there are no checks; otherwise ``'true'`` exactly when
  the combined state is ``success``.
* ``passed_CR``: ``'true'`` when approved at least once *and* checks exist
  (whether they passed does not matter).
* ``is_compliant``: the four-letter string ``'NULL'`` when there are no checks
  (even without approval), ``'true'`` when approved and the checks passed,
  ``'false'`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_checks(http_status: Column, n_statuses: Column) -> Column:
    """True iff the status fetch succeeded and lists at least one check."""
    return F.coalesce((http_status == 200) & (n_statuses > 0), F.lit(False))


def checks_passed(http_status: Column, n_statuses: Column, state: Column) -> Column:
    """'false' on a failed or missing fetch, NULL without checks, else state == success."""
    return (
        F.when(~F.coalesce(http_status == 200, F.lit(False)), F.lit("false"))
        .when(F.coalesce(n_statuses, F.lit(0)) == 0, F.lit(None).cast("string"))
        .when(state.eqNullSafe("success"), F.lit("true"))
        .otherwise(F.lit("false"))
    )


def passed_cr(approvers: Column, has_checks_col: Column) -> Column:
    """'true' iff approved at least once and the head commit has checks."""
    return F.when(
        F.coalesce((approvers > 0) & has_checks_col, F.lit(False)), F.lit("true")
    ).otherwise(F.lit("false"))


def is_compliant(approvers: Column, checks_passed_col: Column) -> Column:
    """'NULL' without checks, 'true' if approved with passing checks, else 'false'."""
    return (
        F.when(checks_passed_col.isNull(), F.lit("NULL"))
        .when(
            F.coalesce((approvers > 0) & (checks_passed_col == "true"), F.lit(False)),
            F.lit("true"),
        )
        .otherwise(F.lit("false"))
    )


def with_verdicts(facts: DataFrame) -> DataFrame:
    """Append ``passed_CR`` and ``is_compliant`` to rows of pull-request facts."""
    return facts.withColumn(
        "passed_CR", passed_cr(F.col("approvers"), F.col("has_checks"))
    ).withColumn("is_compliant", is_compliant(F.col("approvers"), F.col("CHECKS_PASSED")))
