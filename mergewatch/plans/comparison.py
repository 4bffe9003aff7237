"""What two runs of the report say differently, and a sample of it to check by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergewatch.operators.reviews import PR_KEY
from mergewatch.plans.facts import COMPLIANCE_REPORT_SQL
from mergewatch.session import materialize

VERDICTS = ("passed_CR", "is_compliant")


def compare_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """PRs that only one of two reports has (``added``, ``removed``), or whose verdict ``changed``.

    The reports are cut to the key and the verdicts before they are joined.
    Verdicts compare as they are, so the string ``'NULL'`` is one like any other,
    and a missing value differs from every verdict.
    """
    columns = ["pr_id", *PR_KEY, *VERDICTS]
    before, after = earlier.select(columns).alias("b"), later.select(columns).alias("a")
    joined = before.join(after, F.col("b.pr_id") == F.col("a.pr_id"), "full")
    same = [F.col(f"b.{name}").eqNullSafe(F.col(f"a.{name}")) for name in VERDICTS]
    change = (
        F.when(F.col("b.pr_id").isNull(), "added")
        .when(F.col("a.pr_id").isNull(), "removed")
        .when(~(same[0] & same[1]), "changed")
    )
    key = [F.when(F.col("a.pr_id").isNotNull(), F.col(f"a.{name}")).otherwise(F.col(f"b.{name}")).alias(name) for name in ("pr_id", *PR_KEY)]
    verdicts = [F.col(f"{side}.{name}").alias(f"{name}_{when}") for name in VERDICTS for side, when in (("b", "before"), ("a", "after"))]
    return joined.select(*key, change.alias("change"), *verdicts).filter(F.col("change").isNotNull())


def audit_sample(report: DataFrame, size: int = 25, seed: int = 2026) -> DataFrame:
    """``size`` PRs of each organisation, chosen by chance and the same for anyone who knows the seed.

    A PR's draw is the SHA-256 of the seed and its id; the smallest draws win, so
    a larger sample holds the smaller one. Each task first finds the smallest draws
    among its own rows, and only those compete (Spark's partial group limit), so
    no task sorts a whole organisation. The report is read twice, for the sample
    and for its size, and therefore stored first.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("pr_id").cast("string")), 256)
    columns = ["pr_id", "org_name", "repo_name", "pr_number", "author", "merged_at", "approvers", "CHECKS_PASSED", "is_compliant"]
    rows = materialize(report.select(*columns, draw.alias("draw")))
    rank = F.row_number().over(Window.partitionBy("org_name").orderBy("draw", "pr_id"))
    sample = rows.withColumn("_rank", rank).filter(F.col("_rank") <= size).drop("_rank")
    sizes = rows.groupBy(F.col("org_name").alias("_org")).agg(F.count("*").alias("population"))
    return sample.join(sizes, F.col("org_name").eqNullSafe(F.col("_org"))).select(*columns, "population", "draw")


# Each result stated in SQL (DuckDB dialect, over the landed tables as views), for the tests.

AUDIT_SAMPLE_25_SQL = f"""
SELECT pr_id, org_name, repo_name, pr_number, author, merged_at, approvers, CHECKS_PASSED, is_compliant,
       count(*) OVER (PARTITION BY org_name) AS population, sha256('2026:' || CAST(pr_id AS VARCHAR)) AS draw
FROM ({COMPLIANCE_REPORT_SQL})
QUALIFY row_number() OVER (PARTITION BY org_name ORDER BY draw) <= 25
"""
