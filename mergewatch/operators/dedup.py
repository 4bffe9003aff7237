"""Keeping the latest row per key.

Crawls re-fetch pages, so the same entity shows up several times; the row
fetched last is the current one. ``row_number() = 1`` over a window is planned
by Spark with a partial ``WindowGroupLimit`` before the shuffle, i.e. a
map-side top-1 per key, so repeats are dropped before they are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = ("fetched_at",),
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (descending, nulls last).

    Ties between exact copies are harmless; callers add columns to ``order``
    where distinct rows could tie.
    """
    ordering = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
