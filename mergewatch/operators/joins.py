"""Joining facts to small dimension tables without a hot-key straggler.

A repository can hold a large share of all pull requests, so a shuffle join on
``repo_id`` would send that share to one task. The dimension side (one row per
key) is broadcast when a bounded count proves it small; beyond the bound the
join is salted: each fact row gets a salt from a hash of its own columns, and
the dimension rows are replicated once per salt, which spreads a hot key over
``salt_buckets`` tasks. (AQE's skew-join split is enabled as well; salting
keeps the plan safe where AQE is off or cannot split, e.g. when the
skewed side is not read straight from a shuffle.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a dimension only up to this many rows (a few narrow columns each).
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_SALT_BUCKETS = 32


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True iff ``dim`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = ("pr_id",),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """``fact.join(dim, on, how)`` where ``dim`` has at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the fact
    side is preserved). ``spread`` names fact columns hashed for the salt.
    """
    on = list(on)
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on, how)
    salt = "_salt"
    salted_fact = fact.withColumn(salt, F.pmod(F.xxhash64(*spread), F.lit(salt_buckets)))
    salted_dim = dim.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim, on + [salt], how).drop(salt)
