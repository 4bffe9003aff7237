"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewatch.llm.texts import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("node").agg(F.min("parent").alias("low")), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every linked node that is not a root itself.

    ``links`` has two columns of one ordered type. Every link points from the
    larger to the smaller node. A round moves the links of a node to its
    smallest parent, then those to a parent to the parent's own smallest; the
    number of rounds grows with the logarithm of the longest chain. Each round
    is stored, and both sides of its joins are read from storage, so that Spark
    can split the links of a node that has very many.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = stored(
        links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links"
    )
    while True:
        low = _lowest(edges)
        above = low.select(F.col("node").alias("parent"), F.col("low").alias("higher"))
        if edges.count() == low.count() and edges.join(above, "parent", "left_semi").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
        moved = (
            edges.join(low, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("parent").alias("node"), "low"))).alias("x"))
            .select("x.node", F.col("x.low").alias("parent"))
            .filter("node != parent")
        )
        edges = stored(moved.distinct(), "links")
        above = _lowest(edges).select(F.col("node").alias("parent"), F.col("low").alias("higher"))
        edges = stored(
            edges.join(above, "parent", "left").select("node", F.coalesce("higher", "parent").alias("parent")).distinct(),
            "links",
        )
