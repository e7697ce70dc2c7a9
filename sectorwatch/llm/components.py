"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.tables import stored


def _is_settled(edges: DataFrame) -> bool:
    """Whether each node either has one link to a smaller node or only links to larger ones."""
    ends = edges.selectExpr("stack(2, a, 1, b, 0) AS (node, up)")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > low").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the smallest node it is linked with.

    Alternates two steps until each node is linked with its root alone: each node hands the smallest neighbour to its
    larger neighbours, then to its smaller ones. Every step keeps the components and at
    most the number of links, and the number of steps grows with the logarithm of the
    longest path. No component ever meets in one task. An empty table gives an empty one.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    while not _is_settled(edges):
        # Merge joins use the shuffle by node that the minima need; broadcasts would pass through the driver in every step.
        both = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest.hint("merge"), "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).repartition("a"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a").selectExpr("stack(2, a, low, b, low) AS (a, b)")
        edges = stored(small.where("a <> b").distinct(), "component-links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
