"""Connected components of a graph of any size, in a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """The least node among each node and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for pairs ``a``, ``b`` of longs.

    Alternately ties the greater neighbours of each node, then the node and its smaller ones, to
    the least of them, until every component is a star. Roots themselves are not listed; a pair
    with a null or of a node with itself ties nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbours(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least_neighbours(large)
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())
        edges = small.checkpoint()
        children = edges.groupBy("a").count()
        if (children.where("count > 1").isEmpty()
                and edges.join(children.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
