"""Connected components of a graph whose edges live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored


def _towards_smallest(edges: DataFrame, every: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    ``every``: neighbours on both sides count and the larger ones move;
    otherwise only smaller neighbours count, and they and the node move.
    """
    sides = edges.union(edges.select("b", "a")) if every else edges
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = sides.filter("b > a") if every else edges.union(least.select("a", F.col("a").alias("b")))
    return moved.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a smaller node or only edges from larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down + up > 1").isEmpty()


def component_ids(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a component is named by its smallest node.

    Alternates two steps that pull neighbourhoods towards their smallest node
    until every edge points at the head of a star.  Each node keeps one
    neighbour that leads to the smallest, so the edges never become more;
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    while not _only_stars(edges):
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False).distinct(), "links")
    heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)
