"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.session import settled


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum")).first()
    return row["n"], row["sum"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns node, component.

    edges: a, b, in any direction and number; loops are ignored.  Alternates two steps that
    move edges towards the smallest neighbour (large star and small star) until nothing
    changes.  Rounds grow with the logarithm of the graph's size; every round is a few
    aggregations and joins, so a node with very many edges is spread over tasks.
    """
    edges = settled(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        # Large star: link every larger neighbour of a node to the smallest node around it.
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Small star: link a node and its smaller neighbours to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = settled(small.filter("a != b").distinct())
    return edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
