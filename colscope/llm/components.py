"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.llm.tables import written


def _hung_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Every neighbour of a node linked to the smallest node of that neighbourhood.

    The smallest nodes are written first: Spark splits the edges of a hub over
    several tasks only if both sides of the join come straight from a shuffle.
    """
    smallest = written(edges.groupBy("a").agg(F.min("b").alias("_least"))
                       .withColumn("_least", F.least("a", "_least")), "smallest")
    joined = edges.join(smallest, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b"), F.col("a").alias("_hub"))
    if larger_only:
        moved = moved.filter(F.col("a") > F.col("_hub"))
    else:
        moved = moved.unionByName(smallest.select("a", F.col("_least").alias("b"),
                                                  F.col("a").alias("_hub")))
    return moved.select("a", "b").filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every linked node.

    ``edges`` has two long columns ``a`` and ``b``; loops and repeated edges
    are allowed.  Alternates two steps until nothing moves: hang the larger
    neighbours of each node on its smallest neighbour, then the smaller ones.
    The edges end as one star per component; every round is written to the
    shared folder, and only a count and a checksum come to the driver.
    """
    edges = written(edges.filter("a != b")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hung_on_smallest(both, larger_only=True)
        edges = written(_hung_on_smallest(large, larger_only=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
