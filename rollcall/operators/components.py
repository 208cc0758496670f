"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it reaches.

    Nodes may be of any type that has an order. Each step hangs the larger neighbours of
    every node on its smallest neighbour and then the smaller ones, until all nodes of a
    component hang on its smallest node. The number of steps grows with the logarithm of
    the longest chain. A hub's links are reduced to one minimum before any join, and no
    group is gathered in one task.
    """
    edges = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .where("node != to")
        .distinct()
    )
    edges, seen = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("to > node")
            .select(F.col("to").alias("node"), F.least("low", "node").alias("to"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = stored(
            small.where("node != to").unionByName(lowest.withColumnRenamed("low", "to")).distinct(),
            "components",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.withColumnRenamed("to", "component").unionByName(roots)
