"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``(node, root)`` for every node with a link; ``root`` is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Both keep
    the components whole and never hold more links than before, and long
    chains shorten exponentially. Each step is aggregates and joins, so a node
    with a huge number of links never has to fit into one task.
    """
    edges = (links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
             .where(F.col("u") != F.col("v")).distinct())
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest")
        edges = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .distinct())
        edges = stored(edges, "links")
        lowest = stored(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        passed = edges.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(passed.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
