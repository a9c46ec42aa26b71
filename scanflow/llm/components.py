"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``a``, ``b``).

    Each round points larger neighbours, then smaller ones, at the smallest node
    in reach, until the links form one star for each component. The number of
    rounds grows with the logarithm of the nodes, also for long chains. Smallest
    neighbours are found by aggregation, so a node may have any number of links.
    """
    edges = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.where("other > node").join(smallest, "node").select(F.col("root").alias("low"), F.col("other").alias("high"))
        large = large.where("low <> high").distinct().checkpoint()
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (large.join(smallest, "high").select(F.col("root").alias("low"), F.col("low").alias("other"), "high")
                 .select("low", F.explode(F.array("other", "high")).alias("high")))
        edges = small.where("low <> high").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
