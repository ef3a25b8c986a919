"""Connected components of a graph of any size: distributed union-find by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge ``a, b`` (longs); a component is its least node.

    Each round links every node's larger neighbours to its least one, then its smaller neighbours
    likewise, so that trees flatten into stars; it ends when a round changes nothing. Per-node
    minima are aggregated before they are shuffled, so a node with very many links is no hot spot.
    No edges give no rows; an edge from a node to itself gives that node.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy("node").agg(F.min("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component"))).groupBy("node").agg(
                F.min("component").alias("component"))
        before = state
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = both.where(F.col("low") >= F.col("node")).join(least, "node").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        links = stored(small.select("node", F.col("least").alias("low")).union(
            small.select(F.col("low").alias("node"), F.col("least").alias("low"))).distinct())
