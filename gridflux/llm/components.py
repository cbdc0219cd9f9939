"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is its component's smallest node.

    Each pass links the larger neighbours of a node, then its smaller ones, to the smallest
    of them, until every component is a star.  A node with very many neighbours only meets
    its minimum, which is aggregated before the shuffle.  Nodes without links do not appear.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("root")).distinct(), "links")
    size = None
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root != low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        stars = stored(small.union(lowest).distinct(), "links")
        # A star is the only fixed point, so an unchanged checksum ends the passes.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if now == size:
            return stars
        size = now
