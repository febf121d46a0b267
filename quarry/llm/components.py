"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every node in ``links`` (a, b); ``component`` is the smallest id reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest of them. Chains
    shrink by half or more each time, and no node's neighbours are ever
    gathered in one place. Links from a node to itself are allowed and give a
    component of one.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        smallest = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.col("_a")).alias("root"))
        up = both.join(smallest, F.col("a") == F.col("_a")).where("b >= a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = up.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("root"))
        down = up.join(smallest, F.col("a") == F.col("_a"))
        edges = stored(down.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
                       .select("e.*").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        before = state
