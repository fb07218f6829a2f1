"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node of every node's component, from links of columns ``a`` and ``b`` (longs, not null).

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then its smaller ones (the "large star" and "small star" steps),
    until only stars around the smallest nodes are left.  That takes a number
    of rounds that grows with the logarithm of the nodes.  Minima are aggregated
    before they are shuffled, and every round is stored.  Returns node and root
    for nodes with links to others.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(roots, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
