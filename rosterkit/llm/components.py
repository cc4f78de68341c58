"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.tables import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node of ``a``-``b`` links.

    Each step links every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones.  Components become stars in a number of steps that
    grows with the logarithm of their size, and no step adds links.
    """
    edges = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = save(large.union(low.where("m <> a").select("a", F.col("m").alias("b"))).distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = save(small.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Stars: every node has one smaller neighbour, which has none itself.
        several = after.groupBy("a").count().where("count > 1").select("a")
        chained = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a")
        edges = after
        if several.union(chained).isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
