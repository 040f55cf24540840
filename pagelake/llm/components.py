"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    ``links`` has two long columns ``a`` and ``b``.  In turn, each node's larger
    and smaller neighbours are linked to the smallest one, until all links are
    stars around their component's smallest node.  Each round is written, so a
    lost executor costs one round, and a node with very many links is reduced by
    partial aggregation.  An empty table gives an empty result.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    stars = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = lowest(both).withColumn("low", F.least("a", "low"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        low = lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        stars = stored(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
