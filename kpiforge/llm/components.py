"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the ``a, b`` links; the component is its smallest node.

    Each round hands every node the smallest node among its neighbours and
    replaces links by links to it, which at least halves long paths. Only
    minima are aggregated, so a node with very many links is no burden.
    """
    state = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = edges.agg(*state).first()
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Neighbours that are larger than a node move to the smallest node it knows.
        moved = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.where("least < a").select("a", "least")).where("a > b").distinct())
        # Then the smaller neighbours of a node gather at the smallest of them.
        low = moved.groupBy("a").agg(F.min("b").alias("least"))
        following = stored(moved.join(low, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                       F.col("least").alias("b")).distinct(), "links")
        edges, after = following, following.agg(*state).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
