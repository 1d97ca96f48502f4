"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import store


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges(a, b)``.

    Alternates two steps: each node hands its larger neighbours to its smallest
    one, then each node hands its smaller neighbours to it. Both keep the
    components and turn them into stars in a number of rounds that grows with
    the logarithm of the longest path. Each step aggregates a node's minimum
    before the join, and adaptive execution may split a hot node's edges.
    """
    current = store(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "edges")
    while True:
        # u < v on each edge.
        both = current.union(current.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = store(both.join(least, "v").filter("u > v").select(
            F.col("u").alias("v"), F.col("m").alias("u")).distinct(), "large-star")
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        small = store(small.filter("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
                      .union(least.select("v", F.col("m").alias("u"))).distinct(), "small-star")
        if _digest(small) == _digest(current):
            break
        current = small
    stars = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
