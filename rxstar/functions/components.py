"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every `node` that occurs in links (a, b) to `root`, the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then every node and its smaller neighbours meet at the smallest.
    The number of rounds grows with the logarithm of the longest path. Links are checkpointed
    after each round, so a lost executor costs one round at most.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct().checkpoint()
    mark = fold(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("low").alias("a"), "b").filter("a < b").distinct()
        smallest = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(smallest, "b")
        edges = (
            small.select(F.col("low").alias("a"), "b")
            .unionByName(small.select(F.col("low").alias("a"), F.col("a").alias("b")))
            .filter("a < b")
            .distinct()
            .checkpoint()
        )
        now = fold(edges)
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def fold(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links: it stays the same once the links do."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
