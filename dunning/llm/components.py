"""Connected components of a graph given as pairs of 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.functions.joins import spread
from dunning.functions.lineage import cut_lineage


def _hung_on_least(links: DataFrame) -> DataFrame:
    """From links (u, v): every v, and u itself, linked to the least node among u and its v."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = links.join(spread(least), "u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that differs from its root, the least node it can reach.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on its least neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Each round is saved
    to the checkpoint folder.
    """
    links = cut_lineage(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Saved, so that Spark can spread a node with very many neighbours over several tasks of the join.
        least = cut_lineage(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
        larger = both.where("v > u").join(spread(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = cut_lineage(_hung_on_least(larger).where("u <> v").distinct())
