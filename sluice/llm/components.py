"""Connected components of a link table, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b), one row per node: ``node`` and ``root``, the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then so do its smaller ones. Both keep the
    components, and links end up pointing at each component's smallest node
    after a number of steps that grows with the logarithm of its size.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        moved = _to_smallest(both).filter("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        down = moved.filter("a != b").distinct()
        up = _to_smallest(down).select(F.col("other").alias("a"), F.col("low").alias("b"))
        own = down.groupBy("a").agg(F.min("b").alias("b"))
        links = up.union(own).filter("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the smallest of the node and its neighbours."""
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    # Broadcast tables of all steps would add up in the driver.
    return links.hint("merge").join(low, "a").select(F.col("a").alias("node"), F.col("b").alias("other"), "low")
