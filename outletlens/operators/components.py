"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.session import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternating star contraction: each round links every node's larger neighbours to its
    smallest neighbour, then its smaller ones. Long chains shrink by a constant factor per
    round, so the number of rounds grows with the logarithm of the longest chain. Rounds run
    until every node is linked to its component's smallest node alone. Each round is written to
    ``work`` and replaces the one before.
    Nulls and links from a node to itself are ignored; repeated links count once.
    """
    step = 0
    current = work.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links-0")
    while not _only_stars(current):
        both = current.select(F.col("u").alias("n"), F.col("v").alias("m")).union(current.select("v", "u"))
        lowest = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        large = both.join(lowest, "n").where("m > n").select(F.col("m").alias("u"), F.col("low").alias("v"))
        parents = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(parents, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(parents).distinct())
        current = work.save(small, f"links-{step + 1}")
        work.drop(f"links-{step}")
        step += 1
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _only_stars(links: DataFrame) -> bool:
    """Whether each larger end ``u`` of ``links(u, v)`` has one link, and no smaller end is a larger one too."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or (up = 1 and down = 1)").isEmpty()
