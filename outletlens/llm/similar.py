"""Groups of similar sets, from signatures to connected components.

Sets that agree in one band of their signatures meet in a bucket. To keep large buckets from
growing into all pairs of their members, links are looked for in two steps:

1. Every member is compared with the centre of its bucket, on bitmaps of the sets and, where those
   allow it, on the full sets. The centre is the
   member that meets the most others in all its buckets: in a group of near copies, the text that
   the copies were made from. So most of a group becomes one component with one
   comparison per member and bucket.
2. In buckets that still hold several components, members outside the centre's component are
   compared with those of other components. Bitmaps of the sets, tested inside the join,
   discard pairs that can't be similar before they become rows.

No candidate is dropped for the size of its bucket, and nothing is gathered per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.operators.components import connected_components
from outletlens.session import Workspace

#: Sets are linked if this many hundredths of their union are common to both.
LEAST_PERCENT = 75
#: Size of the bitmaps that are compared before full sets are; a power of two.
BITMAP_LONGS = 16


def _linked(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    left = items.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = items.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .where(100 * F.col("common") >= LEAST_PERCENT * (F.size("items_a") + F.size("items_b") - F.col("common")))
            .select("a", "b"))


def _bitmaps(items: DataFrame) -> DataFrame:
    """``(node, items, bits)``: each set's size, and a bitmap with a bit for each item's hash."""
    item = items.select("node", F.explode("items").alias("item"))
    slot, bit = F.shiftright("item", 6).bitwiseAND(F.lit(BITMAP_LONGS - 1)), F.expr("shiftleft(1L, int(item & 63))")
    words = [F.bit_or(F.when(slot == k, bit).otherwise(F.lit(0).cast("long"))) for k in range(BITMAP_LONGS)]
    return item.groupBy("node").agg(F.count("*").alias("items"), *[w.alias(f"w{k}") for k, w in enumerate(words)]).select(
        "node", "items", F.array(*[f"w{k}" for k in range(BITMAP_LONGS)]).alias("bits"))


def _may_be_similar() -> Column:
    """Whether the bitmaps ``bits`` and ``other_bits`` of two sets allow them to be linked.

    Sets with this share in common differ in at most so many items, and bitmaps in no more bits.
    """
    both = F.col("items") + F.col("other_items")
    differing = sum((F.bit_count(F.get("bits", F.lit(k)).bitwiseXOR(F.get("other_bits", F.lit(k))))
                     for k in range(BITMAP_LONGS)), F.lit(0))
    return differing * (100 + LEAST_PERCENT) <= both * (100 - LEAST_PERCENT)


def similar_groups(nodes: DataFrame, items_of: Callable[[DataFrame], DataFrame], work: Workspace) -> DataFrame:
    """``(node, component)`` of all nodes that are linked to another one.

    ``nodes`` is a written table with a distinct ``node`` (long) and its ``bands`` (an array of
    hashes, different for different bands) per set. ``items_of`` returns ``(node, items)`` for a table
    of nodes, ``items`` being the full set as distinct, evenly spread whole numbers.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = work.save(members.join(buckets.hint("shuffle_hash"), "bucket"), "shared")
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    centres = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("top")).select(
        "bucket", F.col("top.node").alias("centre"))
    placed = work.save(shared.join(centres, "bucket").select("bucket", "node", "centre"), "placed")
    pairs = work.save(placed.where("node <> centre").select(F.greatest("node", "centre").alias("a"),
                                                            F.least("node", "centre").alias("b")).distinct(), "pairs")
    items = work.save(items_of(work.save(placed.select("node").distinct(), "needed")), "items")
    bitmaps = work.save(_bitmaps(items), "bitmaps")
    left, right = bitmaps.toDF("a", "items", "bits"), bitmaps.toDF("b", "other_items", "other_bits")
    likely = work.save(pairs.join(left, "a").join(right, "b").where(_may_be_similar()).select("a", "b"), "likely")
    groups = work.save(connected_components(_linked(likely, items), work), "groups")
    across = work.save(_across(placed, groups, nodes.join(bitmaps, "node"))
                       .join(pairs, ["a", "b"], "left_anti"), "across")
    late = work.save(_linked(across, items), "late-links")
    if late.isEmpty():
        return groups
    again = Workspace(work.spark, "late-groups")
    return again.save(connected_components(late.union(groups.select("node", "component")), again), "groups")


def _across(placed: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that meet in a bucket, lie in different components and may be similar.

    One of the two is outside the component of the bucket's centre, so a bucket that is one
    component but for a few members makes few pairs.
    """
    rows = placed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    home = rows.where("node = centre").select("bucket", F.col("component").alias("home"))
    rows = rows.where("node <> centre").join(home, "bucket").join(sets, "node")
    outside = rows.where("component <> home").select("bucket", "node", "component", "home", "items", "bits", "bands")
    others = rows.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "items", "bits", "bands")])
    return (outside.join(others, "bucket")
            .where((F.col("component") != F.col("other_component"))
                   & ((F.col("other_component") == F.col("home")) | (F.col("node") < F.col("other_node")))
                   & _may_be_similar()
                   & (F.array_min(F.array_intersect("bands", "other_bands")) == F.col("bucket")))  # once, not per bucket
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")))
