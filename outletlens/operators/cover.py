"""A short list of searches that together find everything: greedy set cover in parallel rounds.

The greedy rule takes the search with the most items not found yet, again and again. A loop of
single steps would run a job for each. But a search that beats every other one it shares an unfound
item with is taken by the rule before any of those, whatever happens elsewhere. So each round
takes all such searches at once, and sorting them by gain and name at the end gives the order of the
single steps, because the rule's gains never rise.

Items that the same searches find are won together, so they are counted once and go through the rounds as one row
for each of those searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.session import Workspace


def greedy_cover(finds: DataFrame, within: str, search: str, item: str, work: Workspace) -> DataFrame:
    """The chosen searches of each ``within``: ``within, step, search, gain, found, items``.

    ``finds`` says which ``search`` finds which ``item``; repeated rows change nothing. Among equal gains the
    smallest ``search`` goes first. ``found`` counts the items found up to and including a step, and ``items`` all
    of them. Rounds grow with the longest chain of searches that each wait for a better neighbour.
    """
    alike = finds.groupBy(within, item).agg(F.array_sort(F.collect_set(search)).alias("searches")).groupBy(within, "searches").agg(
        F.count("*").alias("weight"))
    alike = work.save(alike.withColumn("alike", F.monotonically_increasing_id()), "alike")  # written, so that numbers stay the same
    left, chosen, step = alike.select(within, F.explode("searches").alias(search), "alike", "weight"), None, 0
    while not left.isEmpty():
        gains = left.groupBy(within, search).agg(F.sum("weight").alias("gain"))
        # an item is won by the search that the rule would take first of those that find it
        best = F.min(F.struct((-F.col("gain")).alias("loss"), search)).over(Window.partitionBy(within, "alike"))
        rated = work.save(left.join(gains, [within, search]).withColumn("best", best[search]), f"rated-{step}")
        taken = rated.groupBy(within, search, "gain").agg(F.sum(F.when(F.col(search) == F.col("best"), F.col("weight"))).alias("won")).where("won = gain")
        taken = work.save(taken.select(within, search, "gain"), f"taken-{step}")
        chosen = taken if chosen is None else chosen.union(taken)
        done = taken.select(within, F.col(search).alias("best"))
        left = work.save(rated.join(done, [within, "best"], "left_anti").select(within, search, "alike", "weight"), f"finds-{step + 1}")
        work.drop(f"finds-{step}", f"rated-{step}")
        step += 1
    if chosen is None:
        chosen = left.select(within, search, F.lit(0).cast("long").alias("gain"))
    order = Window.partitionBy(within).orderBy(F.desc("gain"), search)  # one row per search, not per item
    return chosen.select(within, F.row_number().over(order).cast("long").alias("step"), search, "gain",
                         F.sum("gain").over(order).alias("found"), F.sum("gain").over(Window.partitionBy(within)).alias("items"))
