"""Numbering the rows of a whole table in order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.session import Workspace


def numbered(df: DataFrame, within: str, order: list[str], out: str, work: Workspace) -> DataFrame:
    """``df`` with the place of each row among those of its ``within``, from 1, as a long ``out``.

    Rows are dealt out by ranges of ``(within, *order)``, which should be unique. Each range numbers its own
    rows, and prefix sums over the ranges' sizes, a few numbers each, say where it starts.
    """
    dealt = df.repartitionByRange(within, *order).withColumn("_range", F.spark_partition_id())
    ranges = work.save(dealt, "ranges")
    sizes = ranges.groupBy(within, "_range").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(within).alias("_within"), F.col("_range").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place: Column = F.row_number().over(Window.partitionBy(within, "_range").orderBy(*order)) + F.col("_start")
    joined = ranges.join(starts, F.col(within).eqNullSafe(F.col("_within")) & (F.col("_range") == F.col("_of")))
    return joined.withColumn(out, place.cast("long")).drop("_range", "_within", "_of", "_start")
