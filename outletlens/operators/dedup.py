"""Whole-row distinct keeping the first seen, and blank-name removal.

Distinct is a grouping on the compared columns with ``min(seq)``: the hash aggregate
combines duplicates on the map side before the shuffle, so a dealer repeated across a hot
city's pages costs one row per task, not one per sighting. Nulls compare equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: list[str], order: str = "seq", copies: str | None = "copies") -> DataFrame:
    """One row per distinct ``columns`` value with the lowest ``order`` (and a copy count)."""
    aggs = [F.min(order).alias(order)]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    return df.groupBy(*columns).agg(*aggs)


def drop_blank_names(df: DataFrame, column: str = "name") -> DataFrame:
    """Drop rows whose name is null or exactly empty; a name of spaces stays."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != ""))
