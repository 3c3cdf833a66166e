"""Choosing which captures count: retried searches, paged results and claimed places.

A crawl retries a failed search and pages through results; which rows reach a directory
depends on that order. Over a capture table these are window and aggregate queries:

* :func:`first_successful_attempt` per search, the earliest attempt with no failed page;
* :func:`keep_first_successful` the pages of that attempt (one shuffle, a window per search);
* :func:`pages_until_last` pages up to the first one without a usable Next link;
* :func:`claim_places` the first successful visit of each autocomplete place.

Windows are partitioned by search (``seed_id``), which holds a handful of pages, so no
partition grows with a hot city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Attempts allowed per search, by profile; profiles not listed get one attempt.
ATTEMPT_LIMITS = {
    "carousel": 2, "optional": 2, "optional_shard": 2,
    "nested": 3, "banner": 3, "complete": 3,
}
DEFAULT_ATTEMPT_LIMIT = 1


def attempt_limit(source="source", limits: dict | None = None, default: int = DEFAULT_ATTEMPT_LIMIT) -> Column:
    """The attempt limit of each row's profile, as a column."""
    limits = ATTEMPT_LIMITS if limits is None else limits
    pairs = []
    for name, value in limits.items():
        pairs += [F.lit(name), F.lit(value)]
    src = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.element_at(F.create_map(*pairs), src), F.lit(default))


def _lit_or_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def first_successful_attempt(pages: DataFrame, search: list[str], failed: Column, limit) -> DataFrame:
    """Per search: ``kept_attempt`` (lowest attempt within ``limit`` with no failed page,
    null when the search is exhausted) and ``attempts_seen`` (attempts within the limit)."""
    limit = _lit_or_col(limit)
    per_attempt = (pages
                   .withColumn("_limit", limit)
                   .groupBy(*search, "attempt")
                   .agg(F.bool_or(failed).alias("_failed"), F.first("_limit").alias("_limit")))
    within = F.col("attempt") <= F.col("_limit")
    return (per_attempt.groupBy(*search)
            .agg(F.min(F.when(within & ~F.col("_failed"), F.col("attempt"))).alias("kept_attempt"),
                 F.count_if(within).cast("int").alias("attempts_seen"),
                 F.max("attempt").alias("max_attempt")))


def keep_first_successful(pages: DataFrame, search: list[str], failed: Column, limit) -> DataFrame:
    """The pages of each search's first successful attempt (see :func:`first_successful_attempt`).

    Both windows share the search partitioning, so the plan has a single exchange."""
    w = Window.partitionBy(*search)
    limit = _lit_or_col(limit)
    failed_attempts = F.collect_set(F.when(failed, F.col("attempt"))).over(w)
    marked = pages.withColumn("_failed_attempts", failed_attempts)
    good = F.when(~F.array_contains("_failed_attempts", F.col("attempt")) & (F.col("attempt") <= limit),
                  F.col("attempt"))
    return (marked.withColumn("_kept", F.min(good).over(w))
            .where(F.col("attempt") == F.col("_kept"))
            .drop("_failed_attempts", "_kept"))


def pages_until_last(pages: DataFrame, group: list[str], is_last: Column) -> DataFrame:
    """Pages of each group (a search attempt) in ``page_no`` order up to and including the
    first last page; all pages when none is last. Adds ``is_last``."""
    w = Window.partitionBy(*group)
    first_last = F.min(F.when(is_last, F.col("page_no"))).over(w)
    return (pages.withColumn("is_last", is_last)
            .withColumn("_stop", first_last)
            .where(F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop")))
            .drop("_stop"))


def claim_places(visits: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Owner of each place per run: the successful visit with the lowest ``visit_seq``.

    Places never visited successfully are absent; ``visits`` counts all visits of the place."""
    group = group or ["run_date", "place"]
    owner = F.min_by(F.struct("visit_seq", "state", "city"),
                     F.when(F.col("ok"), F.col("visit_seq")))
    return (visits.groupBy(*group)
            .agg(owner.alias("_owner"), F.count(F.lit(1)).alias("visits"))
            .where(F.col("_owner").isNotNull())
            .select(*group, "_owner.visit_seq", "_owner.state", "_owner.city", "visits"))
