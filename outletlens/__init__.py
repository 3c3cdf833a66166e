"""outletlens: turn captured store-locator pages into clean dealer directories with Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and ``Column -> Column``
functions, plus end-to-end jobs that read a folder of Parquet tables:

* ``functions``  column expressions for text cleaning, postal codes and search keys,
  and the small HTML tree helper used inside extraction tasks;
* ``sources``    table readers, the seed CSV parser and capture validation;
* ``operators``  extraction, capture selection, deduplication, state resolution,
  dropdown/seed handling, export history and analytics;
* ``plans``      the end-to-end directory jobs and per-run reports;
* ``streaming``  Structured Streaming versions of the feed-driven jobs;
* ``sinks``      dated and fixed-name CSV exports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
