"""Reading the Parquet tables of a dataset folder.

Every table of a dataset lives at ``{root}/{name}.parquet``. Readers select the needed
columns right away so that the Parquet scan only decodes those (``ReadSchema`` in the plan)
and filters written against the result are pushed into the scan.

The fact tables (pages, records, replies) are read with :func:`spread`: a Parquet file is
split by row groups, so a large file written as one row group scans as a single task and
everything up to the first shuffle (page parsing, phrase matching) would run on one core.
When the scan yields fewer partitions than the cluster's parallelism the rows are spread
round-robin; a dataset of many files or row groups is left alone. Filters and column
pruning written after the reader still reach the scan, below the repartition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the default parallelism when its scan has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def page_captures(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return spread(read_table(spark, root, "page_captures", columns))


def dealer_sightings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return spread(read_table(spark, root, "dealer_sightings", columns))


def geocoder_replies(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "geocoder_replies", ["response_seq", "query", "http_status", "body"]))


def state_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_terms", ["priority", "term"])


def menu_options(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "menu_options")


def place_visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "place_visits")


def directory_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "directory_exports")


def seed_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_csv_lines", ["line_no", "line"])


def seed_captures(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched to find what a run has to search, named like other captures."""
    return spread(read_table(spark, root, "seed_captures").withColumnRenamed("page_seq", "capture_seq"))
