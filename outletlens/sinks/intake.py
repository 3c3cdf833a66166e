"""Writing several tables as one commit: readers see all of a run's tables, or none.

Every commit writes its rows to a folder of its own and then adds one file to the commit log. Only
rows of logged commits count, and of each profile's run only those of the latest commit that covered it.
A job that stops half-way leaves the old state as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a commit replaces as a whole.
RUN = ["source", "run_date"]


def _log(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{out_dir}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "number long, batch string, source string, run_date date")


def commit(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame], covered: DataFrame) -> None:
    """Write ``tables``, which have the columns ``source`` and ``run_date``, and then log them.

    ``covered(source, run_date)`` names the runs that were taken in, those without a row in some table included.
    """
    batch = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}/batch={batch}")
    number = (_log(spark, out_dir).agg(F.max("number")).first()[0] or 0) + 1
    (covered.select(*RUN).distinct().select(F.lit(number).cast("long").alias("number"), F.lit(batch).alias("batch"), *RUN)
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/commits"))


def committed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current rows of table ``name``."""
    latest = _log(spark, out_dir).groupBy(*RUN).agg(F.max_by("batch", "number").alias("_batch")).withColumnsRenamed({c: f"_{c}" for c in RUN})
    rows = spark.read.parquet(f"{out_dir}/{name}")
    same = (F.col("batch") == F.col("_batch")) & F.col("source").eqNullSafe(F.col("_source")) & F.col("run_date").eqNullSafe(F.col("_run_date"))
    return rows.join(latest, same, "left_semi").drop("batch")
