"""Which places a running crawl has claimed, kept up to date from the stream of its visits.

A place belongs to its successful visit with the lowest ``visit_seq``, even if that one arrives last,
so failed visits can't just be counted: an owner that comes late decides which of them came before
it. The stream therefore keeps one small state per place and block of visit numbers: the block's first
success, its number of visits and the numbers of its failures. Blocks bound each state and spread a
place that is visited very often over many tasks. :func:`place_claims` adds the blocks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.streaming.feeds import batch_writer, run_stream, stream_path

#: Visit numbers in one block.
BLOCK_VISITS = 1024
PLACE = ["run_date", "place"]


def visit_blocks(visits: DataFrame) -> DataFrame:
    """Per place and block: ``first`` success (visit_seq, state, city), ``visits`` and ``failures``.

    A visit whose ``ok`` is null failed. Works on tables and streams.
    """
    ok = F.coalesce("ok", F.lit(False))
    return visits.groupBy(*PLACE, F.floor(F.col("visit_seq") / BLOCK_VISITS).alias("block")).agg(
        F.min(F.when(ok & F.col("visit_seq").isNotNull(), F.struct("visit_seq", "state", "city"))).alias("first"),
        F.count(F.lit(1)).alias("visits"), F.collect_list(F.when(~ok, F.col("visit_seq"))).alias("failures"))


def place_claims(blocks: DataFrame) -> DataFrame:
    """One row per place: its owner, the failed visits before it and the wasted ones after it.

    Without an owner, ``claimed`` is false, all visits count as ``failed_before`` and none is wasted.
    """
    owners = blocks.groupBy(*PLACE).agg(F.min("first").alias("owner"), F.sum("visits").alias("visits"))
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"o.{c}")) for c in PLACE]
    number = F.col("owner.visit_seq")
    before = F.when(number.isNull(), F.col("b.visits")).otherwise(F.size(F.filter("failures", lambda x: x < number)))
    return (blocks.alias("b").join(owners.alias("o"), same)
            .groupBy(*[F.col(f"o.{c}").alias(c) for c in PLACE], "owner", F.col("o.visits").alias("visits"))
            .agg(F.sum(before).alias("failed_before"))
            .select(*PLACE, F.col("owner").isNotNull().alias("claimed"), "owner.visit_seq", "owner.state", "owner.city",
                    "failed_before", F.when(F.col("owner").isNull(), 0).otherwise(
                        F.col("visits") - F.col("failed_before") - 1).cast("long").alias("wasted")))


def run_place_claims(spark: SparkSession, input_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the visits that ``input_dir`` holds by now and return the claims as they stand.

    ``state_dir`` keeps the stream's state and the changed blocks of each micro-batch; a run that
    was stopped goes on where it was.
    """
    columns = ["visit_seq", *PLACE, "state", "city", "ok"]
    reader = spark.readStream.schema(spark.read.parquet(input_dir).select(columns).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    blocks, out = visit_blocks(reader.parquet(stream_path(spark, input_dir))), f"{state_dir}/blocks"
    run_stream(blocks.writeStream.outputMode("update").foreachBatch(batch_writer(out)), f"{state_dir}/checkpoint")
    written = spark.read.parquet(out)
    newest = written.groupBy(*PLACE, "block").agg(
        F.max_by(F.struct("first", "visits", "failures"), "batch_id").alias("now"))
    return place_claims(newest.select(*PLACE, "block", "now.*"))
