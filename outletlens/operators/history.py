"""History of dated directory exports: master upsert, run-to-run changes and validity intervals.

Every run writes a dated file per profile; ``directory_exports`` holds their rows. Within
a run a dealer key ``(showroom_name, address)`` is represented by its row with the highest
``row_no``. Windows here are partitioned by ``(source, dealer key)``: one dealer's rows over
its runs, a bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.session import Workspace

KEY = ["showroom_name", "address"]
VALUES = ["phone", "email", "city", "district", "state"]


def run_representatives(exports: DataFrame) -> DataFrame:
    """One row per ``(source, run_date, key)``: the row with the highest ``row_no``."""
    best = F.max_by(F.struct(*VALUES, "row_id", "row_no"), F.struct("row_no", "row_id"))
    return (exports.groupBy("source", "run_date", *KEY).agg(best.alias("_r"))
            .select("source", "run_date", *KEY, *[F.col(f"_r.{v}").alias(v) for v in VALUES],
                    "_r.row_id", "_r.row_no"))


def merge_into_master(exports: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Master directory: per ``(source, key)`` the values of its latest run (ties by highest
    ``row_id``), first and last run and the number of distinct runs. Folding a master built
    earlier in gives the same result as one pass over all runs, so reapplying a run is a no-op."""
    cols = ["source", *KEY, *VALUES]
    rows = exports.select(*cols, F.col("run_date").alias("first_run"), F.col("run_date").alias("last_run"),
                          F.col("row_id"), F.array(F.col("run_date")).alias("_runs"))
    if master is not None:
        rows = rows.unionByName(master.select(*cols, "first_run", "last_run", F.col("last_row_id").alias("row_id"),
                                              F.col("run_dates").alias("_runs")))
    latest = F.max_by(F.struct(*VALUES), F.struct("last_run", "row_id"))
    return (rows.groupBy("source", *KEY)
            .agg(latest.alias("_v"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"),
                 F.max_by("row_id", F.struct("last_run", "row_id")).alias("last_row_id"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("_runs")))).alias("run_dates"))
            .select("source", *KEY, *[F.col(f"_v.{v}").alias(v) for v in VALUES], "first_run", "last_run",
                    F.size("run_dates").cast("bigint").alias("runs"), "last_row_id", "run_dates"))


def _values_differ(a: str, b: str):
    conds = [~F.col(f"{a}.{v}").eqNullSafe(F.col(f"{b}.{v}")) for v in VALUES]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def changes_between_runs(exports: DataFrame) -> DataFrame:
    """Per source and run after its first: dealers ``added``, ``removed`` or ``changed``
    (phone, email, city, district or state differ, nulls equal) against the previous run."""
    reps = run_representatives(exports)
    runs = reps.select("source", "run_date").distinct()
    w = Window.partitionBy("source").orderBy("run_date")
    pairs = runs.withColumn("previous_run", F.lag("run_date").over(w)) \
                .withColumn("next_run", F.lead("run_date").over(w))
    cur = (reps.join(pairs.where(F.col("previous_run").isNotNull()).select("source", "run_date", "previous_run"),
                     ["source", "run_date"])
           .select("source", "run_date", "previous_run", *KEY, F.struct(*VALUES).alias("cur")))
    prev = (reps.join(pairs.where(F.col("next_run").isNotNull()).select("source", "run_date", "next_run"),
                      ["source", "run_date"])
            .select("source", F.col("next_run").alias("run_date"), F.col("run_date").alias("previous_run"),
                    *KEY, F.struct(*VALUES).alias("prev")))
    joined = cur.join(prev, ["source", "run_date", "previous_run", *KEY], "full")
    change = (F.when(F.col("prev").isNull(), F.lit("added"))
              .when(F.col("cur").isNull(), F.lit("removed"))
              .when(_values_differ("cur", "prev"), F.lit("changed")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("source", "run_date", "previous_run", *KEY, "change"))


def dealer_history(exports: DataFrame) -> DataFrame:
    """Validity intervals of each dealer's values: a new version starts at a run whose
    values differ from the previous version's (nulls equal); ``valid_to`` is the next
    version's start, null for the current one. A gap in runs does not end a version."""
    reps = run_representatives(exports)
    w = Window.partitionBy("source", *KEY).orderBy("run_date")
    vals = F.struct(*VALUES)
    marked = reps.withColumn("_prev", F.lag(vals).over(w))
    starts = marked.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(vals))
    return (starts.withColumn("valid_to", F.lead("run_date").over(w))
            .select("source", *KEY, F.col("run_date").alias("valid_from"), "valid_to", *VALUES))


def _versions(spark, master_dir: str) -> list[int]:
    """Version numbers present under ``master_dir`` (folders ``version=<n>``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(master_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[8:]))
    return sorted(out)


def read_master(spark, master_dir: str) -> DataFrame | None:
    """The latest complete version of the master directory, or None before the first run."""
    versions = _versions(spark, master_dir)
    return spark.read.parquet(f"{master_dir}/version={versions[-1]}") if versions else None


def apply_run(spark, master_dir: str, run_exports: DataFrame) -> str:
    """Fold one run's export rows into the master directory and write it as the next version.

    The master is never rewritten while it is read: each application writes
    ``version=<n+1>`` from ``version=<n>`` plus the run, and readers take the newest
    complete version. Applying the same run again gives the same master."""
    versions = _versions(spark, master_dir)
    current = read_master(spark, master_dir)
    merged = merge_into_master(run_exports, current)
    target = f"{master_dir}/version={(versions[-1] + 1) if versions else 1}"
    merged.write.mode("errorifexists").parquet(target)
    return target


def read_buckets(spark, master_dir: str) -> DataFrame:
    """The master directory that :func:`upsert_runs` keeps."""
    return spark.read.parquet(master_dir).drop("bucket")


def upsert_runs(spark, master_dir: str, run_exports: DataFrame, buckets: int = 64) -> int:
    """Merge export rows into the master directory in place; return how many buckets were rewritten.

    The master is kept in ``buckets`` folders by a hash of the dealer's key. Only those with a dealer of
    ``run_exports`` are read, merged and replaced, and the merged rows are complete in a table of their own before
    that. Applying a run again changes nothing. ``buckets`` has to stay the same for one master."""
    work = Workspace(spark, "master-upsert")
    bucket = F.pmod(F.xxhash64("source", *KEY), F.lit(buckets)).cast("int")
    touched = [r.bucket for r in run_exports.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets`` numbers
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(master_dir)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    current = spark.read.parquet(master_dir).where(F.col("bucket").isin(touched)).drop("bucket") if there else None
    merged = work.save(merge_into_master(run_exports, current).withColumn("bucket", bucket), "merged")
    (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
     .parquet(master_dir))
    return len(touched)


def _numbers(changes: DataFrame, exports: DataFrame, change: str, day: str) -> DataFrame:
    """Phone numbers (ten digits) that one dealer alone has among those with ``change``, and that dealer."""
    dealers = changes.where(F.col("change") == change).select("source", "run_date", "previous_run", *KEY)
    phones = exports.select(F.col("source").alias("_s"), F.col("run_date").alias("_day"), *[F.col(k).alias(f"_{k}") for k in KEY],
                            F.explode(F.split("phone", " / ")).alias("_part"))
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col(day) == F.col("_day"))
    for k in KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    digits = F.regexp_replace("_part", "[^0-9]", "")
    found = (dealers.join(phones, same).where(F.length(digits) >= 10)
             .select("source", "run_date", "previous_run", F.right(digits, F.lit(10)).alias("number"), F.struct(*KEY).alias("dealer")))
    return (found.distinct().groupBy("source", "run_date", "previous_run", "number")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("dealer").alias(change)).where("_n = 1").drop("_n"))


def moved_dealers(exports: DataFrame) -> DataFrame:
    """Dealers that moved or were renamed between a run and the one before it.

    A removed and an added dealer are the same one if they share a phone number that no other
    removed or added dealer of that run has."""
    changes = changes_between_runs(exports)
    pairs = _numbers(changes, exports, "removed", "previous_run").join(
        _numbers(changes, exports, "added", "run_date"), ["source", "run_date", "previous_run", "number"])
    old, new = F.col("removed"), F.col("added")
    return pairs.select("source", "run_date", "previous_run", old["showroom_name"].alias("old_name"), old["address"].alias("old_address"),
                        new["showroom_name"].alias("new_name"), new["address"].alias("new_address")).distinct().select(
        "*", (~F.col("old_name").eqNullSafe(F.col("new_name"))).alias("name_changed"),
        (~F.col("old_address").eqNullSafe(F.col("new_address"))).alias("address_changed"))
