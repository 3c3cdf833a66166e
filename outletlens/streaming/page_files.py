"""Pages that crawlers save as loose files, loaded while the crawl still runs.

A file stream reads each new page once. Every micro-batch writes to a folder named by its number, so a
batch that is repeated after a restart replaces its own rows. At the end of a run, the files read are joined
to the crawl's manifest, which has one row per capture with its search context and the file's ``path`` below
the page folder. That happens once and not in every micro-batch, whose number grows with the manifest.

Files that arrived before their manifest row wait for a later run. Empty files, which Spark's file sources
skip, are looked for among those that the manifest names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.sources.captures import below, qualified
from outletlens.streaming.feeds import run_stream

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
EMPTY_CHECKSUM = hashlib.sha256(b"").hexdigest()
#: Rows of the page table, which no micro-batch wrote.
TABLE = "batch_id=-1"
#: In how many tasks Spark lists folders and the files of a micro-batch: one for each, unless this is set.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _empty_files(root: str):
    """Keeps the rows whose ``path`` below ``root`` is an empty file, asking the file system on the executors."""
    uri = quote((root if "://" in root else root.replace(":/", ":///", 1)).replace("s3a://", "s3://"), safe=":/@")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            found = files.get_file_info([f"{base.rstrip('/')}/{path}" for path in batch["path"]])
            yield batch[[f.type == fs.FileType.File and f.size == 0 for f in found]]
    return keep


def _schema(manifest: DataFrame) -> str:
    context = [f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema.fields if f.name != "path"]
    return ", ".join(["path string", "html string", "bytes long", "checksum string", *context])


def written_files(spark: SparkSession, manifest: DataFrame, out_dir: str) -> DataFrame:
    """All that was written so far: ``listed`` is 1 for rows of the page table and 0 for files as the stream read them."""
    return spark.read.schema(f"{_schema(manifest)}, batch_id long, listed int").parquet(out_dir)


def loaded_pages(spark: SparkSession, manifest: DataFrame, state_dir: str) -> DataFrame:
    """The page table: html, its length and checksum, and the search context of the manifest."""
    return written_files(spark, manifest, f"{state_dir}/pages").where("listed = 1").drop("batch_id", "listed")


def unlisted_files(spark: SparkSession, manifest: DataFrame, state_dir: str) -> DataFrame:
    """Path, length and checksum of files that the manifest lacks."""
    files = written_files(spark, manifest, f"{state_dir}/pages").where("listed = 0").select("path", "bytes", "checksum")
    return files.join(manifest.select("path"), "path", "left_anti")


def load_page_files(spark: SparkSession, folder: str, manifest: DataFrame, state_dir: str,
                    max_files_per_trigger: int = 50_000) -> DataFrame:
    """Load what ``folder`` holds by now and return the manifest with each page's status.

    ``status`` is ``loaded`` or ``missing_file``; ``bytes`` and ``checksum`` (SHA-256) describe the file and
    are null where it is missing. Repeated manifest rows each get the page; a null path has no file. Bytes
    that are no UTF-8 become replacement characters in ``html``, not in the checksum. Run it again
    with the same ``state_dir`` to go on: pages that were loaded stay as they are. Small micro-batches are
    slow in large crawls, since Spark rewrites its list of all files read after every ten of them.
    """
    out, root = f"{state_dir}/pages", qualified(spark, folder)
    columns = ["path", "html", "bytes", "checksum", *[c for c in manifest.columns if c != "path"]]
    spark.createDataFrame([], _schema(manifest)).write.mode("append").parquet(f"{out}/{TABLE}/listed=1")
    tasks = spark.sparkContext.defaultParallelism

    def write(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(below(root).alias("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
                             F.col("length").alias("bytes"), F.sha2("content", 256).alias("checksum"))
        files.coalesce(tasks).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}/listed=0")

    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, tasks)
    try:
        files = (spark.readStream.schema(FILE_SCHEMA).format("binaryFile").option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
        run_stream(files.writeStream.foreachBatch(write), f"{state_dir}/checkpoint")
    finally:
        spark.conf.set(LISTING_TASKS, before)

    files = written_files(spark, manifest, out)
    absent = manifest.join(files.where("listed = 1").select("path"), "path", "left_anti")
    read = files.where("listed = 0")
    # only batches with files that the page table lacks are read with their html
    batches = [r.batch_id for r in read.select("path", "batch_id").join(absent, "path", "left_semi").select("batch_id").distinct().collect()]
    found = read.where(F.col("batch_id").isin(batches)).select("path", "html", "bytes", "checksum").join(absent, "path")
    empty = (absent.join(read, "path", "left_anti").select("path").where("path is not null").distinct()
             .mapInPandas(_empty_files(root), "path string")
             .withColumns({"html": F.lit(""), "bytes": F.lit(0).cast("long"), "checksum": F.lit(EMPTY_CHECKSUM)})
             .join(absent, "path"))
    found.select(columns).union(empty.select(columns)).write.mode("append").parquet(f"{out}/{TABLE}/listed=1")

    done = loaded_pages(spark, manifest, state_dir).select("path", "bytes", "checksum").dropDuplicates(["path"])
    return manifest.join(done, "path", "left").withColumn(
        "status", F.when(F.col("checksum").isNull(), "missing_file").otherwise("loaded"))
