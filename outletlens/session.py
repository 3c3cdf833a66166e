"""Session helpers: sensible defaults and where checkpoints go."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job here relies on: adaptive execution re-plans joins with measured
#: sizes (broadcast only below the threshold, skew-split sort-merge joins beyond it),
#: timestamps are read in UTC and the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # pages are large: keep Arrow batches handed to the parsing tasks small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    # streaming state (one entry per distinct record) lives in RocksDB, off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "outletlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, intermediate tables and job state.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir``. When neither is
    set the session's warehouse folder is used and registered as the checkpoint directory.
    A warehouse on a local disk is refused on a cluster, where executors would each write to
    a disk of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor shares: "
                             f"the warehouse folder {warehouse} is on a local disk")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder for a job's written results: the same one each time it runs over dataset ``root``.

    It lies under ``spark.outletlens.output.dir``, or where that is unset, under the checkpoint root.
    """
    base = spark.conf.get("spark.outletlens.output.dir", None) or f"{checkpoint_root(spark)}/outputs"
    dataset = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/{dataset}/{name}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one job run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


#: Settings while an intermediate table is written. Shuffle files go when the query ends, not when the driver happens to
#: collect garbage. Python gets texts and pages a few megabytes at a time: by default a task's memory grows with its
#: rows until a batch has 10,000 of them, however long.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


class Workspace:
    """Intermediate tables of one job run, written as Parquet to the shared checkpoint folder.

    A written table cuts lineage, survives lost executors and has known size. Nothing reads the shuffle files
    behind it again, so they go at once. :meth:`drop` removes tables that this workspace wrote itself once
    nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = {key: self.spark.conf.get(key, None) for key in WRITE_CONF}
        for key, value in WRITE_CONF.items():
            self.spark.conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in self.written.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self.written.discard(name)
