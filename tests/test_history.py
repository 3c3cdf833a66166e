"""Master directory versions: folding runs one at a time equals one pass; reapplying is a no-op."""

from pyspark.sql import functions as F

from outletlens.operators import history
from outletlens.sources import tables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_apply_runs_in_order_and_idempotent(spark, sf001, tmp_path):
    exports = tables.directory_exports(spark, sf001)
    master_dir = str(tmp_path / "master")
    dates = sorted(r.run_date for r in exports.select("run_date").distinct().collect())[:4]
    for d in dates:
        history.apply_run(spark, master_dir, exports.where(F.col("run_date") == d))
    subset = exports.where(F.col("run_date").isin(dates))
    want = _bag(history.merge_into_master(subset).drop("last_row_id"))
    got = history.read_master(spark, master_dir)
    assert _bag(got.drop("last_row_id")) == want
    history.apply_run(spark, master_dir, exports.where(F.col("run_date") == dates[-1]))
    assert _bag(history.read_master(spark, master_dir).drop("last_row_id")) == want


def test_upserts_rewrite_only_the_buckets_they_touch(spark, sf001, tmp_path):
    exports, folder = tables.directory_exports(spark, sf001), str(tmp_path / "buckets")
    dates = sorted(r.run_date for r in exports.select("run_date").distinct().collect())[:3]
    for day in dates:
        history.upsert_runs(spark, folder, exports.where(F.col("run_date") == day))
    want = _bag(history.merge_into_master(exports.where(F.col("run_date").isin(dates))))
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "buckets").glob("bucket=*/part-*")}
    assert _bag(history.read_buckets(spark, folder)) == want
    before = files()
    one = exports.where(F.col("run_date") == dates[-1]).limit(1)
    assert history.upsert_runs(spark, folder, one) == 1 and len(before.keys() - files().keys()) == 1
    assert _bag(history.read_buckets(spark, folder)) == want
