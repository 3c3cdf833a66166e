"""Publishing a directory: dated files per run, header-only files for empty runs, reports."""

import datetime as dt
import glob
import os

from outletlens.plans import directories, jobs
from outletlens.session import output_path
from outletlens.sinks import csv
from outletlens.sources import tables


def _part(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        return fh.read()


def test_publish_strict_directory(spark, sf001, tmp_path):
    captures = tables.page_captures(spark, sf001)
    run = directories.directory_strict_context(captures)
    out = str(tmp_path / "out")
    names = directories.publish(run, captures, out)
    dates = sorted({r.run_date for r in captures.where("source = 'strict' AND page_kind = 'dealers'")
                    .select("run_date").distinct().collect()})
    assert names == sorted(f"strict_showrooms_{d.strftime('%d-%m-%Y')}.csv" for d in dates)
    first = os.path.join(out, "files", f"file_name={names[0]}")
    assert _part(first).startswith(b"Showroom Name,Address,City,State\n")
    back = csv.read_csv(spark, first, ["Showroom Name", "Address", "City", "State"])
    want = (run.directory.where(run.directory.run_date == dt.datetime.strptime(names[0][17:27], "%d-%m-%Y").date())
            .orderBy("seq").select("showroom_name", "address", "city", "state"))
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in want.collect()]
    assert os.path.isdir(os.path.join(out, "reports", "failed_captures"))


def test_publish_writes_header_for_empty_run(spark, tmp_path):
    # A made-up capture table: one run whose only page has no dealer list.
    captures = spark.createDataFrame(
        [(1, "multiline", dt.date(2026, 1, 5), 1, "S", "C", None, None, 1, 1, "dealers", "<p>no list</p>")],
        "capture_seq long, source string, run_date date, seed_id long, state string, city string, "
        "place string, outlet_type string, attempt int, page_no int, page_kind string, html string")
    run = directories.directory_multiline_context(captures)
    out = str(tmp_path / "out")
    assert directories.publish(run, captures, out) == ["multiline_showrooms_05-01-2026.csv"]
    folder = os.path.join(out, "files", "file_name=multiline_showrooms_05-01-2026.csv")
    assert _part(folder) == b"Showroom Name,Address,Phone,Email,City,State\n"


def test_directory_jobs_write_their_files_and_reports(spark, sf001):
    for _ in range(2):  # a second run leaves the same files
        rows = jobs.directory_paged_context(spark, sf001)
        strict = jobs.directory_strict_context(spark, sf001)
    out = output_path(spark, sf001, "directories/paged").removeprefix("file:")
    latest = rows.agg({"run_date": "max"}).first()[0]
    text = _part(f"{out}/files/paged_dealers.csv").decode()
    assert text.startswith("Name,Address,Phone,City,State\r\n") and text.endswith("\r\n")
    back = csv.read_csv(spark, f"{out}/files/paged_dealers.csv", ["Name", "Address", "Phone", "City", "State"], line_sep="\r\n")
    assert back.count() == rows.where(rows.run_date == latest).count()
    written = spark.read.parquet(f"{out}/reports/rows_written").agg({"rows_written": "sum"}).first()[0]
    assert written == rows.count() and spark.read.parquet(f"{out}/reports/states_visited").count() > 0
    out = output_path(spark, sf001, "directories/strict").removeprefix("file:")
    assert len(os.listdir(f"{out}/reports/exhausted_searches")) and len(os.listdir(f"{out}/reports/failed_captures"))
    names = [f for f in os.listdir(f"{out}/files") if f.startswith("file_name=")]
    assert len(names) >= strict.select("run_date").distinct().count()
