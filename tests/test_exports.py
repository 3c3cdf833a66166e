"""Jobs that write files: run twice, then read back what is there."""

import csv
import glob
import hashlib
import io
from collections import defaultdict

import pytest

from outletlens.plans import jobs
from outletlens.session import output_path
from outletlens.sinks import manifest

HEADER = ["Showroom Name", "Address", "Phone", "Email", "City", "District", "State"]
EXPORT = ("source string, run_date date, file_name string, row_no int, row_id long, showroom_name string, address string, "
          "phone string, email string, city string, district string, state string")


def content(folder):
    """The bytes of the only data file in ``folder``."""
    (path,) = [p for p in glob.glob(f"{folder.removeprefix('file:')}/part-*")]
    with open(path, "rb") as f:
        return f.read()


def written_by_python(rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(HEADER)
    for r in rows:
        writer.writerow(["" if v is None else v for v in r])
    return out.getvalue().encode()


def test_manifest_describes_the_files(spark, sf001, tmp_path):
    out = str(tmp_path / "exports")
    files = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/directory_exports.parquet").orderBy("row_no", "row_id").collect():
        files[r.source, r.run_date, r.file_name].append(
            (r.showroom_name, r.address, r.phone, r.email, r.city, r.district, r.state))
    for _ in range(2):
        got = {(r.source, r.run_date, r.file_name): (r["rows"], r["bytes"], r.checksum)
               for r in jobs.export_manifest(spark, sf001, out).collect()}
    want = {k: written_by_python(v) for k, v in files.items()}
    assert got == {k: (len(files[k]), len(v), hashlib.sha256(v).hexdigest()) for k, v in want.items()}
    for (source, day, name), data in sorted(want.items(), key=str)[:5]:
        assert content(f"{out}/files/source={source}/run_date={day}/file_name={name}") == data
    assert spark.read.parquet(f"{out}/manifest").count() == len(want)


def test_manifest_rerun_keeps_other_runs(spark, tmp_path):
    import datetime as dt
    out, days = str(tmp_path / "exports"), [dt.date(2024, 3, 7), dt.date(2024, 3, 8)]
    rows = [("a", d, f"a_{d}.csv", k, k, 'B "Best"', "x\ny", None, "", " c ", "d,e", "s") for d in days for k in (2, 1, 1)]
    df = spark.createDataFrame(rows, EXPORT)
    first = {r.file_name: r.checksum for r in manifest.write_with_manifest(df, out).collect()}
    manifest.write_with_manifest(df.where(df.run_date == days[0]).limit(1), out)
    left = {r.file_name: (r["rows"], r.checksum) for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert left["a_2024-03-08.csv"] == (3, first["a_2024-03-08.csv"]) and left["a_2024-03-07.csv"][0] == 1
    line = b'"B ""Best""","x\ny",,, c ,"d,e",s\n'
    assert content(f"{out}/files/source=a/run_date=2024-03-08/file_name=a_2024-03-08.csv") == b",".join(
        h.encode() for h in HEADER) + b"\n" + 3 * line
    assert manifest.write_with_manifest(df.limit(0), out).count() == 0


@pytest.mark.parametrize("job", [jobs.export_dated_csv, jobs.export_fixed_csv])
def test_exports_replace_their_own_files(spark, sf001, job):
    first, again = job(spark, sf001).collect(), job(spark, sf001).collect()
    assert first == again and len(first) > 0


def test_run_without_named_dealers_gets_a_header(spark, sf001, tmp_path):
    root = str(tmp_path / "data")
    rows = spark.read.parquet(f"{sf001}/dealer_sightings.parquet").limit(3).selectExpr("* except (name, source)", "'' as name", "'quiet' as source")
    rows.write.parquet(f"{root}/dealer_sightings.parquet")
    for name in ("state_terms", "geocoder_replies"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    assert jobs.export_dated_csv(spark, root).count() == 0
    folders = glob.glob(f"{output_path(spark, root, 'dated_exports').removeprefix('file:')}/file_name=quiet_showrooms_*")
    assert folders and {content(f) for f in folders} == {b"Showroom Name,Address,City,State\n"}


def test_jobs_write_what_they_reject(spark, odd_dir):
    jobs.read_seed_csv(spark, odd_dir)
    jobs.complete_option_lists(spark, odd_dir)
    checked = jobs.ingest_captures(spark, odd_dir)
    lines = spark.read.parquet(output_path(spark, odd_dir, "seed_quarantine"))
    assert lines.columns == ["line_no", "line", "reason"]
    options = spark.read.parquet(f"{odd_dir}/menu_options.parquet").collect()
    rejected = {r.list_id for r in spark.read.parquet(output_path(spark, odd_dir, "rejected_lists")).collect()}
    assert rejected == {r.list_id for r in options if not r.label}
    out = output_path(spark, odd_dir, "captures")
    for part, usable in (("usable", True), ("quarantine", False)):
        assert spark.read.parquet(f"{out}/{part}").count() == checked.where(checked.usable == usable).count() > 0
