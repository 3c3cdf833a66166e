"""CSV exports: bytes on disk, round trips and same-day overwrite. Dealer rows are made up."""

import datetime as dt
import glob
import os

from outletlens.sinks import csv


def _part(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        return fh.read()


def test_dated_csv_bytes_round_trip_and_rerun(spark, tmp_path):
    header = {"name": "Showroom Name", "address": "Address", "state": "State"}
    day = dt.date(2024, 3, 7)
    rows = [(2, day, "B \"Best\" Motors", " 1, Road ", "Goa"), (1, day, "A", "", "Unknown"),
            (3, dt.date(2024, 3, 8), "C", "x\ny", "Goa")]
    df = spark.createDataFrame(rows, "seq long, run_date date, name string, address string, state string")
    out = str(tmp_path / "exports")
    csv.write_dated_csv(df, out, "nested_showrooms", header)
    first = os.path.join(out, "file_name=nested_showrooms_07-03-2024.csv")
    assert _part(first) == b'Showroom Name,Address,State\nA,,Unknown\n"B ""Best"" Motors"," 1, Road ",Goa\n'
    back = csv.read_csv(spark, first, list(header.values()))
    assert [tuple(r) for r in back.collect()] == [("A", "", "Unknown"), ('B "Best" Motors', " 1, Road ", "Goa")]
    rerun = spark.createDataFrame([(9, day, "Z", "z", "Goa")], df.schema)
    csv.write_dated_csv(rerun, out, "nested_showrooms", header)
    assert _part(first) == b"Showroom Name,Address,State\nZ,z,Goa\n"
    other = os.path.join(out, "file_name=nested_showrooms_08-03-2024.csv")
    assert _part(other).startswith(b"Showroom Name,Address,State\n")


def test_fixed_csv_crlf_duplicates_and_empty(spark, tmp_path):
    header = {"name": "Name", "phone": "Phone"}
    df = spark.createDataFrame([(2, "A", "1"), (1, "A", "1"), (3, "B", "")], "seq long, name string, phone string")
    path = str(tmp_path / "paged_dealers.csv")
    csv.write_single_csv(df, path, header, line_sep="\r\n")
    assert _part(path) == b"Name,Phone\r\nA,1\r\nA,1\r\nB,\r\n"
    csv.write_single_csv(df.limit(0), path, header, line_sep="\r\n")
    assert _part(path) == b"Name,Phone\r\n"
