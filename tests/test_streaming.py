"""Streaming jobs: any split of the input into batches, and a restart, give the batch result."""

import datetime as dt
import hashlib
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from outletlens.operators import attempts
from outletlens.plans import jobs
from outletlens.streaming import claims, page_files


def _split(src, folder, parts):
    os.makedirs(folder)
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _claims(visits):
    """Claims by a plain scan of (visit_seq, run_date, place, state, city, ok)."""
    places = {}
    for v in sorted(visits, key=lambda v: v[0]):
        places.setdefault(v[1:3], []).append(v)
    out = []
    for key, group in places.items():
        owner = next((k for k, v in enumerate(group) if v[5]), None)
        if owner is None:
            out.append((*key, False, None, None, None, len(group), 0))
        else:
            seq, _, _, state, city, _ = group[owner]
            out.append((*key, True, seq, state, city, owner, len(group) - owner - 1))
    return sorted(out, key=repr)


def test_place_claims_whatever_the_order_and_after_a_restart(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(claims, "BLOCK_VISITS", 8)
    day = dt.date(2026, 1, 5)
    # Made-up visits of one busy place whose owner arrives last, of one without a success and of a null place.
    made = [(n, day, "Busy", "S", f"C{n}", n in (41, 77)) for n in range(100, 20, -1)]
    made += [(n, day, "Never", "S", "C", None if n % 2 else False) for n in range(200, 220)] + [(300, day, None, None, None, True)]
    columns = ["visit_seq", "run_date", "place", "state", "city", "ok"]
    given = spark.read.parquet(os.path.join(sf001, "place_visits.parquet")).select(columns)
    first = [tuple(r) for r in given.orderBy("city", "visit_seq").collect()]
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    assert first
    read = []
    for part in (made[:30], first[::2], made[30:], first[1::2]):
        spark.createDataFrame(part, given.schema).repartition(2).write.mode("append").parquet(feed)
        read += part
        got = claims.run_place_claims(spark, feed, state, max_files_per_trigger=1)
        assert _bag(got) == _claims(read)
    owners = attempts.claim_places(spark.createDataFrame(read, given.schema)).drop("visits")
    assert _bag(got.where("claimed").select(owners.columns)) == _bag(owners)


def test_page_files_read_the_manifest_equally_often_however_many_batches(spark, tmp_path):
    paths = [f"{k}/page.html" for k in range(5)]
    for path in paths:
        (tmp_path / "pages" / path).parent.mkdir(parents=True)
        (tmp_path / "pages" / path).write_text("made-up page")

    def rows_read(files_a_batch):
        read = spark.sparkContext.accumulator(0)

        def seen(path):
            read.add(1)
            return path
        listed = spark.createDataFrame([(p,) for p in paths], "path string").select(F.udf(seen, "string").asNondeterministic()("path").alias("path"))
        state = str(tmp_path / f"state-{files_a_batch}")
        assert page_files.load_page_files(spark, str(tmp_path / "pages"), listed, state, files_a_batch).where("status = 'loaded'").count() == 5
        return read.value
    assert rows_read(1) == rows_read(5)


def test_page_files_are_loaded_once_and_missing_ones_reported(spark, tmp_path):
    folder, state = tmp_path / "my pages", str(tmp_path / "state")
    # Made-up pages: equal names in two folders, an empty file, bytes that are no UTF-8, and a file that nothing lists.
    pages = {"a/1.html": b"one\r\n", "b/1.html": "ने\u0301".encode(), "b/2.html": b"", "b/3.html": b"\xffbad", "b/stray.html": b"?"}
    late = {"c/1.html": b"late", "c/2.html": b""}

    def save(files):
        for name, content in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content)

    def load(paths):
        listed = spark.createDataFrame([(k, p, "Agra") for k, p in enumerate(paths)], "capture_seq long, path string, city string")
        report = page_files.load_page_files(spark, str(folder), listed, state, max_files_per_trigger=2)
        return listed, {(r.capture_seq, r.path, r.status, r.bytes, r.checksum) for r in report.collect()}

    def wanted(paths, files):
        return {(k, p, "loaded", len(files[p]), hashlib.sha256(files[p]).hexdigest()) if p in files
                else (k, p, "missing_file", None, None) for k, p in enumerate(paths)}

    save(pages)
    paths = ["a/1.html", "b/1.html", "b/2.html", "c/1.html", "c/2.html", None]
    listed, got = load(paths)
    assert got == wanted(paths, pages)
    assert {r.path for r in page_files.unlisted_files(spark, listed, state).collect()} == {"b/3.html", "b/stray.html"}
    save(late)
    for _ in range(2):  # a run that finds nothing new changes nothing
        listed, got = load([*paths, "b/3.html"])
        assert got == wanted([*paths, "b/3.html"], pages | late)
        table = page_files.loaded_pages(spark, listed, state).select("path", "html", "city").collect()
        assert sorted(map(tuple, table)) == [
            (p, (pages | late)[p].decode(errors="replace"), "Agra") for p in sorted({*paths, "b/3.html"} - {None})]
        assert [r.path for r in page_files.unlisted_files(spark, listed, state).collect()] == ["b/stray.html"]
