"""Dated export files with a manifest that lets downstream loads verify them.

A file is written by one task, since it is one file; its checksum is taken from the same
rows in the same order as they stream by, so no file is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.session import Workspace

FILE = ["source", "run_date", "file_name"]
HEADER = {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone", "email": "Email", "city": "City",
          "district": "District", "state": "State"}
MANIFEST = pa.schema({"source": pa.string(), "run_date": pa.date32(), "file_name": pa.string(), "rows": pa.int64(),
                      "bytes": pa.int64(), "checksum": pa.string()})


def _value(name: str) -> Column:
    """A value as written: in quotes only where it holds a comma, a quote or a line end; null as nothing."""
    quoted = F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(F.col(name).rlike('[,"\r\n]'), quoted).otherwise(F.col(name)), F.lit(""))


def file_lines(exports: DataFrame) -> DataFrame:
    """``(source, run_date, file_name, line)``: the records of each file, header first, in file order."""
    records = exports.select(*FILE, F.lit(1).alias("part"), "row_no", "row_id",
                             F.concat_ws(",", *map(_value, HEADER)).alias("line"))
    headers = exports.select(*FILE).distinct().select(
        *FILE, F.lit(0).alias("part"), F.lit(None).alias("row_no"), F.lit(None).alias("row_id"),
        F.lit(",".join(HEADER.values())).alias("line"))
    return (records.union(headers).repartition(*FILE)
            .sortWithinPartitions(*FILE, "part", "row_no", "row_id", "line").select(*FILE, "line"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, rows, size = None, None, 0, 0

    def finished():
        return pa.RecordBatch.from_pylist([dict(zip(MANIFEST.names, (*current, rows, size, digest.hexdigest())))], MANIFEST)

    for batch in batches:
        for *file, line in zip(*(column.to_pylist() for column in batch.columns)):
            if file != current:
                if current is not None:
                    yield finished()
                current, digest, rows, size = file, hashlib.sha256(), -1, 0  # the header is no row
            data = line.encode() + b"\n"
            digest.update(data)
            rows, size = rows + 1, size + len(data)
    if current is not None:
        yield finished()


def write_with_manifest(exports: DataFrame, out_dir: str) -> DataFrame:
    """Write every file of ``exports`` under ``out_dir/files`` and then ``out_dir/manifest``.

    Returns the manifest: per file its rows, bytes and SHA-256. Both are partitioned by source and
    run, and a rerun replaces only the runs that ``exports`` holds. An empty table writes no file.
    """
    lines = file_lines(exports)
    overwrite = {"partitionOverwriteMode": "dynamic"}
    lines.write.mode("overwrite").options(**overwrite).partitionBy(*FILE).text(f"{out_dir}/files")
    schema = "source string, run_date date, file_name string, rows long, bytes long, checksum string"
    manifest = Workspace(exports.sparkSession, "export-manifest").save(lines.mapInArrow(_digests, schema), "manifest")
    manifest.write.mode("overwrite").options(**overwrite).partitionBy("source", "run_date").parquet(f"{out_dir}/manifest")
    return manifest
