"""CSV exports: one dated file per profile and run, or one fixed-name file.

Files are written by Spark as folders holding a single part file, with options that keep
values as they are: no trimming, ``""`` for a quote inside a value, quoting only where
needed, empty strings written empty and a header even when there are no rows.

Dated exports are partitioned by file name and written with dynamic partition overwrite,
so a rerun of a day replaces that day's file and leaves other days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions.text import run_date_text

#: Writer options matching a plain CSV writer: no trimming, doubled quotes, empty as empty.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Reader options for reading such files back.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def dated_file_name(prefix, run_date="run_date"):
    """``{prefix}_{dd-MM-yyyy}.csv``; ``prefix`` is a string or a column."""
    prefix_col = prefix if not isinstance(prefix, str) else F.lit(prefix)
    return F.concat(prefix_col, F.lit("_"), run_date_text(F.col(run_date)), F.lit(".csv"))


def project_directory(df: DataFrame, header: dict) -> DataFrame:
    """The directory's output columns, named and ordered as in its file header
    (``header`` maps column to label, in output order)."""
    return df.select(*_labelled(df, header))


def _labelled(df: DataFrame, header: dict) -> list:
    return [F.col(c).alias(label) for c, label in header.items()]


def write_dated_csv(directory: DataFrame, out_dir: str, prefix, header: dict, order: str = "seq",
                    run_date: str = "run_date", line_sep: str = "\n") -> None:
    """Write one CSV per run date (and profile, when ``prefix`` is a column) under
    ``out_dir/file_name=<name>/``, rows in ``order``. Each file is written by one task."""
    named = directory.withColumn("file_name", dated_file_name(prefix, run_date))
    out = (named.repartition("file_name").sortWithinPartitions("file_name", order)
           .select("file_name", *_labelled(named, header)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .option("lineSep", line_sep).partitionBy("file_name").csv(out_dir))


def write_header_only(spark: SparkSession, path: str, header: dict, line_sep: str = "\n") -> None:
    """A CSV holding just the header, for a run with no rows."""
    schema = ", ".join(f"`{label}` string" for label in header.values())
    (spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("lineSep", line_sep).csv(path))


def write_single_csv(df: DataFrame, path: str, header: dict, order: str | None = "seq",
                     line_sep: str = "\n") -> None:
    """Write ``df`` as one CSV file (one part under ``path``), rows in ``order``, replacing
    what an earlier run wrote there. An empty input still gets its header."""
    one = df.repartition(1)
    ordered = one.sortWithinPartitions(order) if order else one
    (ordered.select(*_labelled(df, header)).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("lineSep", line_sep).csv(path))


def read_csv(spark: SparkSession, path: str, columns: list[str], line_sep: str | None = None) -> DataFrame:
    """Read an export back with string columns; empty fields come back as ``''``."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = reader.schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])
