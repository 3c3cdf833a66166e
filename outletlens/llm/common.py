"""Column expressions and checks shared by the text operators."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import outletlens

# Ship the package's code with the tasks that run it, so executors need no install.
cloudpickle.register_pickle_by_value(outletlens)

Made = TypeVar("Made")

#: ASCII characters that separate words, once A-Z are lower-cased. All other characters,
#: letters of any script among them, belong to words.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Most rows of a table of ids or hashes (a few dozen bytes each) that is sent to every executor.
BROADCAST_ROWS = 500_000


def once_per_process(key: tuple, make: Callable[[], Made]) -> Made:
    """What ``make`` returns, made once in each Python process and kept under ``key``.

    Code that is shipped with a task is loaded anew for every task, and so are its globals; what
    lies in ``sys`` stays. The oldest of eight goes when another one comes.
    """
    kept = vars(sys).setdefault("outletlens_kept", {})
    if key not in kept:
        if len(kept) >= 8:
            del kept[next(iter(kept))]
        kept[key] = make()
    return kept[key]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAKS), "")


def row_key(*columns: str) -> Column:
    """A key made from a row's content: the same in every scan, whatever the partitioning.

    Rows that agree in all ``columns`` share it, so such repeats count as one row.
    """
    return F.xxhash64(*columns)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def without_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``documents`` without the rows whose :func:`row_key` of doc_id and text is in ``keys(row_key)``.

    ``keys`` should be a written table. All columns stay, whatever their names.
    """
    name = unused_name(documents, "dropped_key")
    dropped = broadcast_if_small(keys.select(F.col("row_key").alias(name)))
    return documents.join(dropped, row_key("doc_id", "text") == F.col(name), "left_anti")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``limit`` rows, else unchanged.

    ``df`` should be a written table, since counting reads it. Beyond the limit the join
    shuffles both sides.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def record_batches(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = 2000,
                   most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of bounded size; the last column holds the large values."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if len(held) >= most_rows or size >= most_bytes:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
