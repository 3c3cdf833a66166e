"""Packing: cut the concatenated corpus into token sequences of one length.

The first pass tokenizes each document once, writes the ids and counts the tokens of every
partition. Prefix sums over the partition totals give each partition, and with it each document,
its place in the whole corpus. The second pass cuts at every multiple of the sequence length, so
a document becomes one piece per sequence that it touches. Only the last sequence is
not full. That pass needs no Python, so token ids are never held in batches of whole documents. The driver sees one
number per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm.common import record_batches
from outletlens.llm.tokens import token_ids, vocabulary_path
from outletlens.session import Workspace
from outletlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


TOKENS = pa.schema({"partition": pa.int32(), "before": pa.int64(), "doc_id": pa.int64(), "doc_tokens": pa.int64(),
                    "ids": pa.binary()})
#: Bytes of a token id.
ID_BYTES = 4


def _tokenize(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        partition, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = np.array([*token_ids(text.as_py(), path), END_OF_DOCUMENT], "<u4")
                yield partition, before, doc_id.as_py(), len(ids), ids.tobytes()
                before += len(ids)

    return record_batches(rows(), TOKENS)


def _whole(number: Column, by: int) -> Column:
    """Whole-number division, exact for any long."""
    return F.call_function("div", number, F.lit(by))


def _cut(placed: DataFrame, length: int) -> DataFrame:
    """The pieces of ``placed(doc_id, doc_tokens, place, ids)``: one for each sequence that a document touches."""
    first, last = _whole(F.col("place"), length), _whole(F.col("place") + F.col("doc_tokens") - 1, length)
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    before = F.col("sequence_id") * length - F.col("place")  # tokens of the document before this sequence; negative if it starts here
    pieces = pieces.withColumns({"start": F.greatest(before, F.lit(0).cast("long")), "end": F.least(before + length, "doc_tokens")})
    ids = F.substr("ids", (F.col("start") * ID_BYTES + 1).cast("int"), ((F.col("end") - F.col("start")) * ID_BYTES).cast("int"))
    return pieces.select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "doc_tokens", "sequence_id",
                         (F.col("start") - before).alias("offset"), ids.alias("ids"))


def pack(documents: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of ``documents(doc_id, text)`` in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and ``ids`` (unsigned
    32-bit little-endian). Each document ends with the id ``END_OF_DOCUMENT``, so null and empty
    texts are one token long. Repeated rows are packed each. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "packing")
    path = vocabulary or vocabulary_path()
    tokens = work.save(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _tokenize(b, path), "partition int, before long, doc_id long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    bases = totals.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "partition").select(
        "doc_id", "doc_tokens", (F.col("base") + F.col("before")).alias("place"), "ids")
    return _cut(placed, length)


def sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per sequence: its token ids, the boundaries of its documents and its padded length.

    Sequences are padded to ``length``, unless they end at a power of two.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    rows = pieces.groupBy("sequence_id").agg(ordered.alias("p"), F.sum("length").alias("tokens"))
    power = F.bit_count("tokens") == 1
    joined = F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return rows.select("sequence_id", "tokens", F.when(power, F.col("tokens")).otherwise(length).alias("padded_length"),
                       F.transform("p", lambda x: F.struct(x["doc_id"], x["offset"], x["length"])).alias("boundaries"),
                       joined.alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents", ["doc_id", "text"]))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
