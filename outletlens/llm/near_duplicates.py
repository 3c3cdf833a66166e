"""Near-duplicate documents by min-max hashing.

A document is the set of its runs of five words. Under each random permutation of all shingles
the signature keeps both the smallest and the largest one, so each hash evaluation gives two
values that agree with the probability of the sets' similarity. Three values make a band. At the
least similarity of 0.75, two documents share one of the 20 bands with probability 0.99998.
Candidates are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.common import broadcast_if_small, row_key, unused_name, without_rows
from outletlens.llm.similar import similar_groups
from outletlens.session import Workspace
from outletlens.sources.tables import read_table

SHINGLE_WORDS = 5
PERMUTATIONS, BANDS = 30, 20
SEEDS = np.random.default_rng(20).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64)[:, None]
MIX = np.uint64(0x9E3779B97F4A7C15)
SIGNATURES = pa.schema({"doc_id": pa.int64(), "row_key": pa.int64(), "n_shingles": pa.int64(), "node": pa.int64(),
                        "bands": pa.list_(pa.int64())})


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number turned into an unrelated one."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one run.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs = _mixed(runs ^ hashes[k:k + len(runs)]) + MIX
    return np.unique(runs)


def _node(items: np.ndarray) -> int | None:
    """A set's key: equal sets have equal keys."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(items.tobytes())).view(np.int64)) if len(items) else None


def _bands(items: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(items), block):
        hashed = _mixed(items[None, at:at + block] ^ SEEDS)
        low, high = np.minimum(low, hashed.min(1)), np.maximum(high, hashed.max(1))
    values = np.concatenate([low, high])
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in values.reshape(-1, BANDS):
        bands = _mixed(bands ^ row) + MIX
    return bands.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(2):
            items = shingles(text.as_py())
            rows.append((len(items), _node(items), _bands(items) if len(items) else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), SIGNATURES.types[2:])] if rows else []
        if columns:
            yield pa.record_batch([batch.column(0), batch.column(1), *columns], schema=SIGNATURES)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0):
            items = shingles(text.as_py())
            yield pa.record_batch([pa.array([_node(items)], pa.int64()), pa.array([items.view(np.int64)], pa.list_(pa.int64()))],
                                  names=["node", "items"])


def _placed(documents: DataFrame) -> DataFrame:
    """``(doc_id, row_key, n_shingles, component, linked)`` of each row: ``component`` and ``linked`` name its group."""
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text")
    schema = "doc_id long, row_key long, n_shingles long, node long, bands array<long>"
    signed = work.save(texts.mapInArrow(_sign, schema), "signatures")
    nodes = work.save(signed.where("node is not null").select("node", "bands").dropDuplicates(["node"]), "nodes")

    def full_sets(needed: DataFrame) -> DataFrame:
        rows = work.save(signed.join(broadcast_if_small(needed), "node").groupBy("node").agg(F.min("row_key").alias("row_key")),
                         "needed-rows").select("row_key")
        return (texts.join(broadcast_if_small(rows), "row_key", "left_semi").select("text")
                .mapInArrow(_full_sets, "node long, items array<long>").dropDuplicates(["node"]))

    groups = similar_groups(nodes, full_sets, work)
    return signed.join(groups, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "node", "row_key").alias("component"),
        F.col("node").isNotNull().alias("linked"))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near duplicates of each row of ``documents(doc_id, text)``.

    Returns ``doc_id``, ``row_key``, ``n_shingles`` and ``component_id``, the smallest doc_id that
    can be reached over links from document to document. Texts without words are linked with
    nothing. A null doc_id is never the smallest one unless the whole group has none. Rows that share
    a doc_id but not a text are documents of their own. Other columns are ignored.
    """
    placed = _placed(documents)
    smallest = placed.groupBy("component", "linked").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, ["component", "linked"]).select("doc_id", "row_key", "n_shingles", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that with the smallest doc_id.

    Rows with a doc_id go before those without, and ties are settled by :func:`row_key`. Of rows that
    agree in doc_id and text one stays. All columns stay.
    """
    work = Workspace(documents.sparkSession, "dropped-duplicates")
    rows = work.save(_placed(documents).groupBy("component", "linked", "doc_id", "row_key").agg(F.count("*").alias("rows")), "rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = rows.groupBy("component", "linked").agg(F.min(place).alias("first"))
    marked = rows.join(first, ["component", "linked"]).withColumn("kept", F.col("row_key") == F.col("first.row_key"))
    # rows that stay once but are there several times are taken out with the others, and one of each is put back
    taken = work.save(marked.where("not kept or rows > 1").select("row_key", "kept"), "keys")
    left, repeated = without_rows(documents, taken), taken.where("kept").select("row_key")
    if repeated.isEmpty():
        return left
    key = unused_name(documents, "repeated_key")
    again = documents.withColumn(key, row_key("doc_id", "text")).join(
        broadcast_if_small(repeated.select(F.col("row_key").alias(key))), key, "left_semi")
    return left.union(again.dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in documents.columns]))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, and whether the document stands for its group."""
    found = duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
