"""Approximate nearest neighbours by multi-index hashing.

Vectors get binary codes from a learned rotation: principal axes, turned until the signs of the
coordinates lose least (iterative quantization). A code is split into bytes, and each byte
position has an index of its own. Codes within a Hamming radius differ in few bits in at least
one byte, so probing every index within that share of the radius finds all of them. Those are
ranked by the inner product of the original vectors. Queries that find too few rows, as in sparse
regions, search again within a larger radius.

Vectors are dealt into shards and queries into blocks, both of bounded size. Each pair of them is
one group, so no task's memory grows with the table, and each group returns only its best.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.session import Workspace
from outletlens.sources.tables import read_table

#: Vectors that the rotation and the radius are learned from.
SAMPLE_VECTORS = 8000
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 4096
#: Share of the sample's true neighbours that the radius has to cover.
RADIUS_COVERS = 0.98
ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCode:
    """``rotation`` maps vectors (with the coordinate added by :meth:`lift`) to signed coordinates."""

    rotation: np.ndarray
    largest: float
    radius: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors whose angles to a query follow the inner product: shorter vectors lean away."""
        rest = np.sqrt(np.maximum(self.largest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) / self.largest

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes. A query has no length to make up for."""
        lifted = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self.lift(vectors)
        return np.packbits(lifted @ self.rotation > 0, axis=1)


def learn(sample: np.ndarray, largest: float, k: int, rounds: int = 40) -> BinaryCode:
    """Codes for vectors like ``sample``, none longer than ``largest``; ``k`` neighbours are wanted."""
    code = BinaryCode(np.eye(sample.shape[1] + 1), largest, 0)
    lifted = code.lift(sample)
    bits = 8 * math.ceil(sample.shape[1] / 8)
    axes = np.linalg.svd(lifted, full_matrices=False)[2][:bits].T
    projected, rng = lifted @ axes, np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    code = BinaryCode(axes @ turn, largest, 0)
    codes, asked = code.encode(sample), sample[:400]
    score = asked @ sample.T
    score[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    nearest = np.argsort(-score, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    apart = ONES[code.encode(asked, query=True)[:, None] ^ codes[nearest]].sum(2, dtype=np.int64)
    return BinaryCode(code.rotation, largest, int(np.quantile(apart, RADIUS_COVERS, method="higher")))


def _search(group: pd.DataFrame, code: BinaryCode, radius: int, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a shard for each query of a block, among codes within ``radius``."""
    asked, stored = group[group["is_query"]], group[~group["is_query"]].sort_values("vec_id")
    found: list[tuple[np.ndarray, ...]] = []
    if len(asked) and len(stored):
        vectors, ids = np.stack(stored["embedding"].to_numpy()).astype(np.float64), stored["vec_id"].to_numpy()
        codes, queries = code.encode(vectors), np.stack(asked["embedding"].to_numpy()).astype(np.float64)
        wanted = code.encode(queries, query=True)
        share, more = divmod(radius, codes.shape[1])  # the first positions take one bit more
        index: dict[tuple[int, int], np.ndarray] = {}
        for vec_id, query, bits in zip(asked["vec_id"], queries, wanted):
            near = np.zeros(len(ids), bool)
            for position, value in enumerate(bits):
                if (position, value) not in index:
                    flips = share if position <= more else share - 1
                    index[position, value] = np.flatnonzero(ONES[codes[:, position] ^ value].astype(int) <= flips)
                near[index[position, value]] = True
            rows = np.flatnonzero(near)
            rows = rows[(ONES[codes[rows] ^ bits].sum(1, dtype=np.int64) <= radius) & (ids[rows] != vec_id)]
            scores = vectors[rows] @ query
            if len(rows) > k:  # rows stand by id, so a stable sort settles ties
                least = np.partition(scores, -k)[-k]
                rows, scores = rows[scores >= least], scores[scores >= least]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), vec_id), ids[rows[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without vectors that are null, zero, not finite or of an odd length.

    The usual length is the most frequent one. Rows without an id are left out, and repeats of
    an id and vector count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0)).dropDuplicates(["vec_id", "embedding"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each row of ``queries``.

    Both hold (vec_id, embedding) as :func:`usable` returns them. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, ties by the smaller id. A query's own id is no neighbour.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    stored, asked = work.save(vectors, "vectors"), work.save(queries, "queries")
    empty = "query_id long, rank int, vec_id long, score double"
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    total, largest = stored.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    sample = [r[0] for r in stored.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE_VECTORS).collect()]
    code = learn(np.array(sample, np.float64), largest, k)
    shards = math.ceil(total / SHARD_VECTORS)

    def dealt(rows: DataFrame, is_query: bool, blocks: int) -> DataFrame:
        own, n, other, m = ("block", blocks, "shard", shards) if is_query else ("shard", shards, "block", blocks)
        return rows.select(F.lit(is_query).alias("is_query"), "vec_id", "embedding",
                           F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1))).alias(other)
                           ).select("is_query", "vec_id", "embedding", "shard", "block")

    def best(asked: DataFrame, radius: int) -> DataFrame:
        blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
        found = dealt(stored, False, blocks).union(dealt(asked, True, blocks)).groupBy("shard", "block").applyInPandas(
            lambda group: _search(group, code, radius, k), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score")

    bits = code.rotation.shape[1]
    radius = code.radius if total > k else bits
    found, done = work.save(best(asked, radius), f"within-{radius}"), None
    while radius < bits:  # at most as often as the radius can double
        full = found.where(F.col("rank") == k).select("query_id")
        short = work.save(asked.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"), f"short-{radius}")
        if short.isEmpty():
            break
        kept = found.join(full, "query_id", "left_semi").select(found.columns)
        done = kept if done is None else done.union(kept)
        asked, radius = short, min(bits, 2 * radius + 1)
        found = work.save(best(asked, radius), f"within-{radius}")
    return found if done is None else done.union(found)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = usable(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
