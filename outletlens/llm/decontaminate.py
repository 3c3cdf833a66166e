"""Benchmark decontamination: find documents that repeat passages of evaluation benchmarks.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window; an item of fewer
words is one window. Windows are hashed into a table that is broadcast, and each document's
word windows are looked up in it while the document is scanned. A hit is verified word by word
before the words are marked, so hash collisions don't count. Document text is never shuffled.

A benchmark with more windows than fit one broadcast is looked up in several blocks, each with
its own pass over the documents, so the result doesn't depend on its size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.common import row_key, unused_name, without_rows, words
from outletlens.session import Workspace
from outletlens.sources.tables import read_table

WINDOW = 10
WORD_CHARACTER, SEPARATOR = r"[0-9A-Za-z\x80-\x{10FFFF}]", r"[^0-9A-Za-z\x80-\x{10FFFF}]"
#: Distinct benchmark windows looked up in one pass (about 150 bytes each in memory).
BLOCK_WINDOWS = 500_000


def _window_hashes(hashes: Column, length: int) -> Column:
    """One struct (at, length, hash) for each run of ``length`` words, given the words' hashes."""
    starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length))
    return F.coalesce(F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"),
        F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]).alias("hash"))), F.array())


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(length, hash, tokens, items)``: each distinct window and the items that hold it.

    Items without words have no windows. An item whose id is null is still looked for, but
    can't be named in ``items``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(
        F.size("w") > 0)
    length = F.least(F.lit(window), F.size("w"))
    tokens = F.transform(F.sequence(F.lit(0), F.size("w") - length), lambda i: F.slice("w", i + 1, length))
    return (items.select("item", F.explode(tokens).alias("tokens"))
            .groupBy("tokens").agg(F.collect_set("item").alias("items"))
            .select(F.size("tokens").alias("length"), "tokens", "items"))


def find_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document row's benchmark passages, verified on the words themselves.

    Returns one row per row of ``documents(doc_id, text)``: ``doc_id``, ``row_key``, ``n_words``,
    ``hit_words`` (sorted positions of words inside any benchmark window), ``items`` (sorted
    ids of the items found) and ``longest`` (words of the longest window found, null without any). Null text has no words. Other columns of either table are ignored.
    """
    work = Workspace(documents.sparkSession, "benchmark-windows")
    index = work.save(benchmark_windows(benchmark, window), "windows")
    lengths = sorted(r[0] for r in index.select("length").distinct().collect())  # at most ``window`` values
    blocks = max(1, math.ceil(index.count() / BLOCK_WINDOWS))
    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                            F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("w"))
    rows = rows.select("*", F.transform("w", lambda x: F.xxhash64(x)).alias("hashes"))
    windows = F.concat(F.array().cast("array<struct<at:int,length:int,hash:bigint>>"),
                       *[_window_hashes(F.col("hashes"), n) for n in lengths])
    rows = rows.select("doc_id", "row_key", "row", "w", windows.alias("windows"))
    found = None
    for block in range(blocks):
        part = index.where(F.pmod(F.xxhash64("tokens"), F.lit(blocks)) == block)
        hashed = F.transform("tokens", lambda x: F.xxhash64(x))
        keyed = part.select("tokens", "items", "length", hashed.alias("h")).select(
            "tokens", "items", _hash_of(F.col("h"), F.col("length"), lengths).alias("key"))
        # the first window of each document stays without a hit too, to keep a row for it
        looked_up = (rows.select("doc_id", "row_key", "row", "w", F.posexplode_outer("windows").alias("nth", "x"))
                     .join(F.broadcast(keyed), F.col("x.hash") == F.col("key"), "left")
                     .withColumn("hit", F.col("tokens").isNotNull()
                                 & (F.slice("w", F.col("x.at") + 1, F.col("x.length")) == F.col("tokens")))
                     .where("hit or coalesce(nth, 0) = 0"))
        hits = looked_up.select("doc_id", "row_key", "row", F.size("w").cast("long").alias("n_words"),
                                F.when(F.col("hit"), F.struct("x.at", "x.length")).alias("span"),
                                F.when(F.col("hit"), F.col("items")).alias("items"))
        found = hits if found is None else found.union(hits)
    spans = F.transform(F.collect_set("span"), lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))
    return (found.groupBy("row", "doc_id", "row_key", "n_words")
            .agg(F.array_sort(F.array_distinct(F.flatten(spans))).alias("hit_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                 F.max("span.length").alias("longest"))
            .drop("row"))


def _hash_of(hashes: Column, length: Column, lengths: list[int]) -> Column:
    """The hash that :func:`_window_hashes` gives a window of ``length`` words."""
    out = F.lit(None).cast("long")
    for n in lengths:
        out = F.when(length == n, F.xxhash64(*[F.get(hashes, F.lit(k)) for k in range(n)])).otherwise(out)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without those that repeat the benchmark; all columns stay.

    A document goes if it holds a run of ``window`` words of an item, or if whole items of fewer
    words make up more than half of it. A short answer such as a name or a number, which any text
    may hold, is no reason by itself.
    """
    work = Workspace(documents.sparkSession, "contaminated")
    repeats = (F.col("longest") >= window) | (2 * F.size("hit_words") > F.col("n_words"))
    hit = find_hits(documents, benchmark, window).where(repeats)
    return without_rows(documents, work.save(hit.select("row_key").distinct(), "keys"))


def remove_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with the words of benchmark windows cut out of ``text``; all columns stay.

    A word goes together with the separators before it. Clean texts are left as they are.
    """
    work = Workspace(documents.sparkSession, "contaminated")
    key, words_hit, pieces = (unused_name(documents, n) for n in ("hit_key", "hit_words", "text_pieces"))
    found = find_hits(documents, benchmark, window).where(F.size("hit_words") > 0).dropDuplicates(["row_key"])
    hit = work.save(found.select(F.col("row_key").alias(key), F.col("hit_words").alias(words_hit)), "spans")
    split = F.regexp_extract_all("text", F.lit(f"{SEPARATOR}*{WORD_CHARACTER}+"), F.lit(0))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), words_hit), lambda i: F.get(pieces, i))
    cleaned = F.when(F.col(words_hit).isNull(), F.col("text")).otherwise(
        F.concat(F.concat_ws("", kept), F.regexp_extract("text", rf"{SEPARATOR}*\z", 0)))
    joined = documents.join(hit, row_key("doc_id", "text") == F.col(key), "left")
    return joined.withColumn(pieces, F.when(F.col(words_hit).isNotNull(), split)).select(
        *[cleaned.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie inside passages of the benchmark, and of which items."""
    found = find_hits(read_table(spark, root, "documents", ["doc_id", "text"]),
                      read_table(spark, root, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))
