"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Counting every phrase of up to five words exactly would shuffle nearly the whole corpus several times as
text. Two passes avoid that:

1. Phrases are hashed, counted within each task's blocks and dealt to hash partitions. There a
   Misra-Gries summary with room for more counters than the partition's phrases divided by the least
   frequency merges the blocks. Such a summary may count a phrase too low by less than that frequency, so every
   frequent phrase is still in it at the end. Its memory doesn't depend on how many phrases are rare.
2. The survivors become a bit table of bounded size. A second scan counts exactly, as text, the
   phrases that the table lets through. Its errors only cost work.

What remains is small: scores and the removal of phrases inside longer ones are joins of frequent phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm.common import record_batches
from outletlens.session import Workspace
from outletlens.sources.tables import read_table

LEAST, MOST_WORDS, BEST = 100, 5, 2000
#: A phrase goes if a longer one that contains it has this many hundredths of its occurrences.
CONTAINED_PERCENT = 100
UNKNOWN_LANGUAGE = "und"
#: Characters that end a phrase. Each is read as the first of them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = BREAKS[:1]
ONE_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
#: Words whose phrases are counted at once, and the most bytes of a text that are split at once.
BLOCK_WORDS, PIECE_BYTES = 1 << 18, 1 << 21
#: Bits of the table for each survivor, and its greatest size: 32 MB.
BITS_EACH, MOST_BITS = 64, 1 << 28
MIX = np.uint64(0x9E3779B97F4A7C15)

HASHED = pa.schema({"part": pa.int32(), "kind": pa.int32(), "phrases": pa.int64(), "counts": pa.binary(), "hashes": pa.binary()})
SURVIVORS = pa.schema({"part": pa.int32(), "survivors": pa.int64(), "hashes": pa.binary()})
COUNTED = pa.schema({"lang": pa.string(), "words": pa.int32(), "times": pa.int64(), "phrase": pa.binary()})


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number turned into an unrelated one."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class _Numbers(dict):
    """Numbers new keys as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut between words into pieces of bounded size, unless a single word is longer."""
    at, space = 0, re.compile(rb"[ \t.]")
    while at < len(text):
        found = space.search(text, at + PIECE_BYTES)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """Language, words and breaks of each piece of each text, and how many of the words were in the piece before."""
    for batch in batches:
        for text, lang in zip(*batch.columns):
            before: list[bytes] = []
            for piece in _pieces((text.as_py() or b"").lower().translate(ONE_BREAK)):
                words = before + piece.replace(BREAK, b" . ").split()
                yield lang.as_py(), words, len(before)
                before = words[1 - MOST_WORDS:]


class _Block:
    """Words of several texts in order, as numbers into ``words``; 0 is a break."""

    def __init__(self, segments: list[tuple[str, list[bytes], int]]):
        numbers, names, words = _Numbers({BREAK: 0}), _Numbers(), []
        for _, own, _ in segments:
            words += own
            words.append(BREAK)
        self.ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        self.words = list(numbers)
        sizes = np.array([len(own) + 1 for _, own, _ in segments])
        self.langs = np.repeat([names[lang] for lang, _, _ in segments], sizes)
        self.names = list(names)
        #: Whether phrases that end here count; words repeated from the piece before only give context.
        self.new = np.arange(len(words)) >= np.repeat(np.cumsum(sizes) - sizes + [seen for _, _, seen in segments], sizes)

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: a hash of the phrase from each word on, and whether there is one."""
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))[self.ids]
        seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names), np.uint64, len(self.names))
        run, there = _mixed(each ^ seeds[self.langs]), self.ids != 0
        yield 1, run, there
        for size in range(2, MOST_WORDS + 1):
            run = _mixed(run[:-1] ^ each[size - 1:]) + MIX
            there = there[:-1] & (self.ids[size - 1:] != 0)
            yield size, run, there


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """The texts of batches ``(text as bytes, lang)`` in blocks of about ``BLOCK_WORDS`` words."""
    held, size = [], 0
    for segment in _segments(batches):
        held.append(segment)
        size += len(segment[1])
        if size >= BLOCK_WORDS:
            yield _Block(held)
            held, size = [], 0
    if held:
        yield _Block(held)


def _deal(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The hash partition of each phrase; larger hashes never lie in smaller partitions."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _hash_phrases(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Per block and hash partition, a row with the number of phrases (kind 0) and rows with their hashes.

    Phrases that came once have a row without counts, which halves what is shuffled.
    Within a partition 32 bits tell phrases apart. Two that share them are counted together, so a
    frequent one is never missed.
    """
    def rows() -> Iterator[tuple]:
        for block in _blocks(batches):
            found = [run[there & block.new[size - 1:]] for size, run, there in block.phrases()]
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(_deal(hashes, parts), np.arange(parts + 1)).tolist()
            low, counts = hashes.astype("<u4"), counts.astype("<u4")
            for part, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    own, times = low[start:end], counts[start:end]
                    yield part, 0, int(times.sum()), b"", b""
                    yield part, 1, 0, b"", own[times == 1].tobytes()
                    yield part, 1, 0, times[times > 1].tobytes(), own[times > 1].tobytes()

    return record_batches(rows(), HASHED)


class Summary:
    """Misra-Gries summary that takes counts in bulk: at most ``capacity`` counters after each merge.

    A counter is too low by ``error`` at most, and ``error`` stays below the sum of all counts divided by
    ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(4 * self.capacity, 1 << 18):
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting))
        self.keys, at = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(at, counts, len(self.keys)).astype(np.int64)
        self.waiting, self.size = [], 0
        if len(self.keys) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            kept = self.counts > least
            self.keys, self.counts = self.keys[kept], self.counts[kept] - least
            self.error += int(least)

    def frequent(self, least: int) -> np.ndarray:
        """The keys that may have come ``least`` times. None that did is missing if ``error`` is lower."""
        self.merge()
        return self.keys[self.counts + self.error >= least]


def _summarize(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The survivors of each hash partition. Rows come by partition, those with numbers of phrases first."""
    rows = ([value.as_py() for value in row] for batch in batches for row in zip(*batch.columns))

    def found() -> Iterator[tuple]:
        for part, own in groupby(rows, lambda row: row[0]):
            phrases, summary = 0, None
            for _, kind, more, counts, hashes in own:
                phrases += more
                if kind:
                    summary = summary or Summary(phrases // least + 1)
                    keys = np.frombuffer(hashes, "<u4")
                    summary.add(keys, np.frombuffer(counts, "<u4") if counts else np.ones(len(keys), "<u4"))
            kept = summary.frequent(least)
            yield part, len(kept), kept.astype("<u4").tobytes()

    return record_batches(found(), SURVIVORS)


def _slices(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each hash partition's slice of the bit table, of ``bits`` bits."""
    for batch in batches:
        for part, hashes in zip(batch.column(0), batch.column(1)):
            on = np.zeros(bits, bool)
            on[_place(np.frombuffer(hashes.as_py(), "<u4"), bits)] = True
            yield pa.record_batch([pa.array([part.as_py()], pa.int32()), pa.array([np.packbits(on).tobytes()])], names=["part", "bits"])


def _place(low: np.ndarray, bits: int) -> np.ndarray:
    return (low.astype(np.uint64) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], table: np.ndarray, parts: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Exact counts of each block's phrases that the table lets through, and under no phrase its number of words.

    A phrase gets a number made from those of its beginning and its last word, so equal numbers are equal
    phrases, and one whose beginning or end isn't frequent is left out.
    """
    def rows() -> Iterator[tuple]:
        for block in _blocks(batches):
            totals = np.bincount(block.langs[block.new & (block.ids != 0)], minlength=len(block.names))
            yield from ((lang, 0, int(n), b"") for lang, n in zip(block.names, totals) if n)
            before = block.langs.astype(np.int64)
            for size, run, there in block.phrases():
                if size > 1:
                    there = there & (before[:-1] >= 0) & (before[1:] >= 0)
                at = np.flatnonzero(there)
                place = _deal(run[at], parts) * bits + _place(run[at].astype(np.uint32), bits)
                at = at[(table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
                key = before[at] * len(block.words) + block.ids[at + size - 1]
                _, first, number = np.unique(key, return_index=True, return_inverse=True)
                times = np.bincount(number[block.new[at + size - 1]], minlength=len(first))
                before = np.full(len(run), -1, np.int64)
                before[at] = number
                for start, n in zip(at[first].tolist(), times.tolist()):
                    if n:
                        phrase = b" ".join([block.words[k] for k in block.ids[start:start + size]])
                        yield block.names[block.langs[start]], size, n, phrase

    return record_batches(rows(), COUNTED, most_rows=20_000)


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``(lang, words, phrase, times)``: how often each phrase of one to ``MOST_WORDS`` words comes, if ``least`` times at least.

    The row with 0 ``words`` has a language's number of words. ``documents`` has ``text`` and ``lang``.
    """
    spark = documents.sparkSession
    work, parts = Workspace(spark, "collocations"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.coalesce("text", F.lit("")).cast("binary"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    dealt = texts.mapInArrow(lambda b: _hash_phrases(b, parts), "part int, kind int, phrases long, counts binary, hashes binary")
    survivors = work.save(dealt.repartition(parts, "part").sortWithinPartitions("part", "kind").mapInArrow(
        lambda b: _summarize(b, least), "part int, survivors long, hashes binary"), "survivors")
    wanted = (survivors.agg(F.sum("survivors")).first()[0] or 0) * BITS_EACH
    bits = max(min(wanted, MOST_BITS) // parts // 8, 1) * 8
    table = np.zeros((parts, bits // 8), np.uint8)
    for row in survivors.select("part", "hashes").mapInArrow(lambda b: _slices(b, bits), "part int, bits binary").collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(table.ravel())
    counted = texts.mapInArrow(lambda b: _count(b, shared.value, parts, bits), "lang string, words int, times long, phrase binary")
    return work.save(counted.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("times").alias("times"))
                     .where((F.col("times") >= least) | (F.col("words") == 0)), "frequent")


def _part(start: Column | int, length: Column) -> Column:
    """``length`` words of the column ``phrase`` from word ``start``, which counts from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(documents: DataFrame, least: int = LEAST, best: int = BEST, contained: int = CONTAINED_PERCENT) -> DataFrame:
    """The ``best`` phrases of two to five words of each language, by how much more often they come than by chance.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks; phrases don't cross these. A
    phrase that comes ``a`` times among ``n`` words, and whose two parts come ``l`` and ``r`` times, scores
    ``floor(1000 * a * n / (l * r))`` where it is cut so that this is lowest. Phrases inside a longer one that comes
    nearly as often (``contained`` hundredths) are left out. Ties go to the more frequent phrase, then
    by its bytes. Null texts have no words, a null language is ``und``, and repeated rows count each.
    Other columns are ignored.
    """
    counts = frequent_phrases(documents, least)
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))

    inner = candidates.where("words > 2").select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = inner.groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a"))).drop("longer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    single = counts.where("words > 0")
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    parted = (cuts.join(single.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(single.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"]).join(totals, "lang"))
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"cast(1000 * {whole('a')} * {whole('n')} as decimal(38, 0)) div cast({whole('l')} * {whole('r')} as decimal(38, 0))")
    scored = parted.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # the best of each share of a language's phrases first, so that no task ranks them all
    share = F.pmod(F.xxhash64("phrase"), F.lit(16))
    first = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
             .where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))))
    return first.where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language in the documents."""
    return collocations(read_table(spark, root, "documents", ["text", "lang"]))
