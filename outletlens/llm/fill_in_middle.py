"""Fill-in-the-middle: texts rearranged so that a model learns to write what stands between two parts.

A text is cut at two characters into prefix, middle and suffix, and written with the middle last.
Cuts are chosen by character, but texts are stored as UTF-8, where a character has one to four
bytes. A learned rank index turns one into the other: over all character boundaries of a block of
texts it fits straight lines that miss no boundary's byte offset by more than ``MOST_ERROR``, and
stores what each line is off by. A cut is then predicted from its line and corrected exactly, so
texts are neither decoded nor scanned for each cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.common import record_batches
from outletlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged, and of 100 of those, how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Greatest distance in bytes between a line and a boundary, so that corrections fit into a byte.
MOST_ERROR = 100
#: Bytes whose boundaries are fitted at once.
BLOCK_BYTES = 1 << 20

ARRANGED = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
                      "middle_chars": pa.int64(), "output": pa.binary()})


class RankIndex:
    """Byte offset of each character boundary in UTF-8 data, by its rank from 0."""

    def __init__(self, data: np.ndarray):
        self.size, starts, offsets, slopes, corrections, rank = len(data), [], [], [], [], 0
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at:at + BLOCK_BYTES]
            boundaries = np.flatnonzero((block & 0xC0) != 0x80) + at  # bytes of the form 10xxxxxx continue a character
            first = 0
            while first < len(boundaries):
                length, slope = _longest_line(boundaries[first:])
                line = boundaries[first:first + length]
                starts.append(rank)
                offsets.append(line[0])
                slopes.append(slope)
                corrections.append((line - line[0] - np.rint(slope * np.arange(length))).astype(np.int8))
                first, rank = first + length, rank + length
        self.count = rank
        self.starts, self.offsets, self.slopes = np.array(starts, np.int64), np.array(offsets, np.int64), np.array(slopes)
        self.corrections = np.concatenate([*corrections, np.zeros(0, np.int8)])

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The byte offsets of boundaries ``ranks``; the one after the last character is the data's end."""
        out = np.full(len(ranks), self.size, np.int64)
        inner = ranks < self.count
        asked = ranks[inner]
        line = np.searchsorted(self.starts, asked, "right") - 1
        predicted = self.offsets[line] + np.rint(self.slopes[line] * (asked - self.starts[line])).astype(np.int64)
        out[inner] = predicted + self.corrections[asked]
        return out

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """The ranks of the boundaries at ``offsets``, by bisection over the predicted places."""
        low, high = np.zeros(len(offsets), np.int64), np.full(len(offsets), self.count, np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            before = self.offset(middle) < offsets
            low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
        return low


def _longest_line(boundaries: np.ndarray) -> tuple[int, float]:
    """How many boundaries from the first one a line through it can follow, and the line's slope.

    Each boundary allows the slopes that pass it within the error; the line ends where no slope
    is left that all allow.
    """
    window, seen, low, high = 1024, 1, -np.inf, np.inf
    while seen < len(boundaries):
        steps = np.arange(seen, min(len(boundaries), seen + window))
        rise = boundaries[steps] - boundaries[0]
        lowest = np.maximum(np.maximum.accumulate((rise - MOST_ERROR) / steps), low)
        highest = np.minimum(np.minimum.accumulate((rise + MOST_ERROR) / steps), high)
        crossed = np.flatnonzero(lowest > highest)
        last = crossed[0] if len(crossed) else len(steps)
        if last:
            low, high = lowest[last - 1], highest[last - 1]
        seen += int(last)
        if len(crossed):
            break
        window *= 2
    return seen, float((low + high) / 2) if seen > 1 else 0.0


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            doc_ids, (one, two, rearranged, suffix_first) = batch.column(0).to_pylist(), (
                c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])
            texts = batch.column(1).cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
            ends, index = ends - ends[0], RankIndex(data)
            ranks = index.rank(ends)
            n = np.diff(ranks)
            first, second = np.minimum(one % (n + 1), two % (n + 1)), np.maximum(one % (n + 1), two % (n + 1))
            cuts = np.stack([index.offset(ranks[:-1] + first), index.offset(ranks[:-1] + second)], 1)
            whole = data.data
            for k, doc_id in enumerate(doc_ids):
                start, (cut, end), stop = ends[k], cuts[k], ends[k + 1]
                text = bytes(whole[start:stop])
                if not text or not rearranged[k] or any(m in text for m in markers):
                    yield doc_id, int(n[k]), "plain", None, None, text
                    continue
                before, between, after = text[:cut - start], text[cut - start:end - start], text[end - start:]
                parts = [markers[0], before, markers[1], after] if not suffix_first[k] else [markers[1], after, markers[0], before]
                yield (doc_id, int(n[k]), "spm" if suffix_first[k] else "psm", int(first[k]), int(second[k] - first[k]),
                       b"".join([*parts, markers[2], between]))

    return record_batches(rows(), ARRANGED)


def arrange(documents: DataFrame, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each text of ``documents(doc_id, text)`` in fill-in-the-middle form.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. Form ``psm`` is prefix, suffix, middle, each after its marker; ``spm`` starts with the
    suffix; ``plain`` is the text as it was. Of 100 texts ``rearranged`` are not plain, and of 100 of
    those ``suffix_first`` are ``spm``. Empty texts stay plain, as do texts that contain a marker,
    so :func:`restore` always gives back the text; null counts as empty.

    Cuts and forms depend on ``seed`` and doc_id alone, so repeated rows are arranged alike, and rows
    without a doc_id alike too. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")), drawn[0], drawn[1],
                            drawn[2] % 100 < rearranged, drawn[3] % 100 < suffix_first)
    return rows.mapInArrow(_arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
                           ).withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    def between(start: str, stop: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(stop), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut and arranged, with digests of the result and of the text restored from it."""
    arranged = arrange(read_table(spark, root, "documents", ["doc_id", "text"]))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
