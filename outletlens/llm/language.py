"""Language identification by prediction by partial matching.

For each language a context tree of bytes holds how often each byte followed each context of up
to ``ORDER`` bytes. A byte not seen after a context escapes to the next shorter one, with the
escape probability of PPM's method C. The trees are frozen after training, so the exact code
length of every byte of a text under every language is a table lookup. The language with the
shortest code for the whole text wins.

Only the contexts that training has seen are stored, in hashed tables, so all 256 byte values are
told apart whatever the number of scripts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.common import once_per_process
from outletlens.sources.tables import read_table

ORDER = 3
#: About how many texts of each language are learned from, which bounds training whatever the size of the corpus.
SAMPLE_TEXTS = 1000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``counts[i]``: the runs of ``ORDER + 1`` bytes seen in ``languages[i]``, as numbers, and how often each came."""

    languages: tuple[str, ...]
    counts: tuple[tuple[bytes, bytes], ...]


def _runs(coded: np.ndarray) -> np.ndarray:
    """For each position from ``ORDER``, the number made of its byte (lowest) and the ``ORDER`` before it."""
    out = coded[ORDER:].astype(np.uint32)
    for back in range(1, ORDER + 1):
        out |= coded[ORDER - back:-back].astype(np.uint32) << np.uint32(8 * back)
    return out


def _encode(text: str) -> bytes:
    """The bytes to code: lower case, with a line break in front as the first context."""
    return b"\n" * ORDER + text.lower().encode("utf-8", "replace") + b"\n"


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run comes in the texts of each language of a batch."""
    for batch in batches:
        for lang, text in zip(*batch.columns):
            seen, times = np.unique(_runs(np.frombuffer(_encode(text.as_py()), np.uint8)), return_counts=True)
            yield pa.record_batch([pa.array([lang.as_py()] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                                   pa.array(times, pa.int64())], names=["lang", "run", "times"])


def train(examples: DataFrame, texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on whole texts of ``examples(text, lang)``, about ``texts`` of each language.

    The sample is chosen by a hash of the text, so it doesn't depend on the order of rows, and a
    text that is repeated often counts once. Rows without text, letters or a language are left out.
    """
    labelled = examples.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").alias("of"), "text", F.xxhash64("text").alias("order"))
    sizes = labelled.groupBy(F.col("of").alias("lang")).agg(F.approx_count_distinct("order").alias("texts"))
    share = F.pmod("order", F.lit(1 << 32)) / (1 << 32)
    # a row for each language, of which the model holds far more: texts aren't dealt out by language
    chosen = labelled.join(F.broadcast(sizes), F.col("of") == F.col("lang")).where(share * F.col("texts") < texts).dropDuplicates(["lang", "order"])
    runs = (chosen.select("lang", "text").mapInArrow(_count_runs, "lang string, run long, times long")
            .groupBy("lang", "run").agg(F.sum("times").alias("times")).toPandas())
    by_language = {lang: own.sort_values("run") for lang, own in runs.groupby("lang")}
    return LanguageModel(tuple(by_language), tuple(
        (own["run"].to_numpy(np.uint32).tobytes(), own["times"].to_numpy(np.int64).tobytes()) for own in by_language.values()))


class _ContextTree:
    """Code lengths in bits under one language: the frozen tree with its escapes applied.

    Contexts of up to one byte have full tables. Longer ones are looked up by hash.
    """

    def __init__(self, seen: np.ndarray, times: np.ndarray):
        bits = np.full(256, 8.0)
        self.longer: list[tuple[pd.Index, np.ndarray, pd.Index, np.ndarray]] = []
        for order in range(ORDER + 1):
            runs, at = np.unique(seen & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            count = np.bincount(at, times)
            contexts, of = np.unique(runs >> np.uint32(8), return_inverse=True)
            total, kinds = np.bincount(of, count), np.bincount(of)
            coded, escape = np.log2((total + kinds)[of] / count), np.log2((total + kinds) / kinds)
            if order < 2:
                escapes = np.zeros(256**order)
                escapes[contexts] = escape
                bits = (escapes[:, None] + bits).ravel()  # each context falls back to the same shorter one
                bits[runs] = coded
            else:  # a context that was not seen escapes for nothing: position -1
                self.longer.append((pd.Index(runs), coded, pd.Index(contexts), np.append(escape, 0.0)))
        self.short = bits

    def lengths(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of the last byte of each of ``runs``."""
        runs = runs & np.uint32(256 ** (order + 1) - 1)
        if order < 2:
            return self.short[runs]
        known, coded, contexts, escapes = self.longer[order - 2]
        at = known.get_indexer(runs)
        out, new = coded[at], np.flatnonzero(at < 0)
        if len(new):
            out[new] = escapes[contexts.get_indexer(runs[new] >> np.uint32(8))] + self.lengths(runs[new], order - 1)
        return out


def _trees(model: LanguageModel) -> list[_ContextTree]:
    return once_per_process(("languages", hash(model)), lambda: [
        _ContextTree(np.frombuffer(seen, np.uint32), np.frombuffer(times, np.int64)) for seen, times in model.counts])


def _text_bits(texts: list[str], trees: list[_ContextTree], block: int) -> np.ndarray:
    """Bits of each text under each tree. About ``block`` bytes are coded at once, long texts in pieces."""
    bits, held, rows, size = np.zeros((len(texts), len(trees))), [], [], 0

    def add() -> None:
        places, runs = pd.factorize(np.concatenate(held))  # each distinct run is looked up once
        starts = np.cumsum([0, *map(len, held[:-1])])
        for k, tree in enumerate(trees):
            np.add.at(bits[:, k], rows, np.add.reduceat(tree.lengths(runs)[places], starts))

    for row, text in enumerate(texts):
        coded = np.frombuffer(_encode(text), np.uint8)
        for at in range(ORDER, len(coded), block):  # each piece with its context
            held.append(_runs(coded[at - ORDER:at + block]))
            rows.append(row)
            size += len(held[-1])
            if size >= block:
                add()
                held, rows, size = [], [], 0
    if held:
        add()
    return bits


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel, names: tuple[str, str], block: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    trees = _trees(model)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        known = [k for k, text in enumerate(texts) if text and trees and any(map(str.isalpha, text))]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for k, bits in zip(known, _text_bits([texts[k] for k in known], trees, block)):
            best = int(bits.argmin())
            languages[k] = model.languages[best]
            scores[k] = float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())
        yield pa.record_batch([pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                               *batch.columns[1:]], names=[*names, *batch.schema.names[1:]])


def identify(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = (),
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of each row's whole ``text``, with the columns ``keep``.

    ``names`` calls the two something else, where ``keep`` has such columns.

    The score is the language's share of the probability that all languages give the text. Text
    that is null or has no letter is ``und`` with score 0, as is every text if the model has no
    language.
    """
    fields = {f.name: f.dataType.simpleString() for f in documents.schema.fields}
    schema = ", ".join([f"`{names[0]}` string", f"`{names[1]}` double", *[f"`{c}` {fields[c]}" for c in keep]])
    return documents.select("text", *[F.col(f"`{c}`") for c in keep]).mapInArrow(lambda b: _identify(b, model, names), schema)


def held_out() -> Column:
    """Whether a document belongs to the third of the ids that is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_on_documents(documents: DataFrame) -> LanguageModel:
    """A model of the labelled documents outside the held-out third."""
    return train(documents.where(~held_out()).select("text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by a model trained on two thirds of the labelled ones."""
    documents = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    found = identify(documents.select("text", "doc_id"), train_on_documents(documents), keep=("doc_id",))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
