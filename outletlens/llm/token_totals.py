"""Token counts by source, language and tokenizer version, kept up to date by deltas.

A change to the corpus arrives as a batch of signed rows: +1 for an inserted document, -1 for a
deleted one, and both for a revised one (the old version out, the new one in). Each batch is
tokenized and summed to a few additive rows, which are committed under the batch's id. Totals
are the sum over all committed batches, so no document is read twice. Applying a batch again
replaces its own rows and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.tokens import VOCABULARY, token_ids, vocabulary_path
from outletlens.session import scratch_path
from outletlens.sources.tables import read_table

DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The signed rows that turn the documents ``before`` into ``after``, matched by ``doc_id``.

    Both hold doc_id, text, source and lang. Rows that are equal in both cancel out and are left
    out, repeats included.
    """
    columns = ["doc_id", "text", "source", "lang"]
    return (after.select(*columns).exceptAll(before.select(*columns)).withColumn("sign", F.lit(1))
            .union(before.select(*columns).exceptAll(after.select(*columns)).withColumn("sign", F.lit(-1))))


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len(token_ids(text.as_py(), path)) for text in batch.column(0)]
        yield pa.record_batch([pa.array(counts, pa.int64()), *batch.columns[1:]],
                              names=["tokens", *batch.schema.names[1:]])


def apply_batch(ledger: str, batch_id: str, changes: DataFrame, vocabulary: str | None = None,
                tokenizer: str = VOCABULARY) -> None:
    """Commit ``changes(text, source, lang, sign)`` to the ledger folder as batch ``batch_id``.

    Null and empty texts count as documents without tokens. A null source or language is a group
    of its own. Other columns are ignored. Committing a batch again replaces all it had, also if it is empty now.
    """
    path = vocabulary or vocabulary_path()
    counted = changes.select("text", F.octet_length("text").cast("long").alias("bytes"), "source", "lang",
                             F.col("sign").cast("long").alias("sign")).mapInArrow(
        lambda b: _count(b, path), "tokens long, bytes long, source string, lang string, sign long")
    sums = counted.groupBy("source", "lang").agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
        F.sum(F.col("sign") * F.coalesce("bytes", F.lit(0))).alias("bytes"))
    # the folder of a batch and tokenizer is replaced as a whole: committing again is idempotent
    folder = "/".join(f"{column}={quote(value, safe='')}" for column, value in (("batch", batch_id), ("tokenizer", tokenizer)))
    sums.select("source", "lang", "documents", "tokens", "bytes").write.mode("overwrite").parquet(f"{ledger}/{folder}")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents, tokens and bytes by source, language and tokenizer over all batches of ``ledger``.

    Groups whose documents have all been deleted are left out.
    """
    deltas = spark.read.schema(f"{DELTAS}, batch string").parquet(ledger)
    return (deltas.groupBy("source", "lang", "tokenizer")
            .agg(*[F.sum(c).alias(c) for c in ("documents", "tokens", "bytes")]).where("documents <> 0"))


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens by source and language of all documents, committed as the ledger's first batch."""
    ledger = scratch_path(spark, "token-ledger")
    documents = read_table(spark, root, "documents", ["text", "source", "lang"])
    apply_batch(ledger, "initial-load", documents.withColumn("sign", F.lit(1)))
    return totals(spark, ledger)
