"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns a table of the same columns;
the last returns packed token sequences. :func:`run` writes every stage's result as Parquet to the
shared checkpoint folder and reads it back, so a lost executor never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import decontaminate, language, line_dedup, near_duplicates, packing
from outletlens.llm.common import unused_name
from outletlens.session import Workspace
from outletlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null, or no letter in the text.

    Where no document is labelled, no language can be told, and all texts with letters stay. Repeated rows are
    judged each.
    """
    names = unused_name(docs, "lang_pred"), unused_name(docs, "lang_score")
    found = language.identify(docs, language.train_on_documents(docs), keep=tuple(docs.columns), names=names)
    return found.where((F.col(names[0]) != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}")).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take near-duplicate lines out of the texts, and drop documents of which only white space is left.

    Rows that repeat doc_id and text lose the same lines. Null texts have no lines and stay.
    """
    counted = unused_name(docs, "dropped_lines")
    left = line_dedup.drop_duplicate_lines(docs, counted).where((F.col(counted) == 0) | F.col("text").rlike(r"(?U)\S"))
    sizes = {"n_chars": F.length("text").cast("long")}
    return left.select(*[sizes.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, repeated rows included. Texts without words are in no group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark. Null and empty texts repeat none, and stay."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining corpus into token sequences; one row per piece of a document. An empty text is its end mark alone."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
