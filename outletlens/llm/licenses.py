"""License scans: find licence names and notices inside files.

A positional index holds each notice's rarest words with their positions. Rarity is the inverse
document frequency over all scanned files. A file's words are looked up in it, which gives
the place where the notice would start. Postings are intersected by relative position: the
notice's other rare words must stand at their own distance from there, and so must its key
phrase. Only then is the whole notice compared, which gives the share of its words found.
All of them may be up to ``SHIFT`` words off, so a notice with a word more or less is still found.
Bare names have to match exactly.

Each rare word can open a match, so a file that changed one of them is still found. A name
counts once, through the first of its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.common import words
from outletlens.sources.tables import read_table


@dataclass(frozen=True)
class Notice:
    """``text`` is compared word by word; ``key_phrase`` (part of it) has to be there in full.

    ``name`` marks a bare licence name, of which every place counts.
    """

    label: str
    text: str
    key_phrase: str
    name: bool = False


def licence_name(label: str, text: str) -> Notice:
    return Notice(label, text, text, name=True)


NOTICES = (
    licence_name("mit", "mit license"),
    licence_name("apache", "apache license"),
    licence_name("gpl", "general public license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of "
                     "the License at", "except in compliance with the license"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation",
           "gnu general public license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted", "for any purpose with or without fee"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License",
           "mozilla public license"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("cc-by", "licensed under CC BY 4.0", "under cc by 4"),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", "cc by sa"),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", "cc by nc"),
)

#: Rare words of a notice that the index holds, and how many of them have to be in place.
RARE_WORDS, RARE_WORDS_IN_PLACE = 3, 2
#: How many words a notice's words may be off their places, where others were added or left out.
SHIFT = 2
#: Share of a notice's words that have to stand in place.
LEAST_SHARE = 0.7


def _near(place: Column) -> Column:
    """The words of the file ``w`` that are at most ``SHIFT`` from ``place``."""
    first = F.greatest(place - SHIFT, F.lit(0))
    return F.slice("w", first + 1, F.greatest(place + SHIFT + 1 - first, F.lit(0)))


def _index(notices: DataFrame, rarity: DataFrame) -> DataFrame:
    """One row per notice and rare word: where that word stands and where the others do."""
    placed = notices.select("notice", F.posexplode("tokens").alias("at", "word")).join(F.broadcast(rarity), "word", "left")
    ranked = placed.groupBy("notice").agg(F.slice(F.array_sort(F.collect_list(
        F.struct(F.coalesce("files", F.lit(0)).alias("files"), "at", "word"))), 1, RARE_WORDS).alias("rare"))
    rows = notices.join(ranked, "notice")
    rare = [F.get("rare", F.lit(k)) for k in range(RARE_WORDS)]
    return rows.select(
        "notice", "label", "name", "tokens", "phrase", "phrase_at",
        *[rare[k][c].alias(f"{c}{k}") for k in range(RARE_WORDS) for c in ("at", "word")],
        F.posexplode("rare").alias("nth", "entry"),
    ).select("*", F.col("entry.word").alias("word"), F.col("entry.at").alias("word_at")).drop("entry")


def scan_licences(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence matches of each row of ``documents(doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``names`` (places of bare licence
    names), ``first_word`` and ``last_word`` (smallest and largest start of those, from 0),
    ``name_labels``, ``labels`` (with those found by longer notices) and ``score`` (largest share
    of a notice's words in place, 0 without a match). Null or empty text has no words and no
    match. Names may hold at most ``RARE_WORDS`` words, so that every word is an index entry.
    """
    spark = documents.sparkSession
    if any(n.name and len(n.text.split()) > RARE_WORDS for n in notices):
        raise ValueError(f"a licence name has at most {RARE_WORDS} words")
    given = spark.createDataFrame([(i, n.label, n.name, n.text, n.key_phrase) for i, n in enumerate(notices)],
                                  "notice int, label string, name boolean, text string, key_phrase string")
    table = given.select("notice", "label", "name", words(F.col("text")).alias("tokens"),
                         words(F.col("key_phrase")).alias("phrase"))
    table = table.withColumn("phrase_at", F.array_min(F.filter(
        F.sequence(F.lit(0), F.size("tokens") - F.size("phrase")),
        lambda i: F.slice("tokens", i + 1, F.size("phrase")) == F.col("phrase"))))
    texts = documents.select("doc_id", words(F.col("text")).alias("w"))

    vocabulary = sorted({w for r in table.select("tokens").collect() for w in r[0]})
    rarity = (texts.select(F.explode(F.array_intersect("w", F.array(*map(F.lit, vocabulary)))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("files")))

    start = F.col("at") - F.col("word_at")
    agreeing = sum((F.coalesce(F.array_contains(_near(start + F.col(f"at{k}")), F.col(f"word{k}")), F.lit(False)).cast("int")
                    for k in range(RARE_WORDS)), F.lit(0))

    def phrase(shift: int) -> Column:
        at = start + F.col("phrase_at") + shift
        return (at >= 0) & (F.slice("w", F.greatest(at, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))

    shifted = reduce(or_, [phrase(shift) for shift in range(-SHIFT, SHIFT + 1)])
    # nearly all words are in no notice, and nothing is looked up around those
    matched = F.col("notice").isNotNull() & F.coalesce(
        F.when(F.col("name"), (F.col("nth") == 0) & phrase(0)).otherwise((agreeing >= RARE_WORDS_IN_PLACE) & shifted), F.lit(False))
    share = F.size(F.filter(F.sequence(F.lit(0), F.size("tokens") - 1),
                            lambda i: F.array_contains(_near(F.col("start") + i), F.get("tokens", i)))) / F.size("tokens")
    found = (texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "w")
             .select("doc_id", "row", "w", F.posexplode_outer("w").alias("at", "word"))
             .join(F.broadcast(_index(table, rarity)), "word", "left")
             .withColumn("hit", matched)
             .where("hit or coalesce(at, 0) = 0")  # a first word stays, to keep a row for each file
             .select("doc_id", "row", F.size("w").cast("long").alias("n_words"), "label", "name",
                     F.when(F.col("hit"), start).alias("start"), "w", "tokens")
             .withColumn("share", F.when(F.col("start").isNotNull(), share))
             .withColumn("hit", F.col("share") >= LEAST_SHARE)
             .withColumn("name_at", F.when(F.col("hit") & F.col("name"), F.col("start").cast("long"))))
    return (found.groupBy("row", "doc_id", "n_words")
            .agg(F.count("name_at").alias("names"), F.min("name_at").alias("first_word"),
                 F.max("name_at").alias("last_word"),
                 F.array_sort(F.collect_set(F.when(F.col("name_at").isNotNull(), F.col("label")))).alias("name_labels"),
                 F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("label")))).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("hit"), F.col("share"))), F.lit(0.0)).alias("score"))
            .drop("row"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or granted in each document."""
    found = scan_licences(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", F.col("names").alias("n_base"), "first_word", "last_word",
                        F.concat_ws(",", "name_labels").alias("base_labels"),
                        F.concat_ws(",", "labels").alias("labels"), "score")
