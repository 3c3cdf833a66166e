"""Decontamination, licence scans and neighbour search against brute force, with odd rows."""

import hashlib
from collections import Counter

import numpy as np

from outletlens.llm import decontaminate, licenses, neighbours

DOCS = "doc_id long, text string, row_key string, hit_words string"  # clashing extra columns


def test_contaminated_documents_match_a_plain_scan(spark, root, table, plain):
    windows = {}
    for item, text in table("benchmark", "item_id", "text"):
        w = plain.words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(item)
    want = []
    for doc_id, text in table("documents", "doc_id", "text"):
        w, hit, items = plain.words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        want.append((doc_id, len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    got = [tuple(r) for r in decontaminate.contaminated_documents(spark, root).collect()]
    assert Counter(got) == Counter(want) and any(r[5] for r in want)


def test_short_items_spans_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "Say Hello, brave World! Bye.", "x", "y"), (1, "clean text", "x", "y"), (2, None, "", ""),
                                  (None, "hello brave world", None, None), (3, "", "", "")], DOCS)
    items = spark.createDataFrame([(7, "hello brave WORLD"), (8, "..."), (9, None)], "item_id long, text string")
    cleaned = decontaminate.remove_spans(docs, items)
    assert cleaned.columns == docs.columns
    assert Counter(r.text for r in cleaned.collect()) == Counter(["Say! Bye.", "clean text", None, "", ""])
    assert Counter(r.text for r in decontaminate.drop_contaminated(docs, items).collect()) == Counter(["clean text", None, ""])
    assert decontaminate.find_hits(docs, items.limit(0)).where("size(hit_words) > 0").count() == 0
    assert decontaminate.find_hits(docs.limit(0), items).count() == 0


def test_short_answers_do_not_drop_documents_that_mention_them(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "We went to Paris by train."), (2, "Paris!"), (3, f"{passage} {'and more ' * 20}"),
                                  (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, f"{passage} eleven")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {1, 4}


def test_many_benchmark_blocks_give_the_same_hits(spark, data_dir, monkeypatch):
    whole = Counter(map(tuple, decontaminate.contaminated_documents(spark, f"{data_dir}/sf0.001").collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 700)
    assert Counter(map(tuple, decontaminate.contaminated_documents(spark, f"{data_dir}/sf0.001").collect())) == whole


def test_licence_names_match_a_plain_scan(spark, root, table, plain):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = []
    for doc_id, text in table("documents", "doc_id", "text"):
        w = plain.words(text)
        at = sorted((k, label) for name, label in names.items() for k in range(len(w)) if tuple(w[k:k + len(name)]) == name)
        want.append((doc_id, len(w), len(at), at[0][0] if at else None, at[-1][0] if at else None,
                     ",".join(sorted({label for _, label in at}))))
    got = licenses.document_licences(spark, root).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_notices_with_a_changed_word_are_found(spark):
    docs = spark.createDataFrame([
        (1, "x. Permission is hereby granted, free of charge, to any PERSON obtaining one copy of this software and "
            "associated documentation files"),
        (2, "permission granted free of charge"), (3, None), (4, "MIT license MIT License")], "doc_id long, text string")
    got = {r.doc_id: (r.names, r.labels) for r in licenses.scan_licences(docs).collect()}
    assert got == {1: (0, ["mit"]), 2: (0, []), 3: (0, []), 4: (2, ["mit"])}


def test_notices_with_a_word_more_or_less_are_found(spark):
    isc = ("Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee "
           "is hereby granted")
    bsd = ("Redistribution and use in source and binary forms, with or without {}modification, are permitted "
           "provided that {}following conditions are met")
    docs = spark.createDataFrame([(1, isc.format("")), (2, isc.format("/or")), (3, isc.format("/or to")),
                                  (4, "x " * 9 + bsd.format("any ", "the ")), (5, bsd.format("", "")), (6, "for any purpose with or without fee")], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licences(docs).collect()}
    assert got == {1: ["isc"], 2: ["isc"], 3: ["isc"], 4: ["bsd"], 5: ["bsd"], 6: []}


def test_neighbours_recall_against_brute_force(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    got = {}
    for r in neighbours.embedding_neighbours(spark, f"{data_dir}/sf0.1").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    found = total = 0
    for k in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[k], -np.inf, vectors @ vectors[k])
        best = set(ids[np.lexsort((ids, -scores))[:20]])
        mine = sorted(got[ids[k]])
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert all(abs(s - vectors[ids == v][0] @ vectors[k]) < 1e-9 for _, v, s in mine)
        found, total = found + len(best & {v for _, v, _ in mine}), total + 20
    assert found / total >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, None), (40, [0.0, 0.0]), (60, [float("nan"), 1.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]),
            (3, [9.0, 1.0]), (4, [1.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 9.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_outliers_find_as_many_neighbours_as_there_are(spark):
    rng = np.random.default_rng(3)
    hot = rng.normal(size=32) + 0.05 * rng.normal(size=(3000, 32))
    vectors = np.vstack([hot, 3 * rng.normal(size=(12, 32)), -hot[:3]])
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id >= 3000 or vec_id < 5")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {k: 20 for k in [*range(5), *range(3000, 3015)]}
    few = df.where("vec_id >= 3000")
    got = neighbours.nearest(few, few).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {k: 14 for k in range(3000, 3015)}
