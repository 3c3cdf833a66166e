"""Collocations against counting every phrase, and the guarantee of the summaries."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outletlens.llm import collocations


def counted(rows, plain):
    """How often each phrase of one to five words comes in each language, and each language's words."""
    times, words = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(plain.lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                times.update((lang or "und", tuple(found[k:k + size])) for k in range(len(found) - size + 1))
    return times, words


def best(rows, plain, least, most):
    times, words = counted(rows, plain)
    frequent = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, phrase[i:j]) for (lang, phrase), a in frequent.items() for i in range(len(phrase))
               for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and a >= times[lang, phrase[i:j]]}
    found = {}
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in covered:
            cuts = [(1000 * a * words[lang] // (times[lang, phrase[:k]] * times[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), times[lang, phrase[:k]], times[lang, phrase[k:]]))
    return [(lang, n, p.decode(), -a, left, right, words[lang], -score) for lang, own in found.items()
            for n, (score, a, p, left, right) in enumerate(sorted(own)[:most], 1)]


@pytest.fixture(params=[1 << 20, 500])
def small_blocks(request, monkeypatch):
    """Whole blocks, and texts that are split into many."""
    monkeypatch.setattr(collocations, "BLOCK_WORDS", request.param)
    monkeypatch.setattr(collocations, "PIECE_BYTES", request.param)


def test_documents_match_plain_counts(spark, root, table, plain, small_blocks):
    rows = table("documents", "text", "lang")
    assert sorted(tuple(r) for r in collocations.document_collocations(spark, root).collect()) == sorted(best(rows, plain, 100, 2000))


def test_low_limits_and_odd_texts(spark, plain, small_blocks):
    # made-up texts: breaks, wide spaces and control characters inside words, one text without any break, repeated rows
    texts = ["a b c. A B c, a b", "x y z\x1cw\tx y z\x1cw", None, "", "...", "le roi le roi le roi", "new york city " * 3000, "a b c"]
    rows = [(t, lang, "q") for t in texts for lang in ("en", None, "und")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=2, best=5).collect())
    assert got == sorted(best([r[:2] for r in rows], plain, 2, 5)) and got
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    # made-up counts of a very large corpus
    rows = [("en", 0, "", 9_007_199_254_740_993), ("en", 1, "p", 3_000_000_000_019), ("en", 1, "q", 2_000_000_000_003),
            ("en", 2, "p q", 1_999_999_999_999)]
    table = spark.createDataFrame(rows, "lang string, words int, phrase string, times long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda documents, least: table)
    want = 1000 * rows[3][3] * rows[0][3] // (rows[1][3] * rows[2][3])
    assert collocations.collocations(table).first().score == want


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 60), min_size=1, max_size=40), min_size=1, max_size=20), st.integers(2, 12))
def test_summaries_keep_every_frequent_key(blocks, least):
    whole = Counter(k for block in blocks for k in block)
    summary = collocations.Summary(sum(whole.values()) // least + 1)
    for block in blocks:
        summary.add(*np.unique(np.array(block, np.uint32), return_counts=True))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert summary.error < least and {k for k, n in whole.items() if n >= least} <= set(summary.frequent(least).tolist())
