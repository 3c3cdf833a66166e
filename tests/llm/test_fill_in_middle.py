"""Fill-in-the-middle against a plain version that cuts strings character by character."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletlens.llm import fill_in_middle as fim


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_row(doc_id, text):
    text, digest = text or "", sha(f"1:{'' if doc_id is None else doc_id}")
    a, b, c, d = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    n = len(text)
    first, second = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    before, between, after = text[:first], text[first:second], text[second:]
    form = "spm" if d % 100 < 20 else "psm"
    out = f"<S>{after}<P>{before}<M>{between}" if form == "spm" else f"<P>{before}<S>{after}<M>{between}"
    return doc_id, n, form, first, second - first, sha(out), sha(text)


def test_documents_match_the_plain_version(spark, root, table):
    got = Counter(tuple(r) for r in fim.rearranged_documents(spark, root).collect())
    assert got == Counter(plain_row(*r) for r in table("documents", "doc_id", "text"))


def test_odd_texts(spark):
    # made-up texts: markers and parts of them, wide characters, long and repeated ones
    texts = [None, "", "x", "<P>", "a <M> b", "<" * 40, "S>" * 30, "<S" * 25, "é€🙂" * 9, "ab🙂" * 200_000, "ab🙂" * 200_000, "\x00\n "]
    rows = [(k, t, 0) for k, t in enumerate(texts * 12)] + [(None, "no id", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int").repartition(3)
    out = fim.arrange(docs)
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.a, r.b) for r in out.select(
        "*", F.sha2("output", 256).alias("a"), F.sha2(fim.restore(out.output, out.form), 256).alias("b")).collect())
    assert got == Counter(plain_row(i, t) for i, t, _ in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fim.arrange(docs.limit(0)).count() == 0


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.sampled_from("aé€🙂"), st.integers(1, 700)), max_size=12), st.integers(5, 4000))
def test_every_boundary_is_found(runs, block):
    text = "".join(c * n for c, n in runs)
    sizes = [0, *np.cumsum([len(c.encode()) for c in text]).tolist()]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fim, "BLOCK_BYTES", block)
        index = fim.RankIndex(np.frombuffer(text.encode(), np.uint8))
    assert index.offset(np.arange(len(text) + 1)).tolist() == sizes
    assert index.rank(np.array(sizes)).tolist() == list(range(len(text) + 1))
    assert len(index.starts) <= len(text) // 30 + len(sizes) // block * 4 + 1 + len(text.encode()) // block
