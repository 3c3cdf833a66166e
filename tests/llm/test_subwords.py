"""The prefix encoder against the SentencePiece library and against merging step by step."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from outletlens.llm import subwords


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=subwords.model_path())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_match_the_library(spark, root, table, library):
    want = Counter()
    for doc_id, text in table("documents", "doc_id", "text"):
        ids = library.encode(text or "")
        want[doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids) if ids else "")] += 1
    assert Counter(tuple(r) for r in subwords.encoded_documents(spark, root).collect()) == want


def test_odd_texts(spark, library):
    # made-up texts: unknown characters, names of special pieces, spaces of all kinds, one very long word
    texts = [None, "", " ", "a", "<s> </s> <0x41> <unk>", "▁▁ ▁", "\t\n \r\n  ", "🙂🙂東京é\x00", "acgt" * 100_000, " " * 50_000, "a", "a"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "b", "x")], "doc_id long, text string, ids string")
    rows = subwords.decode_ids(subwords.encode_texts(docs)).collect()
    want = {k: library.encode(t or "") for k, t in enumerate(texts)} | {None: library.encode("b")}
    assert {r.doc_id: r.ids for r in rows} == want
    assert {r.doc_id: r.text for r in rows if r.ids} == {k: library.decode(ids) for k, ids in want.items() if ids}
    assert subwords.encode_texts(docs.limit(0)).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.text(st.one_of(st.sampled_from("etaoinshr  \n\t▁.,"), st.characters(codec="utf-8")), max_size=60))
def test_any_text_gets_the_ids_of_merging(library, text):
    assert subwords.encoder(subwords.model_path()).encode(text) == library.encode(text)


def test_frequent_parts_are_encoded_once(library, monkeypatch):
    monkeypatch.setattr(subwords, "KEPT_PARTS", 8)
    encoder, seen = subwords.PrefixEncoder(subwords.model_path()), Counter()
    encode_part = encoder._encode_part
    monkeypatch.setattr(encoder, "_encode_part", lambda part: seen.update([part]) or encode_part(part))
    for k in range(50):  # many other words pass between
        text = f"the word{k}"
        assert encoder.encode(text) == library.encode(text)
    assert seen["▁the"] == 1 and len(encoder.parts) + len(encoder.older_parts) <= 8
