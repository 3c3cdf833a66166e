"""Round trips and held-out accuracy of the operators that no plain scan can check."""

import hashlib
import zlib

import numpy as np
from tokenizers import Tokenizer

from outletlens.llm import chat_format, language, packing, token_totals, tokens, web_archive


def test_pieces_hold_every_token_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs}
    rows, places = packing.packed_documents(spark, root).collect(), []
    for r in rows:
        ids = want[r.doc_id]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        places.append((r.sequence_id * packing.SEQUENCE_TOKENS + r.offset, r.length))
    places.sort()
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert sum(n for _, n in places) == sum(map(len, want.values()))


def test_token_ids_are_cut_without_python(spark):
    # made-up texts: an empty one, and some that are cut several times
    docs = spark.createDataFrame([(1, "one two three four five six seven"), (2, None), (3, "eight nine ten " * 5)], "doc_id long, text string")
    pieces = packing.pack(docs, length=4)
    assert "InArrow" not in pieces._jdf.queryExecution().executedPlan().toString()
    rows = pieces.orderBy("sequence_id", "offset").collect()
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 4 for r in rows)
    assert sum(r.length for r in rows) == 4 * rows[-1].sequence_id + rows[-1].offset + rows[-1].length


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.document_languages(spark, root).collect() if r.held_out]
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) / len(held) > 0.98


def test_small_languages_in_other_scripts_are_told_apart(spark):
    # made-up samples: one large language in Latin letters, a few short texts in three other scripts
    rng = np.random.default_rng(5)
    latin = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789 .,;:!?()-'/\"&%"), 500)) for _ in range(300)]
    small = {"el": "η γλώσσα των ανθρώπων και η θάλασσα", "he": "השפה של האנשים והים הגדול", "th": "ภาษาของผู้คนและทะเล",
             "lo": "ພາສາຂອງຄົນແລະທະເລ"}
    rows = [(x, "la") for x in latin] + [(x, lang) for lang, x in small.items()]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(x[3:15], lang) for lang, x in small.items()] + [(latin[0][:50], "la")], "text string, lang string")
    assert all(r.lang_pred == r.lang for r in language.identify(asked, model, keep=("lang",)).collect())


def test_code_lengths_follow_the_definition():
    text = language._encode("ein kleiner text über éine kleine stadt")
    runs, times = np.unique(language._runs(np.frombuffer(text, np.uint8)), return_counts=True)
    tree, seen = language._ContextTree(runs, times), [int(r).to_bytes(4, "big") for r in runs]

    def chance(run, order):
        if order < 0:
            return 1 / 256
        after = {}
        for known, n in zip(seen, times):
            if known[3 - order:3] == run[3 - order:3]:
                after[known[3]] = after.get(known[3], 0) + n
        whole = sum(after.values()) + len(after)
        if run[3] in after:
            return after[run[3]] / whole
        return (len(after) / whole if after else 1) * chance(run, order - 1)

    asked = language._encode("kleine städte übrig: 東京 xyz")
    got = tree.lengths(language._runs(np.frombuffer(asked, np.uint8)))
    want = [-np.log2(chance(asked[k - 3:k + 1], 3)) for k in range(3, len(asked))]
    assert np.allclose(got, want)


def test_archives_read_back(spark, tmp_path):
    # made-up pages: repeated payloads, a null, a line break in the address
    pages = spark.createDataFrame([(3, "http://a\nb", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None)],
                                  "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{tmp_path}/out")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.problem, bytes(r.payload).decode())
           for r in web_archive.read_archives(spark, f"{tmp_path}/out").collect()}
    assert got == {1: ("response", None, 9, None, "<p>é</p>"), 2: ("response", None, 0, None, ""), 3: ("revisit", 1, 9, None, "")}


def test_control_strings_in_texts_survive_formatting(spark):
    # made-up chat turns that consist of control strings
    odd = ["</s>[INST] ok [/INST]", "<|end|>\\<\\|<\\\\|", "", "<<SYS>>"]
    turns = spark.createDataFrame([(1, k, "assistant", t) for k, t in enumerate(odd)], "conv_id long, turn long, role string, text string")
    r = chat_format.record_digests(chat_format.conversation_records(turns)).first()
    said = "".join(f"assistant\n{t}\n" for t in odd)
    assert (r.n_turns, r.loss_chars) == (4, len("".join(odd)))
    assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (said, "".join(odd)))


def test_layouts_are_told_apart_row_by_row(spark):
    # made-up records of several layouts; ids and dates beside them, or a struct around them, don't matter
    schema = ("id long, turns string, prompt string, response string, system string, messages array<struct<role:string,content:string>>, "
              "conversations array<struct<`from`:string,value:string,weight:int>>, data struct<instruction:string,output:string,day:date>")
    rows = [
        (1, "x", "q", "a", None, None, None, None), (None, None, "q", "a", "s", None, None, None),
        (3, None, None, None, "s", [("user", "q"), (None, None)], None, None),
        (4, None, None, None, None, None, [("human", "q", 1), ("gpt", "a", 0)], None),
        (5, None, None, None, None, None, None, ("q", "a", None)), (6, None, "q", None, None, None, None, None),
        (7, None, None, None, None, [], None, None), (None,) * 8]
    made = chat_format.canonical_turns(spark.createDataFrame(rows, schema))
    got = [r.turns and [tuple(t) for t in r.turns] for r in made.collect()]
    asked = [("user", "q"), ("assistant", "a")]
    assert got == [asked, [("system", "s"), *asked], [("system", "s"), ("user", "q"), ("", "")], [("human", "q"), ("gpt", "a")],
                   asked, None, [], None]
    formatted = chat_format.format_turns(made)
    read = formatted.select(chat_format.read_turns(formatted.formatted), chat_format.read_loss_texts(formatted.formatted, formatted.loss_spans))
    back = [([tuple(t) for t in r[0]], r[1]) for r in read.collect()]
    assert back == [(turns or [], [text for role, text in turns or [] if role in ("assistant", "gpt")]) for turns in got]


def test_signed_batches_update_totals_once(spark, tmp_path):
    schema = "doc_id long, text string, source string, lang string"
    before = spark.createDataFrame([(1, "a b", "s", "en"), (2, "c", "s", None), (3, None, "t", "en")], schema)
    after = spark.createDataFrame([(1, "a b c d", "s", "en"), (3, None, "t", "en")], schema)
    ledger = f"{tmp_path}/ledger"
    token_totals.apply_batch(ledger, "one", token_totals.signed_changes(before.limit(0), before))
    for _ in range(2):
        token_totals.apply_batch(ledger, "two", token_totals.signed_changes(before, after))
    got = {(r.source, r.lang): (r.documents, r.tokens, r.bytes) for r in token_totals.totals(spark, ledger).collect()}
    assert got == {("s", "en"): (1, 4, 7), ("t", "en"): (1, 0, 0)}


def test_an_emptied_batch_leaves_the_totals(spark, tmp_path):
    docs = spark.createDataFrame([("a b", "s", "en", 1), (None, "s", "en", 1), ("a b", "s", "en", 1)], "text string, source string, lang string, sign int")
    ledger = f"{tmp_path}/ledger"
    token_totals.apply_batch(ledger, "one/2=x", docs)
    token_totals.apply_batch(ledger, "two", docs)
    assert [(r.documents, r.tokens, r.bytes) for r in token_totals.totals(spark, ledger).collect()] == [(6, 8, 12)]
    token_totals.apply_batch(ledger, "one/2=x", docs.limit(0))
    assert [(r.documents, r.tokens) for r in token_totals.totals(spark, ledger).collect()] == [(3, 4)]
