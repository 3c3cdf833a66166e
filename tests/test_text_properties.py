"""Native text functions against their Python definitions on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletlens.functions import text as T

# Letters, ASCII and Devanagari digits, underscore, accents, punctuation and every kind of
# whitespace the functions must treat alike.
ALPHABET = list("aZé_-,.()") + list("0123456789") + list("०१२३४५६७८९") + [
    " ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", " ", "　", "े"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)
PIN = re.compile(r"(?<!\w)(\d{6})(?!\w)")


def _run(spark, values, *fns):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.select("i", *[fn(F.col("v")) for fn in fns]).orderBy("i").collect()]


@settings(max_examples=12, deadline=None)
@given(TEXTS)
def test_text_functions_match_python(spark, values):
    got = _run(spark, values, T.strip_text, T.collapse_whitespace, T.remove_newlines, T.extract_postal_code)
    for v, (stripped, collapsed, no_newlines, pin) in zip(values, got):
        assert stripped == v.strip()
        assert collapsed == " ".join(v.split())
        assert no_newlines == v.replace("\n", "")
        m = PIN.search(v)
        assert pin == (m.group(1) if m else None), v


TERMS = ["Tesh", "Uttar Tesh", "Madhu Pradesh", "Lehar"]
PIECES = st.sampled_from(["tesh", "TESH", "Tesh", "uttar tesh", "Uttar  Tesh", "madhu pradesh", "MADHU PRADESH",
                          "Lehar", "lehari", "_", "4", "411001", " ", "\xa0", "　", ",", "-", "े", "é", "Road", "\n"])
ADDRESSES = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


def _python_state(address):
    for t in TERMS:
        if re.search(r"(?<!\w)" + re.escape(t) + r"(?!\w)", address, re.IGNORECASE):
            return t
    return "Unknown"


@settings(max_examples=12, deadline=None)
@given(ADDRESSES)
def test_phrase_match_matches_python(spark, addresses):
    from outletlens.operators.states import match_state_terms
    terms = spark.createDataFrame(list(enumerate(TERMS, start=1)), "priority int, term string")
    df = spark.createDataFrame(list(enumerate(addresses)), "seq long, address string")
    got = {r.seq: r.state for r in match_state_terms(df, terms).collect()}
    assert [got[i] for i in range(len(addresses))] == [_python_state(a) for a in addresses]
