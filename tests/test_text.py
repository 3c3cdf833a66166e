"""Text functions on hand-derived cases, Unicode included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outletlens.functions import text as T


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("value,expected", [
    ("Pune-411001", "411001"),
    ("पुणे411001", "411001"),
    ("411 001", None),
    ("PIN411001", None),
    ("9876543210", None),
    ("_411001", None),
    ("é411001", None),
    ("Plot 123456, 411001", "123456"),
    ("012345", "012345"),
    ("४११००१", "४११००१"),
    (None, None),
    ("", None),
])
def test_extract_postal_code(spark, value, expected):
    assert _apply(spark, T.extract_postal_code, [value]) == [expected]


@pytest.mark.parametrize("value,expected", [
    ("Aurangabad (Bihar) (3)", "Aurangabad"),
    ("A (b (3) d)", "A"),
    ("A (b (c) d)", "A d)"),
    (" Goa (1) ", " Goa "),
    ("Plain", "Plain"),
])
def test_strip_label_annotations(spark, value, expected):
    assert _apply(spark, T.strip_label_annotations, [value]) == [expected]


def test_strip_text_unicode_whitespace(spark):
    values = ["  MG Road　\n", "\t x y ", "   ", "", None]
    assert _apply(spark, T.strip_text, values) == ["MG Road", "x y", "", "", None]
    assert [None if v is None else v.strip() for v in values] == ["MG Road", "x y", "", "", None]


def test_collapse_whitespace(spark):
    values = ["  12  MG Road,\n\tCamp ", "a　　b", ""]
    assert _apply(spark, T.collapse_whitespace, values) == ["12 MG Road, Camp", "a b", ""]


def test_remove_newlines_only(spark):
    assert _apply(spark, T.remove_newlines, [" MG\nRoad ", "a\r\nb"]) == [" MGRoad ", "a\rb"]


def test_join_stripped_nodes(spark):
    df = spark.createDataFrame([([" MG Road ", " Pune "],)], "nodes array<string>")
    assert df.select(T.join_stripped(F.col("nodes"))).first()[0] == "MG RoadPune"


def test_search_text_and_date(spark):
    df = spark.createDataFrame([(" Pune ", "Maharashtra", dt.date(2024, 3, 7))], "c string, s string, d date")
    out = df.select(T.search_text(F.col("c"), F.col("s")), T.run_date_text(F.col("d"))).first()
    assert tuple(out) == ("Pune, Maharashtra, India", "07-03-2024")
    missing = spark.createDataFrame([(None, "X")], "c string, s string")
    assert missing.select(T.search_text(F.col("c"), F.col("s"))).first()[0] is None


@pytest.mark.parametrize("address,expected", [
    ("Delhi Road, Meerut, Uttar Pradesh", "Uttar Pradesh"),
    ("Punjab Bank, New Delhi", "Punjab"),
    ("Punjabi Bagh, Delhi", "Delhi"),
    ("Delhi-110001", "Delhi"),
    ("TAMIL NADU", "Tamil Nadu"),
    ("Goalpara", "Unknown"),
    ("Tamilnadu", "Unknown"),
    ("Jammu & Kashmir", "Unknown"),
    ("Delhi110001", "Unknown"),
])
def test_phrase_match_priority(spark, address, expected):
    from outletlens.operators.states import match_state_terms
    # A made-up vocabulary in priority order: "Punjab" outranks "Delhi", "Uttar Pradesh"
    # outranks "Pradesh"-free terms.
    terms = spark.createDataFrame(
        [(1, "Goa"), (2, "Punjab"), (3, "Tamil Nadu"), (4, "Uttar Pradesh"), (5, "Delhi"),
         (6, "Jammu and Kashmir")], "priority int, term string")
    df = spark.createDataFrame([(1, address)], "seq bigint, address string")
    assert match_state_terms(df, terms).first()["state"] == expected
    by_join = match_state_terms(df, terms, max_inline=2)
    assert by_join.first()["state"] == expected


def test_rank_to_term_null_rank(spark):
    from outletlens.operators.states import rank_to_term
    df = spark.createDataFrame([(1, None), (2, 2), (3, 1)], "i int, r int")
    out = [r[0] for r in df.orderBy("i").select(rank_to_term(F.col("r"), ["A", "B"])).collect()]
    assert out == ["Unknown", "B", "A"]


def test_state_url_and_update_unresolved(spark):
    from outletlens.operators.states import update_unresolved
    df = spark.createDataFrame([(1, "Uttar Tesh", "Unknown", "Goa"), (2, "Goa", "Kerala", "Goa"),
                                (3, "X", "", None), (4, "Y", None, "Assam")],
                               "i int, s string, state string, guess string")
    url = T.state_url("https://x.in/dealers/{state}/list", F.col("s"))
    urls = [r[0] for r in df.orderBy("i").select(url).collect()]
    assert urls[0] == "https://x.in/dealers/Uttar Tesh/list"
    out = [r.state for r in update_unresolved(df, "state", "guess").orderBy("i").collect()]
    assert out == ["Goa", "Kerala", "", "Assam"]


def test_options_per_list_and_projection(spark):
    import datetime as dt
    from outletlens.operators.seeds import options_per_list
    from outletlens.sinks.csv import project_directory
    day = dt.date(2026, 1, 5)
    opts = spark.createDataFrame([("icon", day, 1, "state", None, "A"), ("icon", day, 1, "state", None, "B"),
                                  ("icon", day, 2, "city", "A", "C")],
                                 "source string, run_date date, list_id long, menu string, parent string, label string")
    assert sorted((r.list_id, r.options) for r in options_per_list(opts).collect()) == [(1, 2), (2, 1)]
    proj = project_directory(opts, {"label": "Showroom Name", "menu": "Menu"})
    assert proj.columns == ["Showroom Name", "Menu"]


def test_heading_and_address_columns_match_layout(spark):
    from outletlens.operators.layouts import CARD_LAYOUTS
    df = spark.createDataFrame([
        (True, " Alpha ", [" Alpha ", "New"], ["12  MG Road,,", "Camp,", "Pune 411001", "ignored"]),
        (False, None, [" A ", " B "], ["A", "", "C"]),
    ], "has_span boolean, first_child string, nodes array<string>, lines array<string>")
    out = [tuple(r) for r in df.select(T.heading_without_badge(F.col("has_span"), F.col("first_child"), F.col("nodes")),
                                       T.assemble_address(F.col("lines"))).collect()]
    assert out == [("Alpha", "12 MG Road, Camp, Pune 411001"), ("AB", "A, , C")]
    page = ('<div id="dealer-list"><div class="re-storelist-items"><div class="store-name"><h2> Alpha <span>New'
            '</span></h2></div><div class="re-storelist-addr"><p>12  MG Road,,</p><p>Camp,</p><p>Pune 411001</p>'
            '<p>ignored</p><a href="tel:1">1</a><a href="mailto:x">m</a></div></div></div>')
    card = CARD_LAYOUTS["multiline"].parse(page)[3][0]
    assert (card["name"], card["address"]) == out[0]


def test_rank_expression_matches_column_version(spark):
    from outletlens.operators.states import state_rank, state_rank_expr
    # made-up terms, including quotes and regex metacharacters
    terms = ["Uttar Tesh", "Tesh", "O'Hara", 'Say "Hi"', "A.B (C)", "Ünïcode"]
    rows = [(1, "12 Road, UTTAR TESH"), (2, "near tesh411001"), (3, "o'hara street"), (4, 'say "hi"!'),
            (5, "a.b (c)"), (6, "aXb (c)"), (7, "ÜNÏCODE lane"), (8, None), (9, "")]
    df = spark.createDataFrame(rows, "i int, address string").withColumn("low", F.lower("address"))
    expr = state_rank_expr("address", terms, "low")
    assert expr is not None
    both = df.select("i", expr.alias("a"), state_rank(F.col("address"), terms, F.col("low")).alias("b"))
    got = sorted((r.i, r.a, r.b) for r in both.collect())
    assert all(a == b for _, a, b in got)
    assert [a for _, a, _ in got] == [1, None, 3, 4, 5, None, 6, None, None]
    assert state_rank_expr("address", ["it's " + '"both"']) is None
