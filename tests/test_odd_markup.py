"""Markup and seed lines that are broken on purpose: no page and no line may end a job."""

from outletlens.functions.markup import parse_html, tag_is
from outletlens.operators import states
from outletlens.operators.layouts import CARD_LAYOUTS
from outletlens.sources.seed_csv import read_seed_csv


def test_thousands_of_unclosed_tags():
    root = parse_html("<select>" + "<option>x" * 5000 + "</select>")
    assert root.text() == "x" * 5000


def test_marked_sections_are_skipped():
    for odd in ("<![foo[x]]>", "<![ x ]>", "<![if IE]>", "<![CDATA[x]]>", "<![x"):
        assert parse_html(f"<p>a</p>{odd}<p>b</p>").find(tag_is("p")).text() == "a"
    assert [p.text() for p in parse_html("<p>a</p><![foo[x]]><p>b</p>").find_all(tag_is("p"))] == ["a", "b"]


def test_text_with_a_bare_less_than_sign_is_one_node():
    assert parse_html("<p>Sales < Service &lt; 5<b>x</b>y<!-- c -->z</p>").text_nodes() == ["Sales < Service < 5", "x", "y", "z"]


def test_multiline_heading_keeps_text_around_a_less_than_sign():
    card = ('<div id="dealer-list"><div class="re-storelist-items"><div class="store-name"><h2>Shop < 5 Road<span>New</span></h2>'
            '</div><div class="re-storelist-addr"><p>1 < 2 Lane,</p><p>B</p><p>C</p><a href="tel:1">1</a>'
            '<a href="mailto:a">a</a></div></div></div>')
    status, _, _, cards = CARD_LAYOUTS["multiline"].parse(card)
    assert status == "ok" and (cards[0]["name"], cards[0]["address"]) == ("Shop < 5 Road", "1 < 2 Lane, B, C")


def test_long_quoted_seed_field(spark):
    name = 'a""b' * 250_000
    got = read_seed_csv(spark.createDataFrame([(1, f'"{name}",State,x')], "line_no long, line string")).first()
    assert got.name_of_city == 'a"b' * 250_000 and got.state_name == "State"


def test_large_and_small_vocabularies_agree(spark):
    terms = spark.createDataFrame([(1, "(Old) Goa"), (2, "Goa"), (3, "Île Nord"), (4, "Tesh")], "priority int, term string")
    rows = spark.createDataFrame([(1, "Fort, (Old) Goa"), (2, "x goa"), (3, "Rue, île nord 5"), (4, "none"), (5, None)],
                                 "seq long, address string")
    small, large = ({r.seq: r.state for r in states.match_state_terms(rows, terms, max_inline=n).collect()} for n in (256, 0))
    assert small == large and small[1] == "(Old) Goa"
