"""Page layouts on hand-written markup: each profile's missing-part policy, messy HTML and
the Spark extraction path. All dealer names and contacts here are made up for the tests."""

from pyspark.sql import functions as F

from outletlens.functions.markup import parse_html
from outletlens.operators import extract
from outletlens.operators.layouts import CARD_LAYOUTS, read_city_list, read_city_tree, read_menu


def parse(layout, html):
    return CARD_LAYOUTS[layout].parse(html)


def fields(cards, *names):
    return [tuple(c[n] for n in names) for c in cards]


# markup helpers ---------------------------------------------------------------------------

def carousel_card(name, address=None, title="p"):
    addr = "" if address is None else f'<p class="dealer-location-card__address">{address}</p>'
    return (f'<div class="dealer-location-card x"><{title} class="dealer-location-card__title">{name}</{title}>'
            f'{addr}<a class="dealer-location-card__email">e@x.in</a>'
            f'<a class="dealer-location-card__phone"> 98 </a></div>')


def carousel_page(cards, title="p"):
    return ('<section class="location-map-section"><div class="slick-track">'
            + "".join(cards) + "</div></section>")


def test_parser_rules():
    root = parse_html('<div><p>a<br>b</p><script>var s = "<p>x</p>";</script><!-- <p>c</p> -->'
                      '<p>d &amp; e</span></p></div>')
    ps = root.find_all(lambda e: e.tag == "p")
    assert [p.text() for p in ps] == ["ab", "d & e"]
    unclosed = parse_html('<div class="a"><div class="b">x</div>')
    assert unclosed.find(lambda e: e.has_class("a")).text() == "x"


def test_carousel_unstripped_and_missing_field():
    ok = parse("carousel", carousel_page([carousel_card(" Alpha  Motors ", " 1 Road "), carousel_card("B", "2")]))
    assert ok[0] == "ok"
    assert fields(ok[3], "card_pos", "name", "address", "phone") == [(0, " Alpha  Motors ", " 1 Road ", " 98 "),
                                                                      (1, "B", "2", " 98 ")]
    bad = parse("carousel", carousel_page([carousel_card("A", "1"), carousel_card("B")]))
    assert bad[0] == "missing_field" and bad[3] == []
    assert parse("carousel", '<section class="location-map-section"></section>')[0:1] == ("ok",)
    assert parse("carousel", "<div>maintenance</div>")[0] == "missing_container"
    assert parse("carousel", None)[0] == "fetch_failed"
    v1 = parse("carousel_v1", carousel_page([carousel_card("H", "1", title="h4")]))
    assert fields(v1[3], "name") == [("H",)]


def test_paged_defaults_and_next_link():
    card = ('<a class="dl-branch"><h3 class="branch-name"> N </h3>{addr}'
            '<span class="branch-wrap dl-call-click"> 1 </span></a>')
    html = ('<div class="dl-branch-container-box">' + card.format(addr='<div class="branch-info"> A </div>')
            + card.format(addr="") + '</div><ul><li class="page-next"><a class="Btn">Next</a></li></ul>')
    status, has_container, has_next, cards = parse("paged", html)
    assert (status, has_container, has_next) == ("ok", True, True)
    assert fields(cards, "name", "address", "phone") == [("N", "A", "1"), ("N", "", "1")]
    disabled = html.replace('class="Btn"', 'class="btn DISABLED"')
    assert parse("paged", disabled)[2] is False
    assert parse("paged", "<p>none</p>")[:3] == ("ok", False, False)


def test_complete_skips_incomplete_cards_and_fuses_nodes():
    good = ('<div class="store-info-box"><li class="outlet-name"> Alpha <b> Motors </b></li>'
            '<li class="outlet-address"> 1 Road </li><li class="outlet-phone">9</li></div>')
    partial = '<div class="store-info-box"><li class="outlet-name">B</li><li class="outlet-phone">9</li></div>'
    status, _, has_next, cards = parse("complete", partial + good + '<a>Next</a>')
    assert status == "ok" and has_next is True
    assert fields(cards, "card_pos", "name", "address") == [(1, "AlphaMotors", "1 Road")]
    assert parse("complete", good + "<a>next</a>")[2] is False


def test_strict_page_fails_on_any_missing_part():
    li = ('<li class="DealerLocator_dealer__sO4Kv"><p class="DealerLocator_dealer__Name__IFmch"> N{i} </p>'
          '{addr}</li>')
    addr = '<p class="DealerLocator_dealer__Address__TezsX"> A </p>'
    box = '<ol class="DealerLocator_dealerItems__BAUqC">{}</ol>'
    ok = parse("strict", box.format(li.format(i=1, addr=addr) + li.format(i=2, addr=addr)))
    assert fields(ok[3], "name", "address") == [("N1", "A"), ("N2", "A")]
    assert parse("strict", box.format(li.format(i=1, addr=addr) + li.format(i=2, addr="")))[0] == "missing_field"
    assert parse("strict", "<ol></ol>")[0] == "missing_container"


def test_banner_no_result_and_newlines():
    wrap = '<section class="dealershipNearYou"><div class="container">{}</div></section>'
    li = '<li><h3> A\nB </h3><div class="adressPopup">1\n Road</div><a class="mobNum">9\n9</a></li>'
    ok = parse("banner", wrap.format(li))
    assert fields(ok[3], "name", "address", "phone") == [(" AB ", "1 Road", "99")]
    banner = parse("banner", wrap.format("<p>No result found.</p>" + li))
    assert fields(banner[3], "card_pos", "name", "address", "phone") == [(0, "", "", "")]
    assert parse("banner", wrap.format("<li><h3>A</h3></li>"))[0] == "missing_field"
    assert parse("banner", wrap.format(""))[3] == []


def test_nested_every_descendant_div():
    html = ('<div class="slick-track"><div class="slide"><div class="card">'
            '<div class="experince-center-name"> N </div><div class="experince-center-address"> A </div>'
            '</div></div></div>')
    status, _, _, cards = parse("nested", html)
    assert fields(cards, "name", "address") == [("N", "A"), ("N", "A"), ("", ""), ("", "")]
    assert parse("nested", "<div>x</div>")[0] == "missing_container"
    in_script = '<script>var t = \'<div class="slick-track"></div>\';</script>'
    assert parse("nested", in_script)[0] == "missing_container"


def multiline_card(heading, ps, tel=True):
    lines = "".join(f"<p>{p}</p>" for p in ps)
    links = ('<a href="tel:1"> 98 </a>' if tel else "") + '<a href="mailto:x"> m@x.in </a>'
    return (f'<div class="re-storelist-items"><div class="store-name"><h2>{heading}</h2></div>'
            f'<div class="re-storelist-addr">{lines}{links}</div></div>')


def test_multiline_fields_and_failures():
    box = '<div id="dealer-list">{}</div>'
    card = multiline_card(" Alpha <span>New</span>", ["12  MG Road,,", "Camp,", "Pune 411001", "ignored"])
    status, _, _, cards = parse("multiline", box.format(card))
    assert fields(cards, "name", "address", "phone", "email") == [("Alpha", "12 MG Road, Camp, Pune 411001",
                                                                    "98", "m@x.in")]
    blank_line = multiline_card("<b>A</b> B", ["A", "", "C"])
    assert fields(parse("multiline", box.format(blank_line))[3], "name", "address") == [("AB", "A, , C")]
    assert parse("multiline", box.format(multiline_card("A", ["1", "2"])))[0] == "missing_field"
    assert parse("multiline", box.format(multiline_card("A", ["1", "2", "3"], tel=False)))[0] == "missing_field"
    badge_first = multiline_card("<span>New</span> A", ["1", "2", "3"])
    assert parse("multiline", box.format(badge_first))[0] == "missing_field"
    assert parse("multiline", box.format(""))[:1] == ("ok",)


def test_optional_keeps_blank_cards():
    card = ('<div class="latlong-leaflet-autocomplete-datalist"><div class="storeName"> N </div>'
            '<p class="x-storeaddress-y"> A </p></div>')
    html = ('<section class="latlong-leaflet-autocomplete-list">' + card
            + '<div class="latlong-leaflet-autocomplete-datalist"></div></section>')
    cards = parse("optional", html)[3]
    assert fields(cards, "name", "address", "phone", "mail") == [("N", "A", "", ""), ("", "", "", "")]
    assert parse("optional", "<p></p>")[:1] == ("ok",) and parse("optional", "<p></p>")[3] == []


def test_icon_first_block_and_siblings():
    block = ('<div class="dealers-info-content"><h4> {n} </h4><i class="fa-regular fa-map"></i> {a} '
             '<i class="fa-solid fa-mobile-screen"></i>{p}</div>')
    one = ('<div class="slick-list draggable">' + block.format(n="N1", a="Addr", p="<b> 9 </b>")
           + block.format(n="N2", a="X", p="Y") + "</div>")
    no_sibling = ('<div class="slick-list draggable"><div class="dealers-info-content"><h4>N3</h4>'
                  '<i class="fa-regular fa-map"></i></div></div>')
    wrong_order = '<div class="draggable slick-list">' + block.format(n="N4", a="A", p="P") + "</div>"
    no_h4 = '<div class="slick-list draggable"><div class="dealers-info-content"></div></div>'
    cards = parse("icon", one + no_sibling + wrong_order + no_h4 + one)[3]
    assert fields(cards, "card_pos", "name", "address", "phone") == [(0, "N1", "Addr", "9"), (3, "N1", "Addr", "9")]


def test_seed_pages():
    items = read_city_list('<ul id="all_cityname"><li> New\n Delhi </li><li></li><li>A</li></ul>')
    assert [(i["pos"], i["label"]) for i in items] == [(0, "New Delhi"), (1, ""), (2, "A")]
    menu, opts = read_menu('<select id="city"><option value="">-- City --</option>'
                           '<option value="p">  Pune &amp; Co </option><option>X</option></select>')
    assert menu == "city"
    assert [(o["pos"], o["value"], o["label"]) for o in opts] == [(0, "", "-- City --"), (1, "p", "Pune & Co"),
                                                                  (2, "", "X")]
    tree = read_city_tree('<div class="o-em o-gf"><li class="o-m1 o-mo o-mO"><div> Goa (2) </div>'
                          '<ul><li>Panaji (1)</li><li>A (b (c) d)</li></ul></li></div>')
    assert tree == [{"state_pos": 0, "state": " Goa (2) ", "cities": ["Panaji (1)", "A (b (c) d)"]}]


def test_spark_extraction_matches_layout(spark):
    pages = [(1, carousel_page([carousel_card("A", "1"), carousel_card("B", "2")])),
             (2, carousel_page([carousel_card("A", "1"), carousel_card("B")])),
             (3, None), (4, "<p>down</p>")]
    df = spark.createDataFrame(pages, "capture_seq bigint, html string").repartition(3)
    parsed = extract.parse_pages(df, "carousel")
    status = {r["capture_seq"]: (r["status"], len(r["cards"])) for r in parsed.collect()}
    assert status == {1: ("ok", 2), 2: ("missing_field", 0), 3: ("fetch_failed", 0), 4: ("missing_container", 0)}
    cards = extract.extract_cards(df, "carousel").orderBy("capture_seq", "card_pos")
    assert [(r.capture_seq, r.card_pos, r.name) for r in cards.collect()] == [(1, 0, "A"), (1, 1, "B")]
    assert "html" not in parsed.columns
    assert cards.where(F.col("name") == "A").count() == 1


def test_other_list_and_menu_layouts():
    from outletlens.operators.layouts import read_list
    assert [i["label"] for i in read_list('<div class="gs_ta_results"><ul><li> A </li><li>B</li></ul></div>',
                                          "search_results")] == ["A", "B"]
    page = '<ul><li class="latlong-leaflet-autocomplete-li">Ward  1</li><li class="x">no</li></ul>'
    assert [i["label"] for i in read_list(page, "suggestions")] == ["Ward 1"]
    assert read_list("<p></p>", "search_results") == []
    picked = read_menu('<select id="a"><option>x</option></select><select id="city"><option value="1">C'
                       '</option></select>', "select", "city")
    assert picked == ("city", [{"pos": 0, "value": "1", "label": "C"}])
    listbox = read_menu('<ul role="listbox" id="st"><li data-value="">Select</li><li>skip</li>'
                        '<li data-value="g"> Goa </li></ul>', "listbox")
    assert listbox == ("st", [{"pos": 0, "value": "", "label": "Select"}, {"pos": 1, "value": "g", "label": "Goa"}])
    menu = read_menu('<div class="css-1nmdiq5-menu"><div class="x-option-1">A</div><div class="y">B</div></div>',
                     "menu")
    assert menu == (None, [{"pos": 0, "value": "", "label": "A"}])
    labelled = read_menu('<form><label>State</label><div class="dropdown"><div class="item"> Goa </div>'
                         '<div class="item active">x</div></div><label>City</label><div><div class="item">P'
                         '</div></div></form>', "labelled", "State")
    # every div sibling after the label counts, so the next widget's items follow
    assert labelled == ("State", [{"pos": 0, "value": "", "label": "Goa"}, {"pos": 1, "value": "", "label": "P"}])
    assert read_menu('<label> State </label><div><div class="item">Goa</div></div>', "labelled", "State") == (None, [])


def test_expand_places(spark):
    from outletlens.operators.seeds import expand_places
    seeds = spark.createDataFrame([(0, "S", 0, "C1"), (0, "S", 1, "C2")],
                                  "state_pos int, state string, city_pos int, city string")
    places = spark.createDataFrame([("C1", 0, "Ward 1"), ("C1", 1, "Ward 2")],
                                   "city string, place_pos int, place string")
    out = expand_places(seeds, places).orderBy("state_pos", "city_pos", "place_pos")
    assert [(r.city, r.place) for r in out.collect()] == [("C1", "Ward 1"), ("C1", "Ward 2")]


def test_record_order_has_no_limit_of_cards(spark):
    from outletlens.operators.extract import record_seq
    places = [(1, 0), (1, 1 << 20), (1, (1 << 31) - 1), (2, 0), ((1 << 63) - 1, 5)]
    df = spark.createDataFrame(places[::-1], "capture_seq long, card_pos int").withColumn("seq", record_seq())
    assert [(r.capture_seq, r.card_pos) for r in df.orderBy("seq").collect()] == places
    assert df.select("seq").distinct().count() == len(places)
