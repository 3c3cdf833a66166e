"""Planning what to search, against plain Python over whole datasets and small made-up tables."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from outletlens.functions.markup import parse_html
from outletlens.operators import layouts, seeds, states
from outletlens.operators.cover import greedy_cover
from outletlens.operators.ordering import numbered
from outletlens.plans import jobs
from outletlens.session import Workspace, output_path

D = dt.date(2026, 1, 5)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def read(spark, root, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()]


def greedy(finds):
    """``(search, gain)`` one after the other."""
    left, steps = {s: set(items) for s, items in finds.items()}, []
    while any(left.values()):
        best = min(left, key=lambda s: (-len(left[s]), s))
        found = set(left.pop(best))
        steps.append((best, len(found)))
        left = {s: items - found for s, items in left.items()}
    return steps


def test_search_cover_is_the_greedy_one(spark, root):
    finds = defaultdict(lambda: defaultdict(set))
    for source, state, city, name, address in read(spark, root, "dealer_sightings", "source", "search_state", "search_city", "name", "address"):
        if name:
            finds[source][state, city].add((name, address))
    want = set()
    for source, own in finds.items():
        whole, found = len(set().union(*own.values())), 0
        for step, (search, gain) in enumerate(greedy(own), 1):
            found += gain
            want.add((source, step, *search, gain, found / whole))
    assert {tuple(r) for r in jobs.search_cover_plan(spark, root).collect()} == want


def test_cover_takes_few_rounds_and_settles_ties(spark):
    # made up: 60 searches that each find three items of their own, and a chain in which neighbours share one
    finds = {f"own{k:02}": {f"{k}-{i}" for i in range(3)} for k in range(60)} | {f"chain{k}": {f"c{k}", f"c{k + 1}"} for k in range(6)}
    work = Workspace(spark, "cover-test")
    rows = [("x", s, i) for s, items in finds.items() for i in items] * 2
    got = greedy_cover(spark.createDataFrame(rows, "source string, search string, item string"), "source", "search", "item", work)
    assert [(r.search, r.gain) for r in got.orderBy("step").collect()] == greedy(finds)
    assert sum(name.startswith("taken") for name in work.written) <= 6
    assert greedy_cover(spark.createDataFrame([], "source string, search string, item string"), "source", "search", "item",
                        Workspace(spark, "cover-empty")).count() == 0


def named(address, terms):
    """Every term in an address as a whole phrase, by priority."""
    return list(dict.fromkeys(t for _, t in sorted(terms) if re.search(rf"(?<!\w){re.escape(t)}(?!\w)", address, re.I)))


def test_conflicts_with_the_searched_state(spark, root):
    terms = [(p, t) for p, t in read(spark, root, "state_terms", "priority", "term") if t]
    group = ["source", "run_date", "search_state", "search_city", "name", "address"]
    want = {}
    for row, n in Counter(r for r in read(spark, root, "dealer_sightings", *group) if r[4]).items():
        found = named(row[5] or "", terms)
        if found and (row[2] or "").strip().lower() not in [t.strip().lower() for t in found]:
            want[row] = (found, n)
    got = {tuple(r)[:6]: (r.named_states, r.sightings) for r in jobs.searched_state_conflicts(spark, root).collect()}
    assert got == want and got


@pytest.mark.parametrize("size", [10, 5000])
def test_all_terms_with_small_and_large_vocabularies(spark, size):
    # made-up terms, some inside others
    terms = [(k, f"Land {k}") for k in range(size)] + [(size, "Land"), (size + 1, "Old Land 7"), (size + 2, "land 3")]
    addresses = ["Road 1, LAND 7, Land 3", "old land 7", "Landed 5", "", "Land 12; land 1"]
    got = states.all_terms(spark.createDataFrame([(a,) for a in addresses * 2], "address string"),
                           spark.createDataFrame(terms, "priority int, term string"))
    assert {r.address: r.named_states for r in got.collect()} == {a: named(a, terms) for a in addresses if named(a, terms)}


def test_rows_are_numbered_over_all_ranges(spark):
    rows = [(k % 3, (k * 7919) % 5000, "x") for k in range(5000)]
    df = spark.createDataFrame(rows, "run int, place int, _note string").repartition(7)
    got = numbered(df, "run", ["place"], "n", Workspace(spark, "numbers")).collect()
    for run in range(3):
        own = sorted((r.place, r.n) for r in got if r.run == run)
        assert [n for _, n in own] == list(range(1, len(own) + 1))


def plan(pages, visits):
    """The plan and the silent cities, page by page."""
    runs, silent = {}, set()
    done = {(run, place) for run, place, ok in visits if ok}
    squeeze = lambda text: re.sub(r"\s+", " ", text).strip()
    for run in {p[1] for p in pages}:
        own = [p for p in pages if p[1] == run and p[6] is not None]
        top = max((p for p in own if p[2] == "directory"), default=None)
        cities = defaultdict(list)
        for state in layouts.read_city_tree(top[6]) if top else []:
            cities[state["state"]] = [re.sub(r"\([^)]*\)", "", c) for c in state["cities"]]
        lists = {}
        for seq, _, kind, state, city, attempt, html in sorted(own, key=lambda p: (p[5], p[0])):
            if kind == "suggestions" and attempt <= 2:
                found = [li.text() for li in parse_html(html).find_all(layouts.tag_class(None, "latlong-leaflet-autocomplete-li"))]
                if found:
                    lists.setdefault((state, city), found)
        runs[run] = (cities, lists)
    return runs, done, squeeze


def test_place_plan_on_made_up_pages(spark, tmp_path):
    # made-up lists: a second attempt, a place offered twice, a finished and a blank one, a city without suggestions
    tree = spark.createDataFrame([(D, 0, "S", 0, "A"), (D, 0, "S", 1, "B"), (D, 1, "T", 0, "C")],
                                 "run_date date, state_pos int, state string, city_pos int, city string")
    offered = [("S", "A", 2, 9, 0, "late"), ("S", "A", 1, 5, 0, " Bus \n stand"), ("S", "A", 1, 5, 1, "Fort"), ("S", "B", 1, 6, 0, "Bus stand"),
               ("S", "B", 1, 6, 1, "bus stand"), ("S", "B", 1, 6, 2, "  "), ("S", "B", 1, 6, 3, "Mill")]
    suggestions = spark.createDataFrame([(D, *r) for r in offered], "run_date date, state string, city string, attempt int, page_seq long, place_pos int, place string")
    left, silent = seeds.places_to_search(tree, suggestions, spark.createDataFrame([(D, "Fort")], "run_date date, place string"))
    assert sorted((r.place, r.city) for r in left.collect()) == [("Bus stand", "A"), ("Mill", "B"), ("bus stand", "B")]
    assert [r.city for r in silent.collect()] == ["C"]


def test_place_plan_covers_each_open_place_once(spark, root):
    pages = read(spark, root, "seed_captures", "page_seq", "run_date", "page_kind", "state", "city", "attempt", "html")
    runs, done, squeeze = plan(pages, read(spark, root, "place_visits", "run_date", "place", "ok"))
    got = defaultdict(list)
    for r in jobs.place_search_plan(spark, root).orderBy("run_date", "search_order").collect():
        got[r.run_date].append((r.search_order, r.state, r.city, r.place))
    offered = {run: {squeeze(p) for found in lists.values() for p in found} - {""} for run, (_, lists) in runs.items()}
    for run, rows in got.items():
        places = [r[3] for r in rows]
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len(set(places)) == len(places)
        assert set(places) <= offered[run] and not {(run, p) for p in places} & done
        cities, lists = runs[run]
        for _, state, city, place in rows:
            assert place in {squeeze(p) for p in lists[state, city]}
        order = [list(cities).index(state) for _, state, _, _ in rows]
        assert order == sorted(order)
        reachable = {squeeze(p) for (state, city), found in lists.items() if city in {c.strip() for c in cities.get(state, [])} for p in found}
        assert {p for p in reachable if p and (run, p) not in done} == set(places)
    silent = spark.read.parquet(output_path(spark, root, "unsuggested_cities"))
    assert silent.where(F.col("city").isNull()).count() == 0


def test_items_found_alike_go_through_the_rounds_once(spark):
    rows = [("S", search, f"{found}{k}") for found in ("a", "ab", "b") for search in found for k in range(100)]
    work = Workspace(spark, "cover-alike")
    got = greedy_cover(spark.createDataFrame(rows, "source string, search string, item string"), "source", "search", "item", work)
    assert [(r.search, r.gain, r.found, r["items"]) for r in got.orderBy("step").collect()] == [("a", 200, 200, 300), ("b", 100, 300, 300)]
    assert spark.read.parquet(f"{work.root}/alike").count() == 3
