"""Capture selection and state resolution on small hand-built tables (names, places and
replies are made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from outletlens.operators import attempts, dedup, geocode

D = dt.date(2026, 1, 5)


def test_first_successful_attempt(spark):
    pages = spark.createDataFrame([
        (1, 1, True), (1, 2, False), (1, 3, False),      # fail, ok, ok -> 2
        (2, 1, True), (2, 2, True), (2, 3, False),       # limit 2 -> exhausted
        (3, 1, False),
    ], "seed_id long, attempt int, failed boolean")
    out = {r.seed_id: (r.kept_attempt, r.attempts_seen)
           for r in attempts.first_successful_attempt(pages, ["seed_id"], F.col("failed"),
                                                      F.when(F.col("seed_id") == 2, 2).otherwise(3)).collect()}
    assert out == {1: (2, 3), 2: (None, 2), 3: (1, 1)}
    kept = attempts.keep_first_successful(pages, ["seed_id"], F.col("failed"), 3)
    assert sorted((r.seed_id, r.attempt) for r in kept.collect()) == [(1, 2), (2, 3), (3, 1)]


def test_pages_until_last(spark):
    pages = spark.createDataFrame([(7, 1, False), (7, 2, True), (7, 3, False), (8, 1, False), (8, 2, False)],
                                  "seed_id long, page_no int, has_next_missing boolean")
    kept = attempts.pages_until_last(pages, ["seed_id"], F.col("has_next_missing"))
    assert sorted((r.seed_id, r.page_no) for r in kept.collect()) == [(7, 1), (7, 2), (8, 1), (8, 2)]


def test_claim_places(spark):
    visits = spark.createDataFrame([
        (D, "Ward 1", 1, "S", "A", False), (D, "Ward 1", 2, "S", "B", True), (D, "Ward 1", 3, "S", "C", True),
        (D, "Ward 2", 4, "S", "A", False),
    ], "run_date date, place string, visit_seq long, state string, city string, ok boolean")
    out = [tuple(r) for r in attempts.claim_places(visits).collect()]
    assert out == [(D, "Ward 1", 2, "S", "B", 3)]


def _reply(state):
    return json.dumps([{"place_id": 1, "address": {"country_code": "in", "state": state}}])


def test_state_cascade_stages(spark):
    # Made-up records: row 1 has a blank name, row 6 repeats row 3.
    rows = spark.createDataFrame([
        (1, "", "Road, Bihar", "Alpha"), (2, "A", "Market", "Alpha"), (3, "B", "Beach, GOA", "Alpha"),
        (4, "C", "Fort, Punjab", "Alpha"), (5, "D", "Mall, Punjab", "Alpha"), (6, "B", "Beach, GOA", "Alpha"),
        (7, "E", "Lane 751001", "Beta"), (8, "F", "Lane 751001", "Gamma"), (9, "G", "Lane", "Gamma"),
    ], "seq long, name string, address string, city string").withColumn("run_date", F.lit(D))
    terms = spark.createDataFrame([(i + 1, t) for i, t in enumerate(
        ["Assam", "Bihar", "Goa", "Kerala", "Odisha", "Punjab"])], "priority int, term string")
    replies = spark.createDataFrame([
        (1, "Beta, India", 200, _reply("Kerala")), (2, "751001", 200, _reply("Odisha")),
        (3, "Alpha, India", 200, _reply("Assam")),
    ], "response_seq long, query string, http_status int, body string")
    clean = dedup.drop_blank_names(dedup.distinct_rows(rows, ["run_date", "name", "address", "city"], copies=None))
    out = geocode.geocode_cascade(clean, terms, geocode.decode_geocoder_replies(replies), group=["run_date"],
                                  city="city")
    got = {r.seq: (r.state, r.stage) for r in out.collect()}
    assert got == {2: ("Goa", "same_city"), 3: ("Goa", "address"), 4: ("Punjab", "address"),
                   5: ("Punjab", "address"), 7: ("Kerala", "city_lookup"), 8: ("Odisha", "pin_lookup"),
                   9: ("Unknown", "unknown")}


def test_gazetteer_first_reply_first_hit(spark):
    hit = {"country_code": "in", "state": "S", "state_district": "D", "county": "C"}
    replies = spark.createDataFrame([
        (1, "all", 200, json.dumps([{"address": hit}])),
        (2, "state only", 200, json.dumps([{"address": {"country_code": "in", "state": "S"}}])),
        (3, "foreign first", 200, json.dumps([{"address": {"country_code": "np"}}, {"address": hit}])),
        (4, "empty", 200, "[]"), (5, "throttled", 429, json.dumps([{"address": hit}])),
        (6, "broken", 200, '[{"address": '), (7, "no address", 200, "[{}]"),
        (8, "later", 500, None), (9, "later", 200, json.dumps([{"address": hit}])),
        (10, "upper", 200, json.dumps([{"address": {**hit, "country_code": "IN"}}])),
    ], "response_seq long, query string, http_status int, body string")
    got = {r.query: (r.city, r.district, r.state) for r in geocode.decode_geocoder_replies(replies).collect()}
    unknown = ("Unknown",) * 3
    assert got == {"all": ("C", "D", "S"), "state only": ("Unknown", "Unknown", "S"), "foreign first": unknown,
                   "empty": unknown, "throttled": unknown, "broken": unknown, "no address": unknown,
                   "later": unknown, "upper": unknown}


def test_lookup_keeps_row_count_and_missing_pin(spark):
    gaz = spark.createDataFrame([("411001, India", "C", "D", "S"), ("411001, India", "C", "D", "S")],
                                "query string, city string, district string, state string").distinct()
    rows = spark.createDataFrame([(1, "Pune 411001"), (2, None), (3, "No pin")], "seq long, address string")
    out = {r.seq: (r.lookup_key, r.state) for r in geocode.geocode_state(rows, gaz).collect()}
    assert out == {1: ("411001, India", "S"), 2: (None, "Unknown"), 3: ("No pin, India", "Unknown")}
