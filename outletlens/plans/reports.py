"""Per-run reports over captures, replies and resolved records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.operators.attempts import attempt_limit, first_successful_attempt
from outletlens.operators.extract import parse_pages_any
from outletlens.operators.geocode import is_json_array, reply_ok
from outletlens.operators.layouts import FETCH_FAILED, OK

SEARCH = ["source", "run_date", "seed_id"]


def capture_status(captures: DataFrame) -> DataFrame:
    """Per dealer page: extraction ``status``, number of ``cards`` it yields and ``has_next``
    (paged and complete profiles only). All profiles are parsed in one pass."""
    pages = captures.where(F.col("page_kind") == "dealers").select("capture_seq", "source", "run_date",
                                                                      "seed_id", "attempt", "state", "html")
    parsed = parse_pages_any(pages)
    ok = F.col("status") == "ok"
    pager = F.col("source").isin("paged", "complete") & (F.col("status") != "fetch_failed")
    return parsed.select("capture_seq", "source", "run_date", "seed_id", "attempt", "state", "status",
                         F.when(ok, F.size("cards")).otherwise(F.lit(0)).cast("int").alias("cards"),
                         F.when(pager, F.coalesce(F.col("has_next"), F.lit(False))).alias("has_next"))


def search_attempts(captures: DataFrame) -> DataFrame:
    """Per search: kept attempt (no page without HTML, within the profile's limit), attempts
    seen within the limit and the highest attempt seen."""
    pages = captures.where(F.col("page_kind") == "dealers").select(*SEARCH, "attempt", "html")
    return first_successful_attempt(pages, SEARCH, F.col("html").isNull(), attempt_limit())


def run_summary(captures: DataFrame) -> DataFrame:
    """Pages are parsed once and counted per attempt, then per search, then per run."""
    status = capture_status(captures)
    attempts = status.groupBy(*SEARCH, "attempt").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("status") != OK).alias("failed"),
        F.bool_or(F.col("status") == FETCH_FAILED).alias("lost"),
        F.sum("cards").alias("cards"),
        F.collect_set("state").alias("states"))
    good = (F.col("attempt") <= attempt_limit()) & ~F.col("lost")
    searches = attempts.groupBy(*SEARCH).agg(
        *[F.sum(c).alias(c) for c in ("captures", "failed", "cards")],
        F.coalesce(F.bool_or(good), F.lit(False)).alias("kept"),
        F.array_distinct(F.flatten(F.collect_set("states"))).alias("states"))
    return searches.groupBy("source", "run_date").agg(
        F.sum("captures").alias("captures"), F.sum("failed").alias("failed"), F.count("seed_id").alias("searches"),
        F.count_if(~F.col("kept")).alias("exhausted"), F.sum("cards").alias("cards"),
        F.size(F.array_distinct(F.flatten(F.collect_set("states")))).cast("bigint").alias("states_visited"))


def resume_pending_seeds(captures: DataFrame) -> DataFrame:
    """Searches with no successful attempt yet and attempts left, with the next attempt."""
    attempts = search_attempts(captures)
    cities = (captures.where(F.col("page_kind") == "dealers").groupBy(*SEARCH)
              .agg(F.min_by("city", "capture_seq").alias("city")))
    pending = attempts.where(F.col("kept_attempt").isNull() & (F.col("attempts_seen") < attempt_limit()))
    return pending.join(cities, SEARCH).select(*SEARCH, "city", (F.col("max_attempt") + 1).alias("next_attempt"))


def crawl_health(captures: DataFrame) -> DataFrame:
    late = F.to_date("fetched_at") > F.date_add("run_date", 1)
    return captures.groupBy("source", "run_date", "page_kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("html").isNull()).alias("null_html"),
        F.count_if(F.col("http_status").isNull() | (F.col("http_status") >= 400)).alias("http_errors"),
        F.count_distinct(F.when(F.col("attempt") > 1, F.col("seed_id"))).alias("retried_searches"),
        F.count_if(late).alias("late_pages"))


def reply_health(replies: DataFrame) -> DataFrame:
    q = F.col("query")
    kind = (F.when(q.rlike(r"^\p{Nd}{6}, India\z"), F.lit("pin"))
            .when(q.rlike(r"^\p{Nd}{6}\z"), F.lit("bare_pin")).otherwise(F.lit("text")))
    hits = F.from_json(F.col("body"), "array<struct<address:struct<country_code:string>>>")
    code = F.get(hits, 0).getField("address").getField("country_code")
    outcome = (F.when(~reply_ok(F.col("http_status")), F.lit("error"))
               .when(~is_json_array(F.col("body")) | hits.isNull(), F.lit("invalid"))
               .when(F.size(hits) == 0, F.lit("empty"))
               .when(~F.coalesce(code == F.lit("in"), F.lit(False)), F.lit("foreign"))
               .otherwise(F.lit("resolved")))
    return (replies.select(kind.alias("kind"), outcome.alias("outcome"), "query")
            .groupBy("kind", "outcome")
            .agg(F.count(F.lit(1)).alias("replies"), F.count_distinct("query").alias("queries")))


#: Addresses longer than this many characters are counted as suspect (pasted pages, joined cards).
LONG_ADDRESS = 300


def record_quality(sightings: DataFrame, long_address: int = LONG_ADDRESS) -> DataFrame:
    """Per source and run: how usable the raw dealer records are before cleaning.

    ``rows``; ``blank_names`` (null or ''); ``with_pin`` (address holds a postal code);
    ``with_phone`` (phone has at least ten digits); ``with_email`` (email holds '@');
    ``long_addresses`` (longer than ``long_address`` characters) and ``search_cities``
    (distinct searched cities). One aggregate with map-side combining."""
    from outletlens.functions.text import extract_postal_code

    digits = F.length(F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), r"[^0-9]", ""))
    return sightings.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("blank_names"),
        F.count_if(extract_postal_code(F.col("address")).isNotNull()).alias("with_pin"),
        F.count_if(digits >= 10).alias("with_phone"),
        F.count_if(F.coalesce(F.col("email").contains("@"), F.lit(False))).alias("with_email"),
        F.count_if(F.length("address") > long_address).alias("long_addresses"),
        F.count_distinct("search_city").alias("search_cities"))


def unsearched_seeds(seeds: DataFrame, captures: DataFrame) -> DataFrame:
    """Seeds (``source, run_date, state_pos, state, city_pos, city``) that no captured dealer
    page of the same profile and run searched. State and city are compared trimmed of Unicode
    whitespace and lower-cased, as dropdown labels carry spacing and case noise. Seeds and
    searches meet in one anti join on normalised keys, so neither side is collected."""
    from outletlens.functions.text import strip_text

    def key(c):
        return F.lower(strip_text(F.col(c)))

    searched = (captures.where(F.col("page_kind") == "dealers")
                .select("source", "run_date", key("state").alias("_state"), key("city").alias("_city"))
                .distinct())
    keyed = seeds.withColumn("_state", key("state")).withColumn("_city", key("city"))
    return (keyed.join(searched, ["source", "run_date", "_state", "_city"], "left_anti")
            .select("source", "run_date", "state_pos", "state", "city_pos", "city"))


def market_coverage(exports: DataFrame) -> DataFrame:
    """Per city and profile: its current dealers (those of its latest run) and those of all rivals.

    Each city has a row for every profile, with 0 dealers where it has none. The profiles, one
    short row each, are read once to know them all."""
    from outletlens.functions.text import strip_text

    latest = exports.where("source is not null").groupBy("source").agg(F.max("run_date").alias("run_date"))
    sources = sorted(r["source"] for r in latest.collect())
    place = {c: F.lower(strip_text(F.col(c))) for c in ("state", "city")}
    current = exports.join(latest, ["source", "run_date"]).select(
        "source", F.struct("showroom_name", "address").alias("dealer"), *[p.alias(c) for c, p in place.items()])
    known = current.where(~F.col("state").isin("", "unknown") & ~F.col("city").isin("", "unknown"))
    counts = known.groupBy("state", "city", "source").agg(F.count_distinct("dealer").alias("dealers"))
    cities = counts.groupBy("state", "city").agg(
        F.sum("dealers").alias("all"), F.map_from_entries(F.collect_list(F.struct("source", "dealers"))).alias("own"))
    every = cities.select("*", F.explode(F.array(*map(F.lit, sources)).cast("array<string>")).alias("source"))
    dealers = F.coalesce(F.try_element_at("own", F.col("source")), F.lit(0))
    return every.select("state", "city", "source", dealers.alias("dealers"), (F.col("all") - dealers).alias("rivals"))
