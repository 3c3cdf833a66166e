"""Entry points that read a dataset folder and return one result table each.

Every function takes ``(spark, root)``: ``root`` is a folder of Parquet tables named
``{table}.parquet``. They compose the operators of this package and return lazy
DataFrames; nothing is collected. Writers (CSV exports, partitioned captures, master
tables) are separate calls so a job can be inspected before it writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions import text as T
from outletlens.operators import analytics, attempts, dedup, extract, geocode, history, repair, seeds, states
from outletlens.plans import directories as D
from outletlens.plans import profiles, reports
from outletlens.sources import captures as C
from outletlens.sources import seed_csv
from outletlens.sources import tables as tb
from outletlens.operators.cover import greedy_cover
from outletlens.operators.ordering import numbered
from outletlens.session import Workspace, checkpoint_root, output_path, scratch_path
from outletlens.sinks import csv as sink
from outletlens.sinks import intake, manifest
from outletlens.streaming import claims, feeds

DEALER_PAGE = ["capture_seq", "source", "run_date", "seed_id", "state", "city", "place", "outlet_type",
               "attempt", "page_no", "html"]
SIGHTING = ["seq", "source", "run_date", "attempt", "seed_id", "search_state", "search_city",
            "name", "address", "phone", "email"]


def _captures(spark, root):
    return tb.page_captures(spark, root)


def _sightings(spark, root, columns=None):
    return tb.dealer_sightings(spark, root, columns or SIGHTING)


def _gazetteer(spark, root):
    return geocode.decode_geocoder_replies(tb.geocoder_replies(spark, root))


# directories -------------------------------------------------------------------------------
# Each job writes its dated files and its reports, and returns the directory of all runs.

def _published(spark, root, plan, *sources) -> DataFrame:
    """The directory that ``plan`` makes of the pages of ``sources``, after writing its files and reports.

    They go to the ``directories`` output, in a folder of the first source. Pages are parsed once for all of it."""
    pages = tb.read_table(spark, root, "page_captures").where(F.col("source").isin(*sources) & (F.col("page_kind") == "dealers"))
    parsed = extract.parse_once(tb.spread(pages.select("page_kind", *D.PAGE_COLUMNS)), Workspace(spark, f"directory-{sources[0]}"))
    run = plan(parsed)
    D.publish(run, parsed, output_path(spark, root, f"directories/{sources[0]}"))
    return run.table()


def directory_inferred_state(spark: SparkSession, root: str) -> DataFrame:
    """Dealer directory of the nested-card profile per run: first good attempt per search, first of
    equal rows, no blank names, state from the address, then the city's first resolved row, then
    stored replies for the city and the bare postal code."""
    terms, replies = tb.state_terms(spark, root), tb.geocoder_replies(spark, root)
    return _published(spark, root, lambda pages: D.directory_inferred_state(pages, terms, replies), "nested")


def directory_geocoded_state(spark: SparkSession, root: str) -> DataFrame:
    """Dealer directory of the carousel profile per run, located by one stored lookup on the postal
    code (else the address); rows carry no search context."""
    replies = tb.geocoder_replies(spark, root)
    return _published(spark, root, lambda pages: D.directory_geocoded_state(pages, replies), "carousel")


def directory_geocoded_admin_areas(spark: SparkSession, root: str) -> DataFrame:
    """Directories of the carousel_v1 and sharded optional profiles with city, district and state
    from one stored lookup per row; shards form one directory."""
    replies = tb.geocoder_replies(spark, root)
    return _published(spark, root, lambda pages: D.directory_geocoded_admin_areas(pages, replies), "carousel_v1", "optional_shard")


def directory_paged_context(spark: SparkSession, root: str) -> DataFrame:
    """Every dealer card of every result page up to the last, first attempts only, stamped with the
    searched city and state; repeats are kept."""
    return _published(spark, root, D.directory_paged_context, "paged")


def directory_complete_cards_context(spark: SparkSession, root: str) -> DataFrame:
    """Complete dealer cards (name, address and phone all present) from all result pages of each
    search's first fetched attempt, with the searched city and state; repeats kept."""
    return _published(spark, root, D.directory_complete_cards_context, "complete")


def directory_strict_context(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dealers of the strict profile; a page missing any part yields nothing and is listed
    as failed, other pages are unaffected."""
    return _published(spark, root, D.directory_strict_context, "strict")


def directory_banner_context(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dealers of the banner profile; a no-result banner stands for one blank row of the
    searched city."""
    return _published(spark, root, D.directory_banner_context, "banner")


def directory_multiline_context(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dealers of the multiline profile: names without badges, three-line addresses, phone
    and e-mail from their links."""
    return _published(spark, root, D.directory_multiline_context, "multiline")


def directory_claimed_places(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dealers of the autocomplete profile, each place owned by the first search that
    succeeded on it."""
    return _published(spark, root, D.directory_claimed_places, "optional")


def directory_sales_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales outlets of the icon profile, filtered by outlet type before any page is
    parsed."""
    return _published(spark, root, D.directory_sales_outlets, "icon")


# extraction --------------------------------------------------------------------------------

def _cards_of(spark, root, sources, columns, extra_context=()):
    frames = []
    for source in sources:
        pages = D.dealer_pages(_captures(spark, root), source)
        parsed = extract.parse_pages(pages, source)
        frames.append(extract.explode_cards(parsed, ["capture_seq", *extra_context]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*columns)


def extract_carousel_cards(spark, root):
    """Raw (untrimmed) dealer cards of the carousel profiles, numbered per page."""
    return _cards_of(spark, root, ["carousel", "carousel_v1"],
                     ["capture_seq", "card_pos", "name", "address", "email", "phone"])


def extract_paged_cards(spark, root):
    """Dealer cards of the paged profile, trimmed, with '' for a missing field."""
    return _cards_of(spark, root, ["paged"], ["capture_seq", "card_pos", "name", "address", "phone"])


def extract_complete_cards(spark, root):
    """Dealer cards of the complete profile that have name, address and phone."""
    return _cards_of(spark, root, ["complete"], ["capture_seq", "card_pos", "name", "address", "phone"])


def extract_strict_cards(spark, root):
    """Dealer cards of the strict profile; a page with any missing part gives none."""
    return _cards_of(spark, root, ["strict"], ["capture_seq", "card_pos", "name", "address"])


def extract_list_cards(spark, root):
    """Dealer cards of the banner profile with newlines removed, or one blank row for a no-result
    page."""
    return _cards_of(spark, root, ["banner"], ["capture_seq", "card_pos", "name", "address", "phone", "city"],
                     ["city"])


def extract_nested_cards(spark, root):
    """One row per descendant div of the nested profile's slider: wrappers repeat their child's
    values and leaves are blank."""
    return _cards_of(spark, root, ["nested"], ["capture_seq", "card_pos", "name", "address", "city"], ["city"])


def extract_multiline_cards(spark, root):
    """Dealer cards of the multiline profile: badge-free name, three-line address, linked phone and
    e-mail."""
    return _cards_of(spark, root, ["multiline"], ["capture_seq", "card_pos", "name", "address", "phone", "email"])


def extract_optional_cards(spark, root):
    """Dealer cards of the optional profiles, trimmed, '' for missing fields, blank cards kept."""
    return _cards_of(spark, root, ["optional", "optional_shard"],
                     ["capture_seq", "card_pos", "name", "address", "phone", "mail"])


def extract_icon_cards(spark, root):
    """Dealer cards of the icon profile: first detail block per list, address and phone read beside
    their icons."""
    return _cards_of(spark, root, ["icon"], ["capture_seq", "card_pos", "name", "address", "phone"])


def _kind_pages(spark, root, kind):
    cap = _captures(spark, root)
    return cap.where((F.col("page_kind") == kind) & F.col("html").isNotNull()).select("capture_seq", "html")


def extract_list_items(spark, root):
    """Ordered labels of captured city-list pages."""
    return extract.extract_list_items(_kind_pages(spark, root, "city_list"))


def extract_menu_options(spark, root):
    """Entries of the first dropdown of each captured menu page."""
    return extract.extract_menu_options(_kind_pages(spark, root, "menu"))


def extract_city_tree(spark, root):
    """State and city hierarchy of captured directory pages, city labels without count or region
    notes."""
    return seeds.city_tree(extract.extract_city_tree_raw(_kind_pages(spark, root, "directory")))


def capture_status(spark, root):
    """Per dealer page: extraction status, how many rows it yields and whether a usable Next link
    follows."""
    return reports.capture_status(_captures(spark, root)).select("capture_seq", "source", "status", "cards",
                                                                 "has_next")


# seeds and options -------------------------------------------------------------------------

OPTION_COLUMNS = ["option_id", "list_id", "source", "menu", "parent", "pos", "value", "label"]


def drop_placeholder_options(spark, root):
    """Dropdown entries without each profile's placeholders."""
    return seeds.drop_placeholder_options(tb.menu_options(spark, root)).select(*OPTION_COLUMNS)


def complete_option_lists(spark, root):
    """Dropdown lists accepted only when none of their labels is empty; the ids of the others are
    written to the ``rejected_lists`` output."""
    options = tb.menu_options(spark, root)
    seeds.rejected_option_lists(options).write.mode("overwrite").parquet(output_path(spark, root, "rejected_lists"))
    return seeds.complete_option_lists(options).select(*OPTION_COLUMNS)


def expand_seeds(spark, root):
    """Search seeds: each listed state with every city of its own list, in state then city order."""
    return seeds.expand_seeds(tb.menu_options(spark, root))


def group_children(spark, root):
    """Ordered city list per state of each captured directory page, repeats kept."""
    return seeds.group_children(extract_city_tree(spark, root))


def slice_states(spark, root):
    """Seeds of the states ranked 24 to 36 in each captured state list, with their cities."""
    return seeds.slice_states(group_children(spark, root))


def place_search_plan(spark, root):
    """The places each run still has to search, numbered in the order of its states, cities and suggestions. Cities
    without suggestions are written to the ``unsuggested_cities`` output."""
    work, captures = Workspace(spark, "place-plan"), tb.seed_captures(spark, root)
    pages = captures.where("html is not null")
    latest = pages.where("page_kind = 'directory'").groupBy("run_date").agg(F.max("capture_seq").alias("capture_seq"))
    listed = pages.join(latest.select("capture_seq"), "capture_seq", "left_semi")
    groups = seeds.group_children(seeds.city_tree(extract.extract_city_tree_raw(listed)))
    tree = work.save(groups.join(latest, "capture_seq").select(
        "run_date", "state_pos", "state", F.posexplode("cities").alias("city_pos", "city")), "tree")
    asked = pages.where("page_kind = 'suggestions' and attempt <= 2")
    labels = extract.extract_list_items(asked, "suggestions").withColumnsRenamed({"pos": "place_pos", "label": "place"})
    context = captures.select("capture_seq", "run_date", "state", "city", "attempt", F.col("capture_seq").alias("page_seq"))
    suggestions = work.save(labels.join(context, "capture_seq"), "suggestions")
    finished = tb.place_visits(spark, root).where("ok")
    left, silent = seeds.places_to_search(tree, suggestions, finished)
    silent.write.mode("overwrite").parquet(output_path(spark, root, "unsuggested_cities"))
    plan = numbered(left, "run_date", ["state_pos", "city_pos", "place_pos", "place"], "search_order", work)
    return plan.select("run_date", "search_order", "state", "city", "place")


def search_cover_plan(spark, root):
    """A short list of city searches per profile that together still find every known dealer, those that add
    most first."""
    s = dedup.drop_blank_names(_sightings(spark, root, ["source", "search_state", "search_city", "name", "address"]))
    finds = s.select("source", F.struct("search_state", "search_city").alias("search"), F.md5(F.to_json(F.struct("name", "address"))).alias("dealer"))
    plan = greedy_cover(finds, "source", "search", "dealer", Workspace(spark, "cover"))
    return plan.select("source", "step", "search.search_state", "search.search_city", F.col("gain").alias("new_dealers"),
                       (F.col("found") / F.col("items")).alias("found_share"))


def read_seed_csv(spark, root):
    """Seed cities parsed from the seed file's lines, spaces kept; malformed lines are written to
    the ``seed_quarantine`` output with the reason."""
    lines = tb.seed_csv_lines(spark, root)
    seed_csv.quarantined_seed_lines(lines).write.mode("overwrite").parquet(output_path(spark, root, "seed_quarantine"))
    return seed_csv.read_seed_csv(lines)


def build_search_keys(spark, root, run_date: dt.date = dt.date(2026, 1, 5)):
    """Search text, lower-case city key and file date text for each seed city."""
    seeds_df = seed_csv.read_seed_csv(tb.seed_csv_lines(spark, root))
    return seeds_df.select(
        "pos", T.search_text(F.col("name_of_city"), F.col("state_name")).alias("search_text"),
        F.lower(T.strip_text(F.col("name_of_city"))).alias("city_key"),
        T.run_date_text(F.lit(run_date)).alias("run_date_text"))


def seed_vocabulary_mismatch(spark, root):
    """Seed states whose spelling matches no vocabulary term, with how many seeds use them."""
    seeds_df = seed_csv.read_seed_csv(tb.seed_csv_lines(spark, root)).select(T.strip_text(F.col("state_name")).alias("state"))
    terms = tb.state_terms(spark, root).select(F.lower("term").alias("_t")).distinct()
    counted = seeds_df.groupBy("state").agg(F.count(F.lit(1)).alias("seeds"))
    return (counted.join(terms, F.lower(counted["state"]) == terms["_t"], "left_anti")
            .select("state", "seeds"))


# capture selection -------------------------------------------------------------------------

def first_successful_attempt(spark, root):
    """Per search, the earliest attempt within its profile's limit that lost no page; null marks an
    exhausted search."""
    return reports.search_attempts(_captures(spark, root)).select(
        "source", "run_date", "seed_id", "kept_attempt", "attempts_seen")


def pages_until_last(spark, root):
    """Result pages of each paged search attempt up to the first page without a usable Next link."""
    cap = _captures(spark, root).where(F.col("source").isin("paged", "complete")
                                       & (F.col("page_kind") == "dealers") & F.col("html").isNotNull())
    parsed = extract.parse_pages_any(cap.select("capture_seq", "source", "run_date", "seed_id", "attempt",
                                                "page_no", "html"))
    is_last = ~F.coalesce(F.col("has_next"), F.lit(False))
    kept = attempts.pages_until_last(parsed, ["source", "run_date", "seed_id", "attempt"], is_last)
    return kept.select("capture_seq", "seed_id", "attempt", "page_no", "is_last")


def claim_places(spark, root):
    """Per run, the owner of each autocomplete place: the first successful visit."""
    return attempts.claim_places(tb.place_visits(spark, root))


def resume_pending_seeds(spark, root):
    """Searches of a stopped crawl still to run: no successful attempt yet and attempts left."""
    return reports.resume_pending_seeds(_captures(spark, root))


def ingest_captures(spark, root):
    """Every captured page with whether it is usable and, if not, why. Usable pages and the
    quarantine are written to the ``captures`` output, each run in partitions of its own."""
    checked = C.ingest_captures(tb.read_table(spark, root, "page_captures"))
    C.write_ingested(checked, output_path(spark, root, "captures"))
    return checked.select("capture_seq", "source", "page_kind", "usable", "reason")


def intake_crawl_inputs(spark, root):
    """Take in pages, seed lines and dropdown lists: what is usable is written to the ``intake`` output, in one
    commit with the quarantine, and every rejected input is returned with its reason."""
    pages, lines, options = C.ingest_captures(tb.read_table(spark, root, "page_captures")), tb.seed_csv_lines(spark, root), tb.menu_options(spark, root)
    run = [F.lit(None).cast("string").alias("source"), F.lit(None).cast("date").alias("run_date")]
    seeds_read = seed_csv.read_seed_csv(lines).select("*", *run)
    bad_pages = pages.where(~F.col("usable")).select(F.lit("page").alias("input"), F.col("capture_seq").alias("id"), "source", "run_date", "reason")
    reason = F.when(F.col("reason") == "unclosed_quote", "open_quote").otherwise(F.col("reason"))
    bad_lines = seed_csv.quarantined_seed_lines(lines).select(F.lit("seed_line"), "line_no", *run, reason)
    first = options.groupBy("list_id").agg(F.min_by(F.struct("source", "run_date"), "option_id").alias("of"))
    bad_lists = seeds.rejected_option_lists(options).join(first, "list_id").select(
        F.lit("option_list"), "list_id", "of.source", "of.run_date", F.lit("blank_label"))
    rejected = bad_pages.union(bad_lines).union(bad_lists)
    out = output_path(spark, root, "intake")
    covered = pages.select("source", "run_date").union(options.select("source", "run_date")).union(spark.range(1).select(*run))
    intake.commit(spark, out, {"pages": pages.where("usable").drop("usable", "reason"), "seeds": seeds_read,
                               "options": seeds.complete_option_lists(options), "rejected": rejected}, covered)
    return intake.committed(spark, out, "rejected")


# records -----------------------------------------------------------------------------------

def distinct_sightings(spark, root):
    """Raw dealer records made distinct per profile and run, keeping the first seen and counting
    copies."""
    keys = ["source", "run_date", "name", "address", "phone", "email", "search_city", "search_state"]
    out = dedup.distinct_rows(_sightings(spark, root), keys)
    return out.select("seq", *keys, "copies")


def drop_blank_names(spark, root):
    """Raw dealer records whose name is neither null nor empty."""
    return dedup.drop_blank_names(_sightings(spark, root, ["seq", "source", "run_date", "name", "address",
                                                             "search_city"]))


def strip_text(spark, root):
    """Record fields trimmed of Unicode whitespace at both ends."""
    s = _sightings(spark, root, ["seq", "name", "address", "phone"])
    return s.select("seq", *[T.strip_text(F.col(c)).alias(c) for c in ("name", "address", "phone")])


def collapse_whitespace(spark, root):
    """Record addresses with whitespace runs collapsed, and with newlines deleted."""
    s = _sightings(spark, root, ["seq", "address"])
    return s.select("seq", T.collapse_whitespace(F.col("address")).alias("address"),
                    T.remove_newlines(F.col("address")).alias("remove_newlines"))


def extract_postal_code(spark, root):
    """The six-digit postal code in each record's address, if any."""
    s = _sightings(spark, root, ["seq", "address"])
    return s.select("seq", T.extract_postal_code(F.col("address")).alias("pin"))


def match_state_terms(spark, root):
    """Each record's state from its address: the highest-priority vocabulary term found as a whole
    phrase."""
    s = _sightings(spark, root, ["seq", "address"])
    return states.match_state_terms(s, tb.state_terms(spark, root)).select("seq", "address", "state")


def first_known_state_by_city(spark, root):
    """Per searched city and run, the state of its first record whose address names one."""
    s = _sightings(spark, root, ["seq", "source", "run_date", "search_city", "address"])
    terms = tb.state_terms(spark, root)
    term_list = states.load_terms(terms)
    rank = "_rank" if term_list is not None else None
    matched = states.match_state_terms(s, terms, rank=rank, term_list=term_list)
    return states.first_known_state(matched, ["source", "run_date", "search_city"], rank=rank, term_list=term_list)


def fill_state_from_city(spark, root):
    """Each record's state from its address, else from its city's first resolved record."""
    s = _sightings(spark, root, ["seq", "source", "run_date", "search_city", "address"])
    matched = states.match_state_terms(s, tb.state_terms(spark, root))
    firsts = states.first_known_state(matched, ["source", "run_date", "search_city"])
    filled = states.fill_from_group(matched, firsts, ["source", "run_date", "search_city"])
    return filled.select("seq", "search_city", "state", "filled")


def decode_geocoder_replies(spark, root):
    """Gazetteer of stored geocoder replies: per query, city, district and state of the first
    reply's first hit."""
    return _gazetteer(spark, root)


def geocode_state(spark, root):
    """Each record's state from one stored lookup keyed by its postal code, else its address."""
    s = _sightings(spark, root, ["seq", "address"])
    return geocode.geocode_state(s, _gazetteer(spark, root)).select("seq", "lookup_key", "state")


def geocode_admin_areas(spark, root):
    """Each record's city, district and state from one stored lookup keyed by its postal code, else
    its address."""
    s = _sightings(spark, root, ["seq", "address"])
    return geocode.geocode_admin_areas(s, _gazetteer(spark, root)).select(
        "seq", "lookup_key", "city", "district", "state")


def cascade_rows(spark, root) -> DataFrame:
    """Distinct non-blank records with their resolved ``state`` and deciding ``stage``."""
    keys = ["source", "run_date", "name", "address", "phone", "email", "search_city", "search_state"]
    rows = dedup.drop_blank_names(dedup.distinct_rows(_sightings(spark, root), keys))
    return geocode.geocode_cascade(rows, tb.state_terms(spark, root), _gazetteer(spark, root),
                                   group=["source", "run_date"], city="search_city")


def geocode_cascade(spark, root):
    """State of each distinct, named record and the stage that decided it."""
    return cascade_rows(spark, root).select("seq", "search_city", "state", "stage")


def pending_lookups(spark, root):
    """Lookup keys the directory jobs need that have no stored reply yet.

    A record needs its direct key (PIN or address + ', India'); a record the cascade leaves
    open after the address and same-city stages also needs its city key, and its bare PIN
    when the city key gives no known state. The cascade's stage depends only on a record's
    contents and its city's first resolved row, so it runs over the non-blank records
    themselves and ``needed_by`` counts records, each once per key."""
    s = _sightings(spark, root)
    replies = tb.geocoder_replies(spark, root)
    gaz = geocode.decode_geocoder_replies(replies)
    direct = s.select("seq", geocode.lookup_key(F.col("address")).alias("query"))
    staged = geocode.geocode_cascade(dedup.drop_blank_names(s), tb.state_terms(spark, root), gaz,
                                     group=["source", "run_date"], city="search_city")
    open_rows = staged.where(F.col("stage").isin("city_lookup", "pin_lookup", "unknown"))
    city_key = F.concat(F.col("search_city"), F.lit(geocode.KEY_SUFFIX))
    pin_rows = open_rows.where(F.col("stage") != "city_lookup")
    keys = (direct
            .unionByName(open_rows.select("seq", city_key.alias("query")))
            .unionByName(pin_rows.select("seq", T.extract_postal_code(F.col("address")).alias("query"))))
    return geocode.pending_lookups(keys.where(F.col("query").isNotNull()).distinct().select("query"), replies)


# reports -----------------------------------------------------------------------------------

def run_summary(spark, root):
    """Per profile and run: pages, failed pages, searches, exhausted searches, rows extracted and
    states visited."""
    return reports.run_summary(_captures(spark, root))


def directory_all_profiles_summary(spark, root):
    """Per profile and run: directory rows, distinct dealers and which step gave their states."""
    return profiles.all_profiles_summary(_captures(spark, root), tb.state_terms(spark, root), tb.geocoder_replies(spark, root))


def unsearched_seeds(spark, root):
    """Seeds offered by a run's dropdowns (state and city) that no dealer page of that profile
    and run searched: the part of a crawl still to do, or lost."""
    return reports.unsearched_seeds(seeds.expand_seeds(tb.menu_options(spark, root)),
                                    _captures(spark, root).select("source", "run_date", "page_kind", "state", "city"))


def record_quality_by_source(spark, root):
    """Share of raw dealer records per source and run that carry a name, a postal code,
    a usable phone and an e-mail; long addresses and searched cities."""
    return reports.record_quality(_sightings(spark, root, ["source", "run_date", "name", "address", "phone",
                                                           "email", "search_city"]))


def crawl_health_by_source(spark, root):
    """Per profile, run and page kind: pages, missing HTML, HTTP errors, retried searches and late
    pages."""
    return reports.crawl_health(_captures(spark, root))


def geocoder_reply_health(spark, root):
    """Stored geocoder replies and distinct queries per kind of query and outcome."""
    return reports.reply_health(tb.geocoder_replies(spark, root))


def state_resolution_breakdown(spark, root):
    """Per profile and run, how many records each state-resolution stage decided."""
    return cascade_rows(spark, root).groupBy("source", "run_date", "stage").agg(F.count(F.lit(1)).alias("rows"))


def dealer_counts_by_state(spark, root):
    """Distinct dealers and records per profile, run and resolved state."""
    return cascade_rows(spark, root).groupBy("source", "run_date", "state").agg(
        F.count_distinct(F.struct("name", "address")).alias("dealers"), F.count(F.lit(1)).alias("rows"))


def dealers_seen_from_many_cities(spark, root):
    """Dealers returned by the searches of two or more cities in the same run."""
    s = dedup.drop_blank_names(_sightings(spark, root, ["source", "run_date", "name", "address", "search_city"]))
    return (s.groupBy("source", "run_date", "name", "address")
            .agg(F.count_distinct("search_city").alias("cities"), F.count(F.lit(1)).alias("sightings"))
            .where(F.col("cities") >= 2))


def approx_distinct_dealers_by_state(spark, root):
    """Distinct dealers per profile and resolved state over all runs, from a mergeable sketch."""
    return analytics.approx_distinct(cascade_rows(spark, root), ["source", "state"], ["name", "address"])


def approx_top_search_cities(spark, root):
    """The twenty searched cities with the most raw records."""
    return analytics.top_counts(_sightings(spark, root, ["search_city"]), "search_city", 20)


def dealer_clusters_by_contact(spark, root):
    """Dealers linked into clusters through shared phone numbers or e-mail addresses."""
    return analytics.contact_clusters(_sightings(spark, root, ["seq", "name", "address", "phone", "email"]))


def near_duplicate_addresses(spark, root):
    """Pairs of distinct addresses of the same searched city whose word sets nearly coincide."""
    return analytics.near_duplicates(_sightings(spark, root, ["search_city", "address"]), "search_city", "address")


def predict_unknown_states(spark, root):
    """A predicted state, with its probability, for records the cascade leaves unresolved,
    learned from resolved records.

    Training and prediction both read the resolved records, so they are checkpointed once
    (to the shared checkpoint folder) instead of running the cascade for each branch."""
    checkpoint_root(spark)
    rows = cascade_rows(spark, root).checkpoint()
    model = analytics.train_state_model(rows.where(F.col("stage") != "unknown"))
    unknown = rows.where(F.col("stage") == "unknown")
    predicted = analytics.predict_states(model, unknown)
    return (unknown.join(predicted, "seq", "left")
            .select("seq", "source", "run_date", "search_city", "address", "predicted_state", "probability"))


def searched_state_conflicts(spark, root):
    """Dealers whose address names states, but not the one that was searched."""
    group = ["source", "run_date", "search_state", "search_city", "name", "address"]
    dealers = dedup.drop_blank_names(_sightings(spark, root, group)).groupBy(*group).agg(F.count("*").alias("sightings"))
    named = states.all_terms(dealers, tb.state_terms(spark, root))
    searched = F.lower(T.strip_text(F.col("search_state")))
    rows = dealers.join(named, "address").where(~F.exists("named_states", lambda t: F.lower(T.strip_text(t)) == searched))
    return rows.select(*group, "named_states", "sightings")


# exports -----------------------------------------------------------------------------------

def reconcile_exports(spark, root):
    """Dealers that the rebuilt directories and earlier exports have in common, or not, per profile and run."""
    return profiles.reconcile_exports(tb.read_table(spark, root, "page_captures"), tb.state_terms(spark, root),
                                      tb.geocoder_replies(spark, root), tb.directory_exports(spark, root))



def merge_run_into_master(spark, root):
    """Master directory over all dated exports: latest values per dealer with first and last run
    seen. It is kept in the ``master`` output, where each call merges the exports in; doing so again changes nothing."""
    folder = output_path(spark, root, "master")
    history.upsert_runs(spark, folder, tb.directory_exports(spark, root))
    return history.read_buckets(spark, folder).drop("last_row_id", "run_dates")


def export_changes_between_runs(spark, root):
    """Dealers added, removed or changed between each export run and the one before it."""
    return history.changes_between_runs(tb.directory_exports(spark, root))


def moved_dealers(spark, root):
    """Dealers that moved or were renamed between two runs, known by a phone number of their own."""
    return history.moved_dealers(tb.directory_exports(spark, root))


def market_coverage_by_city(spark, root):
    """Current dealers of every profile in every city, beside those of its rivals."""
    return reports.market_coverage(tb.directory_exports(spark, root))


def dealer_history(spark, root):
    """Validity intervals of each dealer's contact and location values across export runs."""
    return history.dealer_history(tb.directory_exports(spark, root))


def export_dated_csv(spark, root, out_dir: str | None = None):
    """Write every profile's cleaned rows as dated files and return the rows of the first
    file with any (lowest source and run date) as read back, numbered in file order.

    A run without cleaned rows gets a file with just the header. Running again replaces the files."""
    rows = cascade_rows(spark, root)
    out_dir = out_dir or output_path(spark, root, "dated_exports")
    header = {"name": "Showroom Name", "address": "Address", "search_city": "City", "state": "State"}
    sink.write_dated_csv(rows, out_dir, F.concat(F.col("source"), F.lit("_showrooms")), header)
    # file names come from the records themselves, one short row per profile and run, not from a
    # second evaluation of the cascade
    named = F.count_if(F.col("name") != "").alias("named")
    runs = (_sightings(spark, root, ["source", "run_date", "name"]).where("source is not null and run_date is not null")
            .groupBy("source", "run_date").agg(named).orderBy("source", "run_date").collect())
    first = [r for r in runs if r["named"]]
    for r in runs:
        if not r["named"]:
            name = f"{r['source']}_showrooms_{r['run_date'].strftime('%d-%m-%Y')}.csv"
            sink.write_header_only(spark, f"{out_dir}/file_name={name}", header)
    if not first:
        return spark.createDataFrame([], "row_no bigint, showroom_name string, address string, city string, "
                                         "state string")
    name = f"{first[0]['source']}_showrooms_{first[0]['run_date'].strftime('%d-%m-%Y')}.csv"
    back = sink.read_csv(spark, f"{out_dir}/file_name={name}", list(header.values()))
    return back.select(F.monotonically_increasing_id().alias("row_no"),
                       *[F.col(f"`{label}`").alias(col) for col, label in
                         zip(["showroom_name", "address", "city", "state"], header.values())])


def export_manifest(spark, root, out_dir: str | None = None):
    """Write every dated export file anew and return the manifest of their rows, bytes and checksums."""
    return manifest.write_with_manifest(tb.directory_exports(spark, root), out_dir or output_path(spark, root, "exports"))


def export_fixed_csv(spark, root, out_dir: str | None = None):
    """Write the first run's paged-profile list as ``paged_dealers.csv`` (CRLF rows,
    duplicates kept) and return its rows as read back, numbered from 0."""
    captures = _captures(spark, root)
    # the first run with a fetched page, from a pruned scan; only that run's pages are parsed
    fetched = D.dealer_pages(captures, "paged", attempt_one=True, where=F.col("html").isNotNull())
    first = fetched.agg(F.min("run_date").alias("d")).collect()[0]["d"]
    run = D.directory_paged_context(captures.where(F.col("run_date") == F.lit(first)) if first
                                    else captures.limit(0))
    out_dir = out_dir or output_path(spark, root, "fixed_exports")
    path = f"{out_dir}/paged_dealers.csv"
    sink.write_single_csv(run.directory, path, run.header, order="seq", line_sep="\r\n")
    back = sink.read_csv(spark, path, list(run.header.values()), line_sep="\r\n")
    return back.select(F.monotonically_increasing_id().alias("row_no"),
                       *[F.col(label).alias(col) for col, label in run.header.items()])


def stream_capture_health(spark, root, state_dir: str | None = None):
    """Hourly page and failure counts per profile by fetch time, computed as a restartable stream."""
    state_dir = state_dir or scratch_path(spark, "stream-capture-health")
    return feeds.run_capture_health(spark, tb.table_path(root, "page_captures"), state_dir)


def stream_sightings_directory(spark, root, state_dir: str | None = None):
    """The state cascade over the record feed read as a restartable stream; equals the batch
    result."""
    state_dir = state_dir or scratch_path(spark, "stream-sightings")
    out = feeds.run_sightings_directory(spark, tb.table_path(root, "dealer_sightings"),
                                        tb.state_terms(spark, root), tb.geocoder_replies(spark, root), state_dir)
    return out.select("seq", "search_city", "state", "stage")


def live_place_claims(spark, root, state_dir: str | None = None):
    """Which places of a running crawl are claimed, by which city, and which are still open, from the stream of visits."""
    state_dir = state_dir or scratch_path(spark, "place-claims")
    return claims.run_place_claims(spark, tb.table_path(root, "place_visits"), state_dir)


def repair_unknown_exports(spark, root, out_dir: str | None = None):
    """The state of every exported row that was left open, settled by later runs and replies where they know it.

    Files with a settled row are written anew, with all their rows, to the ``repaired_exports`` output; there are none of
    the other files."""
    exports, out_dir = tb.directory_exports(spark, root), out_dir or output_path(spark, root, "repaired_exports")
    done = Workspace(spark, "repair").save(repair.repair_states(exports, tb.state_terms(spark, root), tb.geocoder_replies(spark, root)), "rows")
    files = repair.repaired_files(exports, done)
    labels = {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone", "email": "Email", "city": "City"}
    for has_district, more in ((True, {"district": "District"}), (False, {})):
        sink.write_dated_csv(files.where(F.col("has_district") == has_district), out_dir, F.concat("source", F.lit("_showrooms")),
                             labels | more | {"state": "State"}, order="place")
    return done.select("row_id", "source", "run_date", "file_name", "new_state", "found_by")
