"""Directory jobs: captured pages of one profile to a clean, located dealer directory.

Each job is a chain of operators over the page table:

    filter pages -> parse (one Python pass) -> choose attempts/pages -> explode cards
      -> distinct (first seen) -> drop blank names -> resolve geography -> project

and returns a :class:`DirectoryRun`: the directory with its ``seq`` (first-seen order, used
to order exported files) plus the side reports the crawl needs (exhausted searches, failed
captures). Profiles differ only in configuration: layout, attempt limit, what makes a page
fail, which columns are compared for distinct and where geography comes from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.operators.attempts import first_successful_attempt, keep_first_successful, pages_until_last
from outletlens.operators.dedup import distinct_rows, drop_blank_names
from outletlens.operators.extract import explode_cards, parse_pages, record_seq
from outletlens.operators.geocode import decode_geocoder_replies, geocode_admin_areas, geocode_cascade, geocode_state
from outletlens.operators.layouts import FETCH_FAILED, OK

#: Capture columns a directory job reads; ``html`` is dropped by parsing.
PAGE_COLUMNS = ["capture_seq", "source", "run_date", "seed_id", "state", "city", "place", "outlet_type",
                "attempt", "page_no", "html"]
#: What pages that were parsed before have in addition.
PARSED_COLUMNS = ["status", "has_container", "has_next", "cards"]
SEARCH = ["source", "run_date", "seed_id"]


@dataclass
class DirectoryRun:
    """A directory (with ``seq``) and the reports produced while building it; ``pages`` is
    the parsed page table both derive from (one row per page, cards but no HTML)."""
    directory: DataFrame
    header: dict
    prefix: str
    reports: dict = field(default_factory=dict)
    sources: tuple = ()
    pages: DataFrame | None = None
    #: The name of each run's file where it isn't dated, and how its lines end.
    fixed_name: str | None = None
    line_sep: str = "\n"

    def table(self) -> DataFrame:
        """The directory without its ordering column."""
        return self.directory.drop("seq")


def dealer_pages(captures: DataFrame, sources, attempt_one: bool = False, where: Column | None = None,
                 max_attempt: int | None = None) -> DataFrame:
    """Dealer pages of the given profile(s), filtered before parsing so the scan prunes them;
    attempts above ``max_attempt`` never count, so they are not read at all."""
    sources = [sources] if isinstance(sources, str) else list(sources)
    cond = F.col("source").isin(sources) & (F.col("page_kind") == "dealers")
    if attempt_one:
        cond = cond & (F.col("attempt") == 1)
    if max_attempt is not None:
        cond = cond & (F.col("attempt") <= max_attempt)
    if where is not None:
        cond = cond & where
    parsed = [c for c in PARSED_COLUMNS if c in captures.columns]
    return captures.where(cond).select(*PAGE_COLUMNS, *parsed)


def _failed_status() -> Column:
    return F.col("status") != F.lit(OK)


def _fetch_failed() -> Column:
    return F.col("status") == F.lit(FETCH_FAILED)


def _cards(kept: DataFrame, context: list[str]) -> DataFrame:
    rows = explode_cards(kept, ["capture_seq"] + context)
    return rows.withColumn("seq", record_seq()).drop("card_pos")


def _failed_captures(parsed: DataFrame) -> DataFrame:
    return parsed.where(_failed_status()).select("capture_seq", "source", "run_date", "seed_id", "status")


def _exhausted(parsed: DataFrame, failed: Column, limit: int) -> DataFrame:
    return (first_successful_attempt(parsed, SEARCH, failed, limit)
            .where(F.col("kept_attempt").isNull()).drop("kept_attempt"))


# inferred state (nested profile) -------------------------------------------------------------

def directory_inferred_state(captures: DataFrame, terms: DataFrame, replies: DataFrame,
                             source: str = "nested", limit: int = 3) -> DirectoryRun:
    """Distinct dealers with the state inferred from the address, the same city's first
    resolved row, the stored reply for the city, then for the bare PIN."""
    parsed = parse_pages(dealer_pages(captures, source, max_attempt=limit), source)
    failed = _failed_status()
    kept = keep_first_successful(parsed, SEARCH, failed, limit)
    rows = _cards(kept, ["run_date", "city"])
    clean = drop_blank_names(distinct_rows(rows, ["run_date", "name", "address", "city"], copies=None))
    resolved = geocode_cascade(clean, terms, decode_geocoder_replies(replies), group=["run_date"], city="city")
    directory = resolved.select("run_date", "seq", F.col("name").alias("showroom_name"), "address", "city", "state")
    return DirectoryRun(directory, {"showroom_name": "Showroom Name", "address": "Address", "city": "City",
                                    "state": "State"}, f"{source}_showrooms",
                        {"exhausted_searches": _exhausted(parsed, failed, limit), "stages": resolved},
                        sources=(source,), pages=parsed)


# geocoded (carousel profiles and the sharded optional profile) ---------------------------------

def directory_geocoded_state(captures: DataFrame, replies: DataFrame, source: str = "carousel",
                             limit: int = 2) -> DirectoryRun:
    """Distinct dealers located by one stored lookup on the PIN, else the address."""
    parsed = parse_pages(dealer_pages(captures, source, max_attempt=limit), source)
    failed = _failed_status()
    kept = keep_first_successful(parsed, SEARCH, failed, limit)
    rows = _cards(kept, ["run_date"])
    clean = drop_blank_names(distinct_rows(rows, ["run_date", "name", "address", "email", "phone"], copies=None))
    located = geocode_state(clean, decode_geocoder_replies(replies))
    directory = located.select("run_date", "seq", F.col("name").alias("showroom_name"), "address", "email",
                               "phone", "state")
    return DirectoryRun(directory, {"showroom_name": "Showroom Name", "address": "Address", "email": "Email",
                                    "phone": "Phone", "state": "State"}, f"{source}_showrooms",
                        {"exhausted_searches": _exhausted(parsed, failed, limit)},
                        sources=(source,), pages=parsed)


def _admin_rows(captures: DataFrame, source: str, limit: int, failed: Column, drop_blank: bool,
                mail_field: str) -> DataFrame:
    parsed = parse_pages(dealer_pages(captures, source, max_attempt=limit), source)
    kept = keep_first_successful(parsed, SEARCH, failed, limit)
    rows = _cards(kept, ["source", "run_date"])
    if mail_field != "email":
        rows = rows.withColumnRenamed(mail_field, "email")
    clean = distinct_rows(rows, ["source", "run_date", "name", "address", "phone", "email"], copies=None)
    return drop_blank_names(clean) if drop_blank else clean


def directory_geocoded_admin_areas(captures: DataFrame, replies: DataFrame) -> DirectoryRun:
    """Directories of the ``carousel_v1`` and ``optional_shard`` profiles with city, district
    and state from one stored lookup each. Shards are one profile: one distinct over all."""
    v1 = _admin_rows(captures, "carousel_v1", 1, _failed_status(), True, "email")
    shard = _admin_rows(captures, "optional_shard", 2, _fetch_failed(), False, "mail")
    located = geocode_admin_areas(v1.unionByName(shard), decode_geocoder_replies(replies))
    directory = located.select("source", "run_date", "seq", F.col("name").alias("showroom_name"), "address",
                               "phone", "email", "city", "district", "state")
    return DirectoryRun(directory, {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone",
                                    "email": "Email", "city": "City", "district": "District",
                                    "state": "State"}, "{source}_showrooms",
                        sources=("carousel_v1", "optional_shard"))


# located by search context ---------------------------------------------------------------------

def directory_paged_context(captures: DataFrame, source: str = "paged") -> DirectoryRun:
    """Every card of every result page up to the last, stamped with the searched city and
    state; duplicates kept. A page without HTML or container ends its search."""
    parsed = parse_pages(dealer_pages(captures, source, attempt_one=True), source)
    is_last = (_failed_status() | ~F.col("has_container") | ~F.coalesce(F.col("has_next"), F.lit(False)))
    pages = pages_until_last(parsed, SEARCH + ["attempt"], is_last)
    rows = explode_cards(pages, ["run_date", "capture_seq", "city", "state"])
    directory = rows.select("run_date", record_seq().alias("seq"), "name", "address", "phone", "city", "state")
    states_visited = (dealer_pages(captures, source, attempt_one=True)
                      .groupBy("run_date").agg(F.count_distinct("state").alias("states_visited")))
    rows_written = directory.groupBy("run_date").agg(F.count("*").alias("rows_written"))
    return DirectoryRun(directory, {"name": "Name", "address": "Address", "phone": "Phone", "city": "City",
                                    "state": "State"}, f"{source}_dealers",
                        {"states_visited": states_visited, "rows_written": rows_written}, sources=(source,), pages=parsed,
                        fixed_name=f"{source}_dealers.csv", line_sep="\r\n")


def directory_complete_cards_context(captures: DataFrame, source: str = "complete", limit: int = 3) -> DirectoryRun:
    """Complete cards of all result pages of each search's first attempt whose first page
    was fetched; a missing page ends the search and earlier pages stay. Duplicates kept."""
    parsed = parse_pages(dealer_pages(captures, source, max_attempt=limit), source)
    failed = (F.col("page_no") == 1) & _fetch_failed()
    kept = keep_first_successful(parsed, SEARCH, failed, limit)
    is_last = _fetch_failed() | ~F.coalesce(F.col("has_next"), F.lit(False))
    pages = pages_until_last(kept, SEARCH + ["attempt"], is_last)
    rows = explode_cards(pages, ["run_date", "capture_seq", "city", "state"])
    directory = rows.select("run_date", record_seq().alias("seq"), F.col("name").alias("showroom_name"),
                            "address", "phone", "city", "state")
    return DirectoryRun(directory, {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone",
                                    "city": "City", "state": "State"}, f"{source}_showrooms",
                        sources=(source,), pages=parsed)


def _context_directory(captures: DataFrame, source: str, keys: list[str], header: dict,
                       attempt_one: bool = True, limit: int = 1, where: Column | None = None,
                       rename: dict | None = None) -> DirectoryRun:
    parsed = parse_pages(dealer_pages(captures, source, attempt_one=attempt_one, where=where, max_attempt=limit),
                         source)
    failed = _failed_status()
    kept = keep_first_successful(parsed, SEARCH, failed, limit)
    rows = _cards(kept, ["run_date", "city", "state"])
    for old, new in (rename or {}).items():
        rows = rows.withColumnRenamed(old, new)
    clean = distinct_rows(rows, ["run_date"] + keys, copies=None)
    directory = clean.select("run_date", "seq", F.col("name").alias("showroom_name"),
                             *[k for k in keys if k != "name"])
    return DirectoryRun(directory, header, f"{source}_showrooms",
                        {"failed_captures": _failed_captures(parsed),
                         "exhausted_searches": _exhausted(parsed, failed, limit)},
                        sources=(source,), pages=parsed)


def directory_strict_context(captures: DataFrame, source: str = "strict") -> DirectoryRun:
    """Distinct dealers of pages read in full; a page with any missing part gives nothing
    and is reported, other captures are unaffected."""
    return _context_directory(captures, source, ["name", "address", "city", "state"],
                              {"showroom_name": "Showroom Name", "address": "Address", "city": "City",
                               "state": "State"})


def directory_banner_context(captures: DataFrame, source: str = "banner", limit: int = 3) -> DirectoryRun:
    """Distinct dealers of each search's first good attempt; a no-result banner gives one
    blank row for the searched city. Blank names stay."""
    run = _context_directory(captures, source, ["name", "address", "phone", "city"],
                             {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone",
                              "city": "City"}, attempt_one=False, limit=limit)
    return run


def directory_multiline_context(captures: DataFrame, source: str = "multiline") -> DirectoryRun:
    """Distinct dealers with badge-free names, three-line addresses, linked phone and email."""
    return _context_directory(captures, source, ["name", "address", "phone", "email", "city", "state"],
                              {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone",
                               "email": "Email", "city": "City", "state": "State"})


def directory_sales_outlets(captures: DataFrame, source: str = "icon", outlet_type: str = "sales") -> DirectoryRun:
    """Distinct sales outlets; the outlet filter runs before extraction."""
    return _context_directory(captures, source, ["name", "address", "phone", "city", "state"],
                              {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone",
                               "city": "City", "state": "State"},
                              where=F.col("outlet_type") == F.lit(outlet_type))


def directory_claimed_places(captures: DataFrame, source: str = "optional", limit: int = 2) -> DirectoryRun:
    """Distinct dealers where each autocomplete place belongs to the first search that
    succeeded on it (lowest ``capture_seq``); later searches of a claimed place add nothing.

    An attempt of this profile fails only when a page was not fetched, so kept attempts and
    place owners are decided from the capture table without parsing, and only the pages of
    owned searches are parsed."""
    pages = dealer_pages(captures, source, max_attempt=limit)
    flags = pages.select(*SEARCH, "attempt", "capture_seq", "place", F.col("html").isNull().alias("_failed"))
    failed = F.col("_failed")
    kept = (keep_first_successful(flags, SEARCH, failed, limit)
            .withColumn("_place", F.coalesce(F.col("place"), F.lit("\u0000"))))
    owners = (kept.groupBy("run_date", "_place")
              .agg(F.min_by("seed_id", "capture_seq").alias("seed_id"), F.min("capture_seq").alias("capture_seq")))
    owner_keys = owners.select(*[F.col(c).alias(f"_o_{c}") for c in ("run_date", "_place", "seed_id")])
    same = (F.col("run_date").eqNullSafe(F.col("_o_run_date")) & F.col("_place").eqNullSafe(F.col("_o__place"))
            & F.col("seed_id").eqNullSafe(F.col("_o_seed_id")))
    owned = kept.join(owner_keys, same, "left_semi").select("capture_seq")
    parsed = parse_pages(pages.join(owned, "capture_seq", "left_semi"), source)
    rows = _cards(parsed, ["run_date", "city", "state"])
    keys = ["name", "address", "phone", "mail", "city", "state"]
    clean = distinct_rows(rows, ["run_date"] + keys, copies=None)
    directory = clean.select("run_date", "seq", F.col("name").alias("showroom_name"), "address", "phone",
                             "mail", "city", "state")
    claimed = owners.select("run_date", F.nullif(F.col("_place"), F.lit("\u0000")).alias("place"), "seed_id",
                            "capture_seq")
    return DirectoryRun(directory, {"showroom_name": "Showroom Name", "address": "Address", "phone": "Phone",
                                    "mail": "Mail", "city": "City", "state": "State"}, f"{source}_showrooms",
                        {"claimed_places": claimed,
                         "exhausted_searches": _exhausted(flags, failed, limit)},
                        sources=(source,), pages=parsed)


# publishing ---------------------------------------------------------------------------------

def _file_prefix(run: DirectoryRun) -> Column:
    if "{source}" in run.prefix:
        head, tail = run.prefix.split("{source}", 1)
        return F.concat(F.lit(head), F.col("source"), F.lit(tail))
    return F.lit(run.prefix)


def _write_reports(run: DirectoryRun, out_dir: str) -> None:
    for name, report in run.reports.items():
        # a report of another profile or day stays as it is
        keys = [c for c in ("source", "run_date") if c in report.columns]
        (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
         .parquet(f"{out_dir}/reports/{name}"))


def publish(run: DirectoryRun, captures: DataFrame, out_dir: str) -> list[str]:
    """Write ``run`` as one dated CSV per run date (and profile) under ``out_dir/files`` and
    its reports as Parquet under ``out_dir/reports/<name>``; return the file names written.

    A directory whose file has a fixed name keeps the latest run's rows there, as every crawl replaces it.

    Rows are in first-seen order. A rerun of a day replaces only that day's file (dynamic
    partition overwrite). Every run date with dealer pages of the run's profiles gets a file,
    a header-only one when the run produced no rows. The parsed pages and the directory are
    persisted while they are written, so neither the file names nor the reports parse the
    pages again (executors lost meanwhile recompute their part from the lineage)."""
    from outletlens.sinks import csv as sink

    spark = run.directory.sparkSession
    files = f"{out_dir}/files"
    prefix = _file_prefix(run)
    held = [df.persist() for df in (run.pages, run.directory) if df is not None]
    try:
        if run.fixed_name:
            latest = captures.where(F.col("source").isin(list(run.sources)) & (F.col("page_kind") == "dealers")).agg(F.max("run_date")).first()[0]
            sink.write_single_csv(run.directory.where(F.col("run_date").eqNullSafe(F.lit(latest))), f"{files}/{run.fixed_name}", run.header,
                                  line_sep=run.line_sep)
            _write_reports(run, out_dir)
            return [run.fixed_name]
        sink.write_dated_csv(run.directory, files, prefix, run.header)
        written = run.directory.select(sink.dated_file_name(prefix).alias("file_name")).distinct()
        pages = captures.where(F.col("source").isin(list(run.sources)) & (F.col("page_kind") == "dealers"))
        expected = pages.select(sink.dated_file_name(prefix).alias("file_name")).distinct()
        # one name per run date and profile: a short list
        empty = sorted(r["file_name"] for r in expected.join(written, "file_name", "left_anti").collect())
        names = sorted(r["file_name"] for r in written.collect())
        for name in empty:
            sink.write_header_only(spark, f"{files}/file_name={name}", run.header)
        _write_reports(run, out_dir)
    finally:
        for df in held:
            df.unpersist()
    return sorted(names + empty)
