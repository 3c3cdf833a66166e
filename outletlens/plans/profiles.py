"""Comparisons of all profiles' directories, which read every page once for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.operators.extract import parse_once
from outletlens.plans import directories as D
from outletlens.session import Workspace

#: What can give a dealer's state: the nested profile's four steps, a stored reply, or the search itself.
ORIGINS = ("address", "same_city", "city_lookup", "pin_lookup", "key_lookup", "search", "unknown")


#: Stands for the state in directories that have none.
ANY_STATE = "\u0000"
#: Directories whose rows are located by the search alone.
CONTEXT_JOBS = (D.directory_paged_context, D.directory_complete_cards_context, D.directory_strict_context,
                D.directory_banner_context, D.directory_multiline_context, D.directory_claimed_places, D.directory_sales_outlets)


def _parsed_dealer_pages(captures: DataFrame) -> DataFrame:
    pages = captures.where("page_kind = 'dealers'").select("page_kind", *D.PAGE_COLUMNS)
    return parse_once(pages, Workspace(captures.sparkSession, "all-profiles"))


def _rows(directory: DataFrame, source: Column, name: str, origin: Column) -> DataFrame:
    return directory.select(source.alias("source"), "run_date", F.struct(F.col(name).alias("name"), "address").alias("dealer"),
                            origin.alias("origin"))


def all_profiles_summary(captures: DataFrame, terms: DataFrame, replies: DataFrame) -> DataFrame:
    """Per profile and run: directory rows, distinct dealers and the share of rows by origin of the state.

    The page table is scanned and parsed once. Runs whose pages gave no dealer
    have 0 rows and null shares. Shares of a run with rows add up to 1.
    """
    captures = _parsed_dealer_pages(captures)
    inferred = D.directory_inferred_state(captures, terms, replies)
    carousel, areas = D.directory_geocoded_state(captures, replies), D.directory_geocoded_admin_areas(captures, replies)
    replied = F.when(F.col("state").eqNullSafe("Unknown"), "unknown").otherwise("key_lookup")
    parts = [_rows(inferred.reports["stages"], F.lit(inferred.sources[0]), "name", F.col("stage")),
             _rows(carousel.directory, F.lit(carousel.sources[0]), "showroom_name", replied),
             _rows(areas.directory, F.col("source"), "showroom_name", replied)]
    sources = [*inferred.sources, *carousel.sources, *areas.sources]
    for job in CONTEXT_JOBS:
        run = job(captures)
        has = set(run.directory.columns)
        searched = F.when(F.col("state" if "state" in has else "city") != "", "search").otherwise("unknown")
        parts.append(_rows(run.directory, F.lit(run.sources[0]), "showroom_name" if "showroom_name" in has else "name", searched))
        sources += run.sources
    # a row without a dealer for each run, so that runs that gave none are there too
    pages = captures.where(F.col("source").isin(sources) & (F.col("page_kind") == "dealers"))
    found = pages.select("source", "run_date").distinct().select(
        "source", "run_date", F.lit(None).alias("dealer"), F.lit(None).alias("origin"))
    for part in parts:
        found = part.union(found)
    rows = F.count("dealer")
    return found.groupBy("source", "run_date").agg(
        rows.alias("rows"), F.count_distinct("dealer").alias("dealers"),
        *[F.try_divide(F.count_if(F.col("origin") == o).cast("double"), rows).alias(f"share_{o}") for o in ORIGINS])


def reconcile_exports(captures: DataFrame, terms: DataFrame, replies: DataFrame, exports: DataFrame) -> DataFrame:
    """Per profile and run: dealers in both the rebuilt directory and the exported one, or in one of them.

    A dealer is a distinct name and address. ``other_state`` counts dealers in both whose rebuilt rows have no
    state in common with their exported rows; directories without a state have none. Every run with dealer
    pages or exports has a row.
    """
    pages = _parsed_dealer_pages(captures)
    runs = [D.directory_inferred_state(pages, terms, replies), D.directory_geocoded_state(pages, replies),
            D.directory_geocoded_admin_areas(pages, replies), *[job(pages) for job in CONTEXT_JOBS]]
    found = exports.select("source", "run_date", F.col("showroom_name").alias("name"), "address", "state", F.lit(True).alias("exported"))
    for run in runs:
        own = run.directory
        has = set(own.columns)
        found = found.union(own.select(
            F.col("source") if "source" in has else F.lit(run.sources[0]), "run_date",
            F.col("showroom_name" if "showroom_name" in has else "name"), "address",
            # a directory without states agrees with every export
            F.col("state") if "state" in has else F.lit(ANY_STATE), F.lit(False)))
    dealers = found.groupBy("source", "run_date", "name", "address").agg(
        F.bool_or("exported").alias("exported"), F.bool_or(~F.col("exported")).alias("rebuilt"),
        F.collect_set(F.when(F.col("exported"), F.col("state"))).alias("before"),
        F.collect_set(F.when(~F.col("exported"), F.col("state"))).alias("now"))
    both = F.col("exported") & F.col("rebuilt")
    agree = F.arrays_overlap("before", "now") | F.array_contains("now", ANY_STATE)
    counts = {"in_both": both, "only_rebuilt": ~F.col("exported"), "only_exported": ~F.col("rebuilt"), "other_state": both & ~agree}
    all_runs = pages.select("source", "run_date").union(exports.select("source", "run_date")).distinct()
    compared = dealers.groupBy("source", "run_date").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return all_runs.join(compared, ["source", "run_date"], "left").fillna(0, list(counts))
