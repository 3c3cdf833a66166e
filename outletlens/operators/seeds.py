"""Search seeds: dropdown entries, city lists and the state-to-city hierarchy.

A crawl starts from the options a site lists. Over captured menus these are filters,
joins and small ordered aggregates: placeholders are dropped per profile, incomplete city
lists rejected, states joined to their cities, and city trees grouped and sliced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions.text import collapse_whitespace, strip_label_annotations, strip_text


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def placeholder(source: Column | None = None) -> Column:
    """True for a dropdown entry that is a placeholder under its profile's rule:

    * paged:     trimmed label ``''`` or ``'All'``;
    * complete:  position 0 or empty value;
    * icon:      empty value or label ``'-- State --'`` / ``'-- City --'``;
    * others:    empty value (null counts as empty)."""
    source = F.col("source") if source is None else source
    label, value, pos = F.col("label"), F.col("value"), F.col("pos")
    trimmed = strip_text(label)
    return (F.when(source == "paged", F.coalesce(trimmed, F.lit("")).isin("", "All"))
            .when(source == "complete", (pos == 0) | _empty(value))
            .when(source == "icon", _empty(value) | label.isin("-- State --", "-- City --"))
            .otherwise(_empty(value)))


def drop_placeholder_options(options: DataFrame) -> DataFrame:
    return options.where(~F.coalesce(placeholder(), F.lit(False)))


def option_list_completeness(options: DataFrame) -> DataFrame:
    """Per list: ``complete`` is true when no label is null or exactly empty."""
    return options.groupBy("list_id").agg(F.bool_and(~_empty(F.col("label"))).alias("complete"))


def complete_option_lists(options: DataFrame) -> DataFrame:
    """Rows of lists whose labels are all filled (a label of spaces counts as filled).

    One captured dropdown is a small group, so a window over ``list_id`` decides it in a
    single scan and shuffle instead of an aggregate joined back to the options."""
    complete = F.bool_and(~_empty(F.col("label"))).over(Window.partitionBy("list_id"))
    return options.withColumn("_complete", complete).where("_complete").drop("_complete")


def options_per_list(options: DataFrame) -> DataFrame:
    """Entries per captured dropdown list (``source, run_date, list_id, menu, parent, options``),
    placeholders included; a list's count shows whether it loaded in full."""
    return options.groupBy("source", "run_date", "list_id", "menu", "parent").agg(
        F.count(F.lit(1)).alias("options"))


def rejected_option_lists(options: DataFrame) -> DataFrame:
    return option_list_completeness(options).where(~F.col("complete")).select("list_id")


def expand_seeds(options: DataFrame) -> DataFrame:
    """One row per state entry and each city of its list, in state then city order.

    City lists name their state in ``parent``; when several lists share a parent the one
    with the highest ``list_id`` is used. States without a list give no rows."""
    clean = drop_placeholder_options(options)
    states = clean.where(F.col("menu") == "state").select(
        "source", "run_date", F.col("pos").alias("state_pos"), F.col("label").alias("state"))
    cities = complete_option_lists(clean.where(F.col("menu") == "city"))
    latest = cities.groupBy("source", "run_date", "parent").agg(F.max("list_id").alias("list_id"))
    chosen = cities.join(latest, ["source", "run_date", "parent", "list_id"], "left_semi").select(
        "source", "run_date", F.col("parent").alias("state"), F.col("pos").alias("city_pos"),
        F.col("label").alias("city"))
    return states.join(chosen, ["source", "run_date", "state"]).select(
        "source", "run_date", "state_pos", "state", "city_pos", "city")


def expand_places(seeds: DataFrame, places: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Seeds extended with each city's suggested places, in seed then place order.

    ``places`` holds ``place_pos, place`` per city (the suggestion lists read from pages,
    joined on ``on``, by default the city label). A city without suggestions gives no rows,
    as a search is made per place."""
    on = on or ["city"]
    return seeds.join(places.select(*on, "place_pos", "place"), on)


def city_tree(raw: DataFrame) -> DataFrame:
    """Extracted tree rows with count and region annotations removed from city labels."""
    return raw.select("capture_seq", "state_pos", "state", "city_pos",
                      strip_label_annotations(F.col("city_raw")).alias("city"))


def group_children(tree: DataFrame) -> DataFrame:
    """Ordered city list per ``(capture_seq, state)``; a repeated state label keeps the list
    of its last occurrence and the position of its first. Lists hold one state's cities."""
    lists = (tree.groupBy("capture_seq", "state_pos", "state")
             .agg(F.array_sort(F.collect_list(F.struct("city_pos", "city"))).alias("_cities")))
    return (lists.groupBy("capture_seq", "state")
            .agg(F.min("state_pos").alias("state_pos"), F.max_by("_cities", "state_pos").alias("_cities"))
            .select("capture_seq", "state_pos", "state",
                    F.transform("_cities", lambda c: c.getField("city")).alias("cities")))


def slice_states(groups: DataFrame, start: int = 24, stop: int = 36) -> DataFrame:
    """States at zero-based ranks ``start..stop`` of each capture's list, with their cities."""
    w = Window.partitionBy("capture_seq").orderBy("state_pos", "state")
    ranked = groups.withColumn("_rank", F.row_number().over(w) - 1)
    kept = ranked.where((F.col("_rank") >= start) & (F.col("_rank") <= stop))
    return kept.select("capture_seq", "state_pos", "state",
                       F.posexplode("cities").alias("city_pos", "city"))


def places_to_search(tree: DataFrame, suggestions: DataFrame, finished: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The places a run still has to search, and the cities for which nothing was suggested.

    ``tree(run_date, state_pos, state, city_pos, city)`` lists a run's cities, ``suggestions(run_date, state, city,
    attempt, page_seq, place_pos, place)`` the labels of captured suggestion lists, of which a city's first one counts, and
    ``finished(run_date, place)`` what was searched already. Each place is listed once, with the first city that
    offers it; blank labels are left out."""
    city = ["run_date", "state", "city"]
    page = F.struct("attempt", "page_seq")
    first = suggestions.groupBy(*city).agg(F.min(page).alias("_first"))
    lists = suggestions.join(first, city).where(page == F.col("_first")).withColumn("place", collapse_whitespace(F.col("place")))
    offered = tree.join(lists.select(*city, "place_pos", "place"), city).where("place <> ''")
    place = F.struct("state_pos", "city_pos", "place_pos", "state", "city")
    once = offered.groupBy("run_date", "place").agg(F.min(place).alias("_at")).select("run_date", "place", "_at.*")
    left = once.join(finished.select("run_date", "place").distinct(), ["run_date", "place"], "left_anti")
    return left, tree.join(first, city, "left_anti")
