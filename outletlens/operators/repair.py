"""Settling the states that earlier exports left open, from what later runs and replies know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions.text import extract_postal_code
from outletlens.operators.geocode import KEY_SUFFIX, decode_each_reply, lookup
from outletlens.operators.states import UNKNOWN, match_state_terms

DEALER = ["source", "showroom_name", "address"]


def settled(value: Column) -> Column:
    return F.coalesce(~value.isin("", UNKNOWN), F.lit(False))


def latest_known_states(replies: DataFrame) -> DataFrame:
    """Per query, the state of its newest reply that gives one, so a lookup that fails again changes nothing."""
    known = decode_each_reply(replies).where(settled(F.col("state")))
    return known.groupBy("query").agg(F.max_by("state", "response_seq").alias("state"))


def repair_states(exports: DataFrame, terms: DataFrame, replies: DataFrame) -> DataFrame:
    """The rows of ``exports`` whose state is ``''`` or ``'Unknown'``, with ``new_state`` and ``found_by``.

    The first of these that gives a state counts: a vocabulary term in the ``address``; the ``same_dealer`` in
    its latest run with a state; a reply for the city (``city_lookup``) or for the bare postal code
    (``pin_lookup``). Else the state stays ``'Unknown'``, found by ``none``. Only open rows are matched and looked up.
    """
    rows = match_state_terms(exports.where(F.col("state").isin("", UNKNOWN)), terms, out="_address", key="row_id")
    dealers = exports.where(settled(F.col("state"))).groupBy(*DEALER).agg(
        F.max_by("state", F.struct("run_date", "row_id")).alias("_dealer"))
    rows = (rows.join(dealers, DEALER, "left")
            .withColumn("_city_key", F.when(settled(F.col("city")), F.concat("city", F.lit(KEY_SUFFIX))))
            .withColumn("_pin_key", extract_postal_code(F.col("address"))))
    known = latest_known_states(replies)
    rows = lookup(lookup(rows, known, "_city_key", {"state": "_city"}), known, "_pin_key", {"state": "_pin"})
    steps = {"address": "_address", "same_dealer": "_dealer", "city_lookup": "_city", "pin_lookup": "_pin"}
    found = F.coalesce(*[F.when(settled(F.col(c)), F.struct(F.col(c).alias("state"), F.lit(name).alias("step")))
                         for name, c in steps.items()], F.struct(F.lit(UNKNOWN).alias("state"), F.lit("none").alias("step")))
    return (rows.withColumns({"new_state": found["state"], "found_by": found["step"]})
            .drop("_city_key", "_pin_key", *steps.values()).select(*exports.columns, "new_state", "found_by"))


def repaired_files(exports: DataFrame, repaired: DataFrame) -> DataFrame:
    """All rows of the export files in which a state was settled, with the states as they are now.

    ``repaired`` is what :func:`repair_states` returned, as a written table. ``has_district`` tells files with such a
    column, and ``place`` orders the rows of a file, whose numbers may repeat.
    """
    fixed = repaired.where(settled(F.col("new_state"))).select("row_id", "new_state").dropDuplicates(["row_id"])
    names = repaired.where(settled(F.col("new_state"))).select("file_name").distinct()
    districts = exports.groupBy("file_name").agg(F.max(F.col("district").isNotNull()).alias("has_district"))
    return (exports.join(names.join(districts, "file_name"), "file_name").join(fixed, "row_id", "left")
            .withColumns({"state": F.coalesce("new_state", "state"), "place": F.struct("row_no", "row_id")}).drop("new_state"))
