"""Stored geocoder replies as a gazetteer, and the lookups that use it.

No task calls a web service. Replies captured earlier are decoded once into a gazetteer
unique on ``query``; lookups are left equi-joins on a key built from the record, so the
record count never changes. Rows without a key skip the join instead of piling up in the
null-key partition. Adaptive execution broadcasts the gazetteer when its measured size is
under the broadcast threshold and otherwise runs a sort-merge join, splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions.text import extract_postal_code
from outletlens.operators.states import (
    UNKNOWN, first_known_state, is_known, join_group_value, load_terms, match_state_terms,
)

#: JSON shape of a reply body: an array of hits, each with a nested address.
HITS_SCHEMA = ("array<struct<address:struct<country_code:string,state:string,"
               "state_district:string,county:string>>>")

#: Country code a first hit must carry to count.
COUNTRY_CODE = "in"
#: Suffix of place-search keys.
KEY_SUFFIX = ", India"


def reply_ok(status: Column) -> Column:
    return status.isNotNull() & (status < 400)


def is_json_array(body: Column) -> Column:
    return F.coalesce(body.rlike(r"^\s*\["), F.lit(False))


def decode_each_reply(replies: DataFrame, country_code: str = COUNTRY_CODE) -> DataFrame:
    """``query, response_seq, city, district, state`` of each reply's first hit.

    An error, a body that is not a JSON array, no hits, a first hit of another country or without
    an address give ``'Unknown'`` for all three; a missing key gives it for that field."""
    hit = F.get(F.from_json(F.col("body"), HITS_SCHEMA), 0)
    address = hit.getField("address")
    ok = (reply_ok(F.col("http_status")) & is_json_array(F.col("body"))
          & F.coalesce(address.getField("country_code") == F.lit(country_code), F.lit(False)))

    def field(name):
        return F.when(ok, F.coalesce(address.getField(name), F.lit(UNKNOWN))).otherwise(F.lit(UNKNOWN))

    return replies.select("query", "response_seq", field("county").alias("city"),
                          field("state_district").alias("district"), field("state").alias("state"))


def decode_geocoder_replies(replies: DataFrame, country_code: str = COUNTRY_CODE) -> DataFrame:
    """Gazetteer: per query, ``city, district, state`` from its first reply's first hit.

    Only the reply with the lowest ``response_seq`` counts, even if it failed.

    Every reply is decoded where it is read and only the three decoded fields travel through
    the shuffle that picks each query's first reply, not the reply bodies."""
    first = F.min_by(F.struct("city", "district", "state", "response_seq"), F.col("response_seq"))
    return (decode_each_reply(replies, country_code).groupBy("query").agg(first.alias("r"))
            .select("query", "r.city", "r.district", "r.state", "r.response_seq"))


def lookup_key(address: Column, suffix: str = KEY_SUFFIX) -> Column:
    """``PIN + ', India'`` when the address has a PIN, else ``address + ', India'``."""
    pin = extract_postal_code(address)
    return F.when(pin.isNotNull(), F.concat(pin, F.lit(suffix))).otherwise(F.concat(address, F.lit(suffix)))


def lookup(df: DataFrame, gazetteer: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Left-join ``gazetteer`` on ``query == df[key]``, adding ``fields`` (gazetteer column ->
    output column), ``'Unknown'`` where there is no reply.

    A null key is replaced by a value no query can equal, derived from the row's contents,
    so rows without a key spread over all partitions instead of one."""
    side = gazetteer.select(F.col("query").alias("_probe"), *[F.col(g).alias(o) for g, o in fields.items()])
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    probed = df.withColumn("_probe", F.coalesce(F.col(key), spread))
    joined = probed.join(side, "_probe", "left").drop("_probe")
    return joined.withColumns({o: F.coalesce(F.col(o), F.lit(UNKNOWN)) for o in fields.values()})


def geocode_state(df: DataFrame, gazetteer: DataFrame, address: str = "address") -> DataFrame:
    """Add ``lookup_key`` and the ``state`` of that one key (no fallback)."""
    keyed = df.withColumn("lookup_key", lookup_key(F.col(address)))
    return lookup(keyed, gazetteer, "lookup_key", {"state": "state"})


def geocode_admin_areas(df: DataFrame, gazetteer: DataFrame, address: str = "address") -> DataFrame:
    """Add ``lookup_key`` and the ``city``, ``district`` and ``state`` of that one key."""
    keyed = df.withColumn("lookup_key", lookup_key(F.col(address)))
    return lookup(keyed, gazetteer, "lookup_key", {"city": "city", "district": "district", "state": "state"})


STAGES = ("address", "same_city", "city_lookup", "pin_lookup", "unknown")


def geocode_cascade(rows: DataFrame, terms: DataFrame, gazetteer: DataFrame, group: list[str],
                    city: str, address: str = "address", order: str = "seq", key: str = "seq",
                    suffix: str = KEY_SUFFIX) -> DataFrame:
    """Resolve ``state`` in stages and record the deciding ``stage``:

    1. ``address``     the first vocabulary term in the address;
    2. ``same_city``   the first stage-1 state among rows of the same group and city;
    3. ``city_lookup`` the stored reply for ``city + ', India'``;
    4. ``pin_lookup``  the stored reply for the bare PIN;
    5. ``unknown``.

    Geocoded states are not shared between rows. Rows decided by stages 1-2 never touch the
    gazetteer: their lookup keys are null and spread out, so they match nothing."""
    term_list = load_terms(terms)
    rank = "_r1" if term_list is not None else None
    s1 = match_state_terms(rows, terms, address=address, out="_s1", key=key, rank=rank, term_list=term_list)
    firsts = first_known_state(s1, group + [city], state="_s1", order=order, rank=rank, term_list=term_list)
    s2 = join_group_value(s1, firsts.select(*group, city, F.col("_s1").alias("_s2")), group + [city], "_s2")
    early = F.when(is_known(F.col("_s1")), F.col("_s1")).otherwise(F.col("_s2"))
    open_row = early.isNull()
    keyed = (s2.withColumn("_early", early)
             .withColumn("_city_key", F.when(open_row, F.concat(F.col(city), F.lit(suffix))))
             .withColumn("_pin_key", F.when(open_row, extract_postal_code(F.col(address)))))
    known = gazetteer.where(is_known(F.col("state"))).select("query", "state")
    looked = lookup(keyed, known, "_city_key", {"state": "_s3"})
    looked = lookup(looked, known, "_pin_key", {"state": "_s4"})
    s1c, s3, s4 = F.col("_s1"), F.col("_s3"), F.col("_s4")
    return (looked
            .withColumn("state", F.coalesce(F.col("_early"), F.when(is_known(s3), s3), F.when(is_known(s4), s4),
                                            F.lit(UNKNOWN)))
            .withColumn("stage", F.when(is_known(s1c), F.lit("address"))
                        .when(F.col("_s2").isNotNull(), F.lit("same_city"))
                        .when(is_known(s3), F.lit("city_lookup"))
                        .when(is_known(s4), F.lit("pin_lookup"))
                        .otherwise(F.lit("unknown")))
            .drop("_s1", "_r1", "_s2", "_early", "_city_key", "_pin_key", "_s3", "_s4"))


def needed_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stack several key columns into one ``query`` column (nulls dropped)."""
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("query"))
    return stacked.where(F.col("query").isNotNull())


def pending_lookups(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct needed ``query`` keys with no stored reply (a failed reply counts as one),
    with ``needed_by``, the number of key occurrences."""
    counted = keys.groupBy("query").agg(F.count(F.lit(1)).alias("needed_by"))
    answered = replies.select("query").distinct()
    return counted.join(answered, "query", "left_anti")
