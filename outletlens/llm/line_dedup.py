"""Near-duplicate lines: one line of each group of similar ones stays.

A line is the set of its character shingles: the ``SHINGLE_CHARS`` characters from each place in it.
Signatures hold the smallest and largest hash under several permutations; four of them make a band,
so that lines which merely share common syllables rarely meet. Lines that agree in a band meet in a bucket.
A sketch of each line, six bits of each signature value, tells nearly all unlike lines of a bucket apart
without their text: lines that differ in a value agree in its bits once in 64 times, so that chance meetings, which grow
with the square of the number of lines, don't become candidates. The few pairs that are left are confirmed by the exact Jaccard similarity of their
shingle sets, and links are joined to groups by
:func:`outletlens.operators.components.connected_components`.

To keep large buckets from growing into all pairs of their members, each member is first compared with
the bucket's centre, the member that meets the most others in all its buckets: in a group of near copies, the line
that they were made from. Only members that then lie in different groups are compared with each other.
Lines are known by their hash until a pair has to be confirmed, so little text is shuffled.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm.common import broadcast_if_small, row_key, unused_name
from outletlens.operators.components import connected_components
from outletlens.session import Workspace
from outletlens.sources.tables import read_table

SHINGLE_CHARS = 5
#: Lines are linked if this many hundredths of their shingles are common to both.
LEAST_PERCENT = 75
#: Lines are cut in UTF-32, where a character's place follows from its number.
CHAR_BYTES = 4
PERMUTATIONS = 10
#: The signature values of each band: one of each quarter of them, and no two values share two bands.
#: Lines share a band with probability 0.992 at a similarity of 0.75, 0.998 at 0.8 and 0.9996 at 0.85.
BANDS = [[5 * quarter + (first + quarter * step) % 5 for quarter in range(4)] for first in range(5) for step in range(5)]
#: Exclusive or with a constant puts evenly spread hashes in another order.
ORDERS = [int.from_bytes(hashlib.sha256(bytes([k])).digest()[:8], "big", signed=True) for k in range(PERMUTATIONS)]
#: Bits of each signature value in a sketch, and in how many values the sketches of linked lines may differ. Lines with a
#: similarity of 0.75 that share a band differ in more with probability 0.0001.
SKETCH_BITS, MOST_DIFFERENT = 6, 11
#: Size of the bit tables that rule out nearly all unlike pairs in crowded buckets; a power of two.
PARITY_LONGS = 16
#: Columns of a signature, and how many of its bands are put in buckets at a time.
SIGNATURE = [f"{end}{k}" for end in ("low", "high") for k in range(PERMUTATIONS)]
#: Columns of a sketch: one number for the smallest hashes and one for the largest.
SKETCH = ["sketch_low", "sketch_high"]
OTHER_SKETCH = [f"other_{c}" for c in SKETCH]
BANDS_AT_ONCE = 5


def _shingle_places(coded: Column) -> Column:
    """Where the shingles of a line in UTF-32 start, from 1. A line shorter than a shingle is one itself."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(coded) - (SHINGLE_CHARS * CHAR_BYTES - 1), F.lit(1)), F.lit(CHAR_BYTES))


def _shingle(coded: Column, at: Column) -> Column:
    """The shingle that starts at byte ``at``."""
    return F.substr(coded, at, F.lit(SHINGLE_CHARS * CHAR_BYTES))


def _shingle_set(line: Column) -> Column:
    """The distinct hashes of a line's shingles."""
    # as the element of an array, the line is encoded once and not for each shingle
    return F.get(F.transform(F.array(F.encode(line, "UTF-32")), lambda coded: F.array_distinct(
        F.transform(_shingle_places(coded), lambda at: F.hash(_shingle(coded, at))))), F.lit(0))


def _lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, row_key, at, line, node)`` for each line that isn't empty."""
    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                            F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return rows.withColumn("line", F.trim("line")).where("line <> ''").withColumn("node", F.xxhash64("line"))


def _signatures(lines: DataFrame) -> DataFrame:
    """``(node, low0, ..., high0, ...)``: the signature of each distinct line, in 31 bits a value."""
    coded = lines.select("node", F.encode("line", "UTF-32").alias("coded"))
    hashed = coded.select("node", "coded", F.explode(_shingle_places(F.col("coded"))).alias("at")).select(
        "node", F.xxhash64(_shingle(F.col("coded"), F.col("at"))).alias("hash"))
    permuted = [F.col("hash").bitwiseXOR(F.lit(order)) for order in ORDERS]
    values = hashed.groupBy("node").agg(*[F.min(p).alias(f"low{k}") for k, p in enumerate(permuted)],
                                        *[F.max(p).alias(f"high{k}") for k, p in enumerate(permuted)])
    return values.select("node", *[F.col(v).bitwiseAND(F.lit(2**31 - 1)).cast("int").alias(v) for v in SIGNATURE])


def _shared_buckets(signatures: DataFrame, work: Workspace) -> DataFrame:
    """``(bucket, node)``: each line in those buckets of its bands where it meets one with a similar sketch.

    A few bands at a time, since the rows for all bands take twice the space of the text. The more lines there are, the
    more of them meet unlike ones by chance; those go here.
    """
    found = []
    for first in range(0, len(BANDS), BANDS_AT_ONCE):
        bands = [F.xxhash64(F.lit(n), *[SIGNATURE[k] for k in BANDS[n]]) for n in range(first, min(first + BANDS_AT_ONCE, len(BANDS)))]
        members = signatures.select("node", *_sketch(), F.explode(F.array(*bands)).alias("bucket"))
        met = work.save(members.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1").drop("size"),
                        f"met-{first}")
        others = met.toDF("other_node", *OTHER_SKETCH, "other_bucket")
        similar = met.join(others, (F.col("bucket") == F.col("other_bucket")) & (F.col("node") != F.col("other_node"))
                           & _may_be_similar(), "left_semi")
        found.append(work.save(similar.select("bucket", "node"), f"members-{first}"))
        work.drop(f"met-{first}")
    return reduce(DataFrame.union, found)


def _sketch() -> list[Column]:
    """The lowest bits of each signature value, in the columns :data:`SKETCH`."""
    return [reduce(Column.bitwiseOR, [F.shiftleft(F.col(value).bitwiseAND(F.lit(2**SKETCH_BITS - 1)).cast("long"), SKETCH_BITS * k)
                                      for k, value in enumerate(SIGNATURE[first:first + PERMUTATIONS])]).alias(name)
            for name, first in zip(SKETCH, (0, PERMUTATIONS))]


def _may_be_similar() -> Column:
    """Whether a sketch and the other one agree in enough values."""
    def differences(one: str, other: str) -> Column:
        bits, width = F.col(one).bitwiseXOR(F.col(other)), 1
        while width < SKETCH_BITS:  # the lowest bit of each value collects the others
            step = min(width, SKETCH_BITS - width)
            bits, width = bits.bitwiseOR(F.shiftright(bits, step)), width + step
        return F.bit_count(bits.bitwiseAND(F.lit(sum(1 << (SKETCH_BITS * k) for k in range(PERMUTATIONS)))))

    return differences(SKETCH[0], OTHER_SKETCH[0]) + differences(SKETCH[1], OTHER_SKETCH[1]) <= MOST_DIFFERENT


def _texts(nodes: DataFrame, lines: DataFrame, work: Workspace) -> DataFrame:
    """``(node, line)``: the text of each line in ``nodes(node)``, once."""
    wanted = broadcast_if_small(work.save(nodes.distinct(), "nodes"))
    return lines.join(wanted, "node").select("node", "line").dropDuplicates(["node"])


def _parities(texts: DataFrame) -> DataFrame:
    """``(node, items, bits)``: the size of each line's shingle set and a bit table that each item flips a bit of.

    The tables of two sets differ in no more bits than the sets do in items.
    """
    item = texts.select("node", F.explode(_shingle_set(F.col("line"))).alias("item"))
    slot, bit = F.shiftright("item", 6).bitwiseAND(F.lit(PARITY_LONGS - 1)), F.expr("shiftleft(1L, item & 63)")
    flipped = [F.bit_xor(F.when(slot == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{k}") for k in range(PARITY_LONGS)]
    return item.groupBy("node").agg(F.count("*").alias("items"), *flipped).select(
        "node", "items", F.array(*[f"w{k}" for k in range(PARITY_LONGS)]).alias("bits"))


def _parities_allow() -> Column:
    """Whether the bit tables ``bits`` and ``other_bits`` leave room for enough common items."""
    different = sum((F.bit_count(F.get("bits", F.lit(k)).bitwiseXOR(F.get("other_bits", F.lit(k))))
                     for k in range(PARITY_LONGS)), F.lit(0))
    return different * (100 + LEAST_PERCENT) <= (F.col("items") + F.col("other_items")) * (100 - LEAST_PERCENT)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs(a, b, items)`` of lines that are similar enough, by their whole shingle sets.

    ``items`` is the size of both sets together. They are made from the texts where they are compared: a set takes several
    times the space of its line.
    """
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    common = F.size(F.array_intersect(_shingle_set(F.col("line_a")), _shingle_set(F.col("line_b"))))
    return both.where((100 + LEAST_PERCENT) * common >= LEAST_PERCENT * F.col("items")).select("a", "b")


def _across(mixed: DataFrame, parities: DataFrame, work: Workspace) -> DataFrame:
    """Pairs ``(a, b, items)`` that meet in a bucket of ``mixed(node, bucket, component, home)`` with sketches, lie in different components
    and may be similar.

    Most lines meet only unlike ones, by chance. Sketches tell which lines have a partner at all, and only those are compared by their bit tables.
    """
    def other(rows: DataFrame) -> DataFrame:
        return rows.select("bucket", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "bucket"])

    fits = (F.col("component") != F.col("other_component")) & _may_be_similar()

    def with_partner(rows: DataFrame, partners: DataFrame) -> DataFrame:
        partners = other(partners).withColumnRenamed("bucket", "other_bucket")
        return rows.join(partners, (F.col("bucket") == F.col("other_bucket")) & fits, "left_semi")

    # of two components in a bucket, one at least is not that of its centre
    outside = work.save(with_partner(mixed.where("component <> home"), mixed), "outside")
    partners = work.save(with_partner(mixed, outside), "partners")
    own = outside.union(partners).groupBy("node").agg(F.collect_set("bucket").alias("buckets"))  # one for each band at most
    parities = work.save(parities.join(own, "node"), "partner-parities")
    across = outside.join(parities, "node").join(other(partners.join(parities, "node")), "bucket").where(
        fits & _parities_allow() & ((F.col("other_component") == F.col("home")) | (F.col("node") < F.col("other_node")))
        & (F.array_min(F.array_intersect("buckets", "other_buckets")) == F.col("bucket")))  # once, not in each bucket they share
    pairs = work.save(across.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"),
                                     (F.col("items") + F.col("other_items")).alias("items")), "across")
    work.drop("outside", "partners", "partner-parities")
    return pairs


def _groups(lines: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` of all distinct lines that are linked to another one."""
    bucket = Window.partitionBy("bucket")
    signatures = work.save(_signatures(lines), "signatures")
    shared = _shared_buckets(signatures, work)
    sketches = work.save(signatures.select("node", *_sketch()), "sketches")
    work.drop("signatures")
    shared = shared.withColumn("size", F.count("*").over(bucket))
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    centre = F.max(F.struct("met", "node")).over(bucket)
    placed = work.save(shared.join(met, "node").withColumn("centre", centre).select("bucket", "node", "centre.node"
                                                                                     ).toDF("bucket", "node", "centre"), "placed")
    work.drop(*[f"members-{first}" for first in range(0, len(BANDS), BANDS_AT_ONCE)])
    met = placed.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = work.save(met.join(sketches.toDF("a", *SKETCH), "a").join(sketches.toDF("b", *OTHER_SKETCH), "b")
                      .where(_may_be_similar()).select("a", "b"), "pairs")
    texts = work.save(_texts(placed.select("node"), lines, work), "texts")
    parities = work.save(_parities(texts), "parities")
    likely = pairs.join(parities.toDF("a", "items", "bits"), "a").join(parities.toDF("b", "other_items", "other_bits"), "b").where(
        _parities_allow()).select("a", "b", (F.col("items") + F.col("other_items")).alias("items"))
    links = work.save(_linked(work.save(likely, "likely"), texts), "near-links")
    groups = work.save(connected_components(links, work), "groups")

    rows = placed.join(broadcast_if_small(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    home = F.max(F.when(F.col("node") == F.col("centre"), F.col("component"))).over(bucket)
    # buckets that are one component, or have no two members besides the centre, have nothing left to compare
    rows = rows.withColumn("home", home).withColumn("outside", F.max(F.col("component") != F.col("home")).over(bucket)).where(
        "outside and node <> centre").withColumn("left", F.count("*").over(bucket)).where("left > 1")
    mixed = work.save(rows.select("bucket", "node", "component", "home").join(sketches, "node"), "mixed")
    work.drop("placed", "nodes", "pairs", "likely", "sketches")
    late = work.save(_linked(_across(mixed, parities, work), texts), "late-links")
    work.drop("mixed", "across", "texts", "parities")
    if late.isEmpty():
        return groups
    again = Workspace(work.spark, "late-groups")
    return again.save(connected_components(late.union(links), again), "groups")


def duplicate_lines(documents: DataFrame) -> DataFrame:
    """The lines to take out of each row of ``documents(doc_id, text)``, as ``(row_key, dropped)``.

    ``dropped`` holds line numbers from 0; rows that keep all lines are left out. Of similar lines
    the one in the document with the smallest doc_id stays, the first one there. Equal lines
    are similar, however short, inner and outer documents alike. Rows that agree in doc_id and text count as one
    document. Null and empty texts have no lines to drop, and empty lines always stay.
    """
    work = Workspace(documents.sparkSession, "line-duplicates")
    lines = _lines(documents)
    groups = _groups(lines, work)
    equal = lines.groupBy("node").agg(F.count("*").alias("lines")).where("lines > 1").select("node")
    repeated = work.save(equal.join(groups, "node", "full").select("node", F.coalesce("component", "node").alias("component")), "repeated")
    places = work.save(lines.select("doc_id", "row_key", "at", "node").join(broadcast_if_small(repeated), "node")
                       .select("component", "doc_id", "row_key", "at"), "places")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "at")
    first = places.groupBy("component").agg(F.min(place).alias("first"))
    return (places.join(first, "component").where((F.col("row_key") != F.col("first.row_key")) | (F.col("at") != F.col("first.at")))
            .groupBy("row_key").agg(F.array_sort(F.collect_set("at")).alias("dropped")))


def drop_duplicate_lines(documents: DataFrame, counted: str = "dropped_lines") -> DataFrame:
    """``documents`` without near-duplicate lines; all columns stay, and so do documents left empty.

    A column ``counted`` (long) has the number of lines taken out of each text, in place of one of that name.
    """
    work = Workspace(documents.sparkSession, "dropped-lines")
    key, dropped, lines = (unused_name(documents, n) for n in ("dropped_key", "dropped_at", "text_lines"))
    found = work.save(duplicate_lines(documents).select(F.col("row_key").alias(key), F.col("dropped").alias(dropped)), "lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(
        F.concat_ws("\n", F.transform(kept, lambda i: F.get(lines, i))))
    joined = documents.join(found.hint("shuffle_hash"), row_key("doc_id", "text") == F.col(key), "left")
    return joined.withColumn(lines, F.when(F.col(dropped).isNotNull(), F.split("text", "\n"))).select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != counted],
        F.greatest(F.size(dropped), F.lit(0)).cast("long").alias(counted))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without near-duplicate lines, and how many lines went."""
    return drop_duplicate_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
