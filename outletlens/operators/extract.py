"""Extraction: a table of captured pages to a table of records.

Parsing HTML is the one step that needs Python. It runs in ``mapInArrow``: each task
takes Arrow batches of pages, parses every page once, and returns one row per page with
the capture's context columns passed through, the page ``status`` and an
``array<struct>`` of cards. ``html`` never leaves the task. Everything after that
(exploding cards, selecting attempts, cleaning, deduplication) is native Spark.

Callers filter captures (source, page kind, attempt, outlet type) before extraction so the
Parquet scan prunes rows and columns; Catalyst cannot see through ``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

import outletlens
from outletlens.operators import layouts as L
from outletlens.session import Workspace

# Ship the package's code with the tasks that parse pages, so executors need no install.
cloudpickle.register_pickle_by_value(outletlens)

#: Pages whose records are in a task's memory at once, however many a session puts in an Arrow batch.
PAGES_AT_ONCE = 100

PAGE_RESULT = [
    T.StructField("status", T.StringType()),
    T.StructField("has_container", T.BooleanType()),
    T.StructField("has_next", T.BooleanType()),
]


def card_struct(layout_name: str) -> T.StructType:
    layout = L.CARD_LAYOUTS[layout_name]
    return T.StructType([T.StructField("card_pos", T.IntegerType())]
                        + [T.StructField(f, T.StringType()) for f in layout.fields])


def _result_schema(df: DataFrame, extra: list[T.StructField]) -> T.StructType:
    context = [f for f in df.schema.fields if f.name != "html"]
    return T.StructType(context + extra)


def _arrow_fields(fields: list[T.StructField]) -> list[pa.Field]:
    return [pa.field(f.name, to_arrow_type(f.dataType)) for f in fields]


def _in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most :data:`PAGES_AT_ONCE`."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


def _map_pages(df: DataFrame, extra: list[T.StructField], page_fn) -> DataFrame:
    """Run ``page_fn(html) -> tuple of extra values`` over every page, keeping context columns."""
    schema = _result_schema(df, extra)
    context = [f.name for f in schema.fields[: len(schema.fields) - len(extra)]]
    extra_arrow = _arrow_fields(extra)

    def run(batches):
        for batch in _in_parts(batches):
            htmls = batch.column("html").to_pylist()
            results = [page_fn(h) for h in htmls]
            arrays = [batch.column(c) for c in context]
            for i, field in enumerate(extra_arrow):
                arrays.append(pa.array([r[i] for r in results], type=field.type))
            names = context + [f.name for f in extra_arrow]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, schema)


def parse_pages(captures: DataFrame, layout_name: str) -> DataFrame:
    """One row per capture: context columns, ``status``, ``has_container``, ``has_next``
    and ``cards`` (``array<struct<card_pos, ...fields>>``) read with the named layout.

    A table from :func:`parse_once` was read already; only the layout's fields are picked from it."""
    layout = L.CARD_LAYOUTS[layout_name]
    if "cards" in captures.columns:
        fields = ["card_pos", *layout.fields]
        return captures.drop("html").withColumn("cards", F.transform("cards", lambda c: F.struct(*[c[f].alias(f) for f in fields])))
    extra = PAGE_RESULT + [T.StructField("cards", T.ArrayType(card_struct(layout_name)))]
    return _map_pages(captures, extra, layout.parse)


def explode_cards(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per card: the chosen context columns, then ``card_pos`` and the card fields."""
    keep = keep if keep is not None else [c for c in parsed.columns
                                         if c not in ("cards", "status", "has_container", "has_next")]
    return parsed.select(*keep, F.inline("cards"))


def record_seq(capture_seq="capture_seq", card_pos="card_pos"):
    """Encounter order of a card: ``capture_seq * 2^31 + card_pos``, a decimal that holds any two of them."""
    return F.col(capture_seq).cast("decimal(20,0)") * F.lit(Decimal(1 << 31)) + F.col(card_pos)


def extract_cards(captures: DataFrame, layout_name: str) -> DataFrame:
    """Cards of every page, one row each (``capture_seq, card_pos, fields...``)."""
    parsed = parse_pages(captures.select("capture_seq", "html"), layout_name)
    return explode_cards(parsed, ["capture_seq"])


# seed pages -------------------------------------------------------------------------------

def extract_list_items(captures: DataFrame, layout: str = "city_list") -> DataFrame:
    """Ordered labels of each captured list: ``capture_seq, pos, label`` (see
    :data:`~outletlens.operators.layouts.LIST_LAYOUTS`)."""
    item = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("label", T.StringType())])
    extra = [T.StructField("items", T.ArrayType(item))]
    parsed = _map_pages(captures.select("capture_seq", "html"), extra, lambda h: (L.read_list(h, layout),))
    return parsed.select("capture_seq", F.inline("items"))


def extract_menu_options(captures: DataFrame, layout: str = "select", name: str | None = None) -> DataFrame:
    """Entries of a dropdown of each page: ``capture_seq, menu, pos, value, label``; by default
    the first ``select`` (see :func:`~outletlens.operators.layouts.read_menu`)."""
    item = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("value", T.StringType()),
                         T.StructField("label", T.StringType())])
    extra = [T.StructField("menu", T.StringType()), T.StructField("items", T.ArrayType(item))]
    parsed = _map_pages(captures.select("capture_seq", "html"), extra, lambda h: L.read_menu(h, layout, name))
    return parsed.select("capture_seq", "menu", F.inline("items"))


def extract_city_tree_raw(captures: DataFrame) -> DataFrame:
    """State and raw city labels of each directory page:
    ``capture_seq, state_pos, state, city_pos, city_raw``."""
    state = T.StructType([T.StructField("state_pos", T.IntegerType()), T.StructField("state", T.StringType()),
                          T.StructField("cities", T.ArrayType(T.StringType()))])
    extra = [T.StructField("states", T.ArrayType(state))]
    parsed = _map_pages(captures.select("capture_seq", "html"), extra, lambda h: (L.read_city_tree(h),))
    states = parsed.select("capture_seq", F.inline("states"))
    return states.select("capture_seq", "state_pos", "state",
                         F.posexplode("cities").alias("city_pos", "city_raw"))


# all profiles in one pass -----------------------------------------------------------------

#: Card fields of every profile together, for a table covering all of them.
ALL_CARD_FIELDS = ("name", "address", "email", "phone", "mail")


def _parse_by_source(source, html):
    layout = L.CARD_LAYOUTS.get(source)
    if layout is None:
        return None, None, None, []
    status, has_container, has_next, cards = layout.parse(html)
    return status, has_container, has_next, cards


def parse_pages_any(captures: DataFrame) -> DataFrame:
    """Like :func:`parse_pages`, choosing each page's layout by its ``source`` column, so
    a table of mixed profiles is scanned and parsed once. Unknown profiles get a null status."""
    card = T.StructType([T.StructField("card_pos", T.IntegerType())]
                        + [T.StructField(f, T.StringType()) for f in ALL_CARD_FIELDS])
    extra = PAGE_RESULT + [T.StructField("cards", T.ArrayType(card))]
    schema = _result_schema(captures, extra)
    context = [f.name for f in schema.fields[: len(schema.fields) - len(extra)]]
    extra_arrow = _arrow_fields(extra)

    def run(batches):
        for batch in _in_parts(batches):
            sources = batch.column("source").to_pylist()
            htmls = batch.column("html").to_pylist()
            results = [_parse_by_source(s, h) for s, h in zip(sources, htmls)]
            arrays = [batch.column(c) for c in context]
            for i, field in enumerate(extra_arrow):
                arrays.append(pa.array([r[i] for r in results], type=field.type))
            yield pa.RecordBatch.from_arrays(arrays, names=context + [f.name for f in extra_arrow])

    return captures.mapInArrow(run, schema)


def parse_once(captures: DataFrame, work: Workspace) -> DataFrame:
    """``captures`` with every page read by its profile's layout, for jobs that need several profiles.

    The result stands for the capture table wherever pages are parsed with :func:`parse_pages`. Its
    ``html`` is only null or not, as it says whether a page was fetched."""
    parsed = parse_pages_any(captures.withColumn("_fetched", F.when(F.col("html").isNotNull(), "")))
    return work.save(parsed.withColumnRenamed("_fetched", "html"), "parsed-pages")
