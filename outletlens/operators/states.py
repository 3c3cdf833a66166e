"""Resolving a record's state from its own address and from its city's other records.

``match_state_terms`` finds the first vocabulary term, in priority order, that occurs in the
address as a whole phrase ignoring case. The vocabulary is a small dimension table: when
it has at most :data:`MAX_INLINE_TERMS` terms it is read once on the driver and compiled into
one ``coalesce(when(rlike ...), ...)`` expression, evaluated in generated code with no
shuffle and stopping at the first hit. A larger vocabulary is matched with an equi-join
instead: address words join the first word of each term, candidates are confirmed with
the same phrase pattern and the best priority wins per record.

``first_known_state`` and ``fill_from_group`` spread a city's first resolved state to its
unresolved records with an aggregate and a join, not a window, so a hot city is
pre-aggregated on the map side and the join can be broadcast or skew-split by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions.text import WORD, phrase_pattern, phrase_pattern_col

UNKNOWN = "Unknown"

#: Largest vocabulary compiled into a single expression.
MAX_INLINE_TERMS = 256


def load_terms(terms: DataFrame, limit: int = MAX_INLINE_TERMS) -> list[str] | None:
    """Terms in priority order, or None when there are more than ``limit``."""
    rows = terms.select("priority", "term").orderBy("priority").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r["term"] for r in rows if r["term"] is not None]


def state_rank(address: Column, term_list: list[str], lowered: Column | None = None) -> Column:
    """1-based position in ``term_list`` of the first term found in ``address`` as a whole
    phrase, null when none is.

    ``lowered`` (``lower(address)``, computed once per row) enables a cheap exact prefilter:
    for an ASCII address (byte length equal to character length) and an ASCII term, a
    case-insensitive match needs ``lowered`` to contain the lower-cased term, so the regular
    expression runs only for candidates. Other addresses and terms always run it."""
    ascii_address = F.octet_length(address) == F.length(address)
    hits = []
    for i, t in enumerate(term_list):
        match = address.rlike(phrase_pattern(t))
        if lowered is not None and t.isascii():
            match = (~ascii_address | lowered.contains(F.lit(t.lower()))) & match
        hits.append(F.when(match, F.lit(i + 1)))
    return F.coalesce(*hits)


def _raw_sql_literal(text: str) -> str | None:
    """``text`` as a raw SQL string literal (no escape processing), or None when it holds
    both quote characters."""
    for quote in ("'", '"'):
        if quote not in text:
            return f"r{quote}{text}{quote}"
    return None


def _quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def state_rank_expr(address: str, term_list: list[str], lowered: str | None = None) -> Column | None:
    """:func:`state_rank` for named columns as one SQL ``CASE`` expression, built in a single
    call instead of several per term; None when a term cannot be written as a raw literal."""
    addr = _quoted_name(address)
    low = _quoted_name(lowered) if lowered else None
    branches = []
    for i, t in enumerate(term_list):
        pattern, needle = _raw_sql_literal(phrase_pattern(t)), _raw_sql_literal(t.lower())
        if pattern is None or needle is None:
            return None
        cond = f"{addr} RLIKE {pattern}"
        if low is not None and t.isascii():
            cond = f"(octet_length({addr}) <> length({addr}) OR contains({low}, {needle})) AND {cond}"
        branches.append(f"WHEN {cond} THEN {i + 1}")
    if not branches:
        return F.lit(None).cast("int")
    return F.expr("CASE " + " ".join(branches) + " END")


def rank_to_term(rank: Column, term_list: list[str], unknown: str = UNKNOWN) -> Column:
    """The term at a 1-based ``rank`` of ``term_list``, ``unknown`` for a null rank.

    ``get`` (0-based, null for a null index) rather than ``element_at``, which returns the
    last element of a literal array for a null index."""
    return F.coalesce(F.get(F.array(*[F.lit(t) for t in term_list]), rank - F.lit(1)), F.lit(unknown))


def state_from_terms(address: Column, term_list: list[str], unknown: str = UNKNOWN,
                     lowered: Column | None = None) -> Column:
    """The first term (in list order) found in ``address`` as a whole phrase, else ``unknown``."""
    return rank_to_term(state_rank(address, term_list, lowered), term_list, unknown)


def _term_hits(df: DataFrame, terms: DataFrame, address: str, key: str) -> DataFrame:
    """``key, priority, term`` of every vocabulary term that occurs in ``address`` as a whole phrase."""
    word_split = r"[^\p{L}\p{N}_]+"
    vocab = terms.select(
        "priority", "term",
        F.lower(F.regexp_extract("term", rf"({WORD}+)", 1)).alias("_first"),
        phrase_pattern_col(F.col("term")).alias("_pattern"),
    ).where("term is not null")
    # terms are looked up by the first word in them; those without any word by the empty string
    found = F.array_union(F.split(F.lower(F.col(address)), word_split), F.array(F.lit("")))
    words = df.select(key, address, F.explode(found).alias("_first"))
    return words.join(vocab, "_first").where(F.expr(f"`{address}` rlike _pattern")).select(key, "priority", "term")


def all_terms(addresses: DataFrame, terms: DataFrame, address: str = "address", out: str = "named_states") -> DataFrame:
    """``address, out``: all vocabulary terms in each distinct address, each once and by priority; never an empty list.

    The vocabulary is joined by the first word of its terms, so its size hardly matters."""
    found = F.array_sort(F.collect_set(F.struct("priority", "term")))
    hits = _term_hits(addresses.select(address, F.col(address).alias("_text")).distinct(), terms, "_text", address)
    return hits.groupBy(address).agg(F.array_distinct(found["term"]).alias(out))


def _match_by_join(df: DataFrame, terms: DataFrame, address: str, key: str, out: str) -> DataFrame:
    hits = _term_hits(df, terms, address, key).groupBy(key).agg(F.min_by("term", "priority").alias(out))
    return (df.join(hits, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(UNKNOWN))))


def match_state_terms(df: DataFrame, terms: DataFrame, address: str = "address", out: str = "state",
                      key: str = "seq", max_inline: int = MAX_INLINE_TERMS, rank: str | None = None,
                      term_list: list[str] | None = None) -> DataFrame:
    """Add ``out``: the highest-priority term found in ``address``, else ``'Unknown'``.

    With an inline vocabulary and ``rank`` given, also add ``rank``: the term's 1-based
    position in priority order (null when none), an integer that later aggregates can carry
    instead of the term. ``term_list`` passes a vocabulary already read with
    :func:`load_terms`. ``key`` must identify rows; it is used only when the vocabulary is
    too large to inline."""
    term_list = term_list if term_list is not None else load_terms(terms, max_inline)
    if term_list is not None:
        lowered = "_lowered_" + out
        rank_name = rank or "_rank_" + out
        rank_col = state_rank_expr(address, term_list, lowered)
        if rank_col is None:
            rank_col = state_rank(F.col(address), term_list, lowered=F.col(lowered))
        matched = (df.withColumn(lowered, F.lower(F.col(address)))
                   .withColumn(rank_name, rank_col)
                   .withColumn(out, rank_to_term(F.col(rank_name), term_list))
                   .drop(lowered))
        return matched if rank else matched.drop(rank_name)
    return _match_by_join(df, terms, address, key, out)


def is_known(state: Column) -> Column:
    return state.isNotNull() & (state != "") & (state != UNKNOWN)


def update_unresolved(df: DataFrame, column: str, replacement, sentinels=("", UNKNOWN)) -> DataFrame:
    """Overwrite ``column`` only where it is null or still holds a sentinel ('' or
    'Unknown'), and only with a non-null ``replacement``; resolved values never change."""
    current = F.col(column)
    new = replacement if isinstance(replacement, Column) else F.col(replacement)
    open_value = current.isNull() | current.isin(*sentinels)
    return df.withColumn(column, F.when(open_value & new.isNotNull(), new).otherwise(current))


def first_known_state(df: DataFrame, group: list[str], state: str = "state", order: str = "seq",
                      rank: str | None = None, term_list: list[str] | None = None) -> DataFrame:
    """Per group, the state of the first row (lowest ``order``) whose state is known.

    Columns: ``group..., state, first_seq, rows``; groups without a known row are absent.
    Given the ``rank`` column of :func:`match_state_terms` and its ``term_list``, the
    aggregate carries the integer rank and decodes it afterwards: ``min_by`` over an int and
    a long runs as a hash aggregate, over a string it needs a sort aggregate."""
    if rank is not None and term_list is not None:
        known_order = F.when(F.col(rank).isNotNull(), F.col(order))
        return (df.groupBy(*group)
                .agg(F.min_by(F.col(rank), known_order).alias("_first_rank"),
                     F.min(known_order).alias("first_seq"),
                     F.count(F.lit(1)).alias("rows"))
                .where(F.col("first_seq").isNotNull())
                .select(*group, rank_to_term(F.col("_first_rank"), term_list).alias(state), "first_seq", "rows"))
    known_order = F.when(is_known(F.col(state)), F.col(order))
    return (df.groupBy(*group)
            .agg(F.min_by(F.col(state), known_order).alias(state),
                 F.min(known_order).alias("first_seq"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("first_seq").isNotNull()))


def join_group_value(df: DataFrame, per_group: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Left-join ``per_group`` (unique on ``keys``) to ``df`` to add ``value``; a row with a
    null key gets none.

    The join uses null-safe equality, and null keys are masked afterwards. A plain equality
    would make Catalyst infer ``isnotnull`` filters on the grouped side only, and those filters
    sink below the shuffle both sides share. The two subtrees would then differ, and the input
    (page parsing included) would be computed twice instead of the shuffle being reused."""
    side = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys], F.col(value))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    joined = df.join(side, cond, "left").drop(*[f"_g_{k}" for k in keys])
    return joined.withColumn(value, F.when(~any_null, F.col(value)))


def fill_from_group(df: DataFrame, firsts: DataFrame, group: list[str], state: str = "state",
                    filled: str | None = "filled") -> DataFrame:
    """Unresolved rows take their group's first known state; known states never change.

    ``firsts`` is :func:`first_known_state` output (unique per group), so row count is kept."""
    lookup = firsts.select(*group, F.col(state).alias("_group_state"))
    joined = join_group_value(df, lookup, group, "_group_state")
    take = ~is_known(F.col(state)) & F.col("_group_state").isNotNull()
    out = joined.withColumn("_take", take)
    out = out.withColumn(state, F.when(F.col("_take"), F.col("_group_state")).otherwise(
        F.coalesce(F.nullif(F.col(state), F.lit("")), F.lit(UNKNOWN))))
    if filled:
        out = out.withColumn(filled, F.col("_take"))
    return out.drop("_group_state", "_take")
