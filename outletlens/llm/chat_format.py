"""Chat formatting: records of several layouts become one training text with a loss mask.

The layout of a record is recognised by its fingerprint, a hash of the nested field paths that
hold a value. Each known fingerprint selects a declarative mapping to canonical turns (role and
text), so a table may mix layouts row by row, as reading JSON files of several kinds gives.

The template writes ``<|turn|>role<|text|>text<|end|>`` per turn. Control strings of this and of
other common templates are escaped inside roles and texts: a backslash after their first
character keeps tokenizers from reading them, and is taken out again when reading back.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outletlens.sources.tables import read_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: this template's markers (``<|``), and
#: those of templates that use ``<s>``, ``[INST]``, ``<<SYS>>`` or ``<start_of_turn>``.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>|(?:start|end)_of_turn>"

#: Layouts: the paths that hold values, and the parts that their turns come from, in order. A part is one turn
#: (role, path of its text) or a list of turns (path of the list, field of the role, field of the text).
LAYOUTS: dict[tuple[str, ...], list[tuple[str, ...]]] = {
    ("messages.content", "messages.role"): [("messages", "role", "content")],
    ("messages.content", "messages.role", "system"): [("system", "system"), ("messages", "role", "content")],
    ("conversations.from", "conversations.value"): [("conversations", "from", "value")],
    ("conversations.from", "conversations.value", "system"): [("system", "system"), ("conversations", "from", "value")],
    ("prompt", "response"): [("user", "prompt"), ("assistant", "response")],
    ("prompt", "response", "system"): [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    ("completion", "prompt"): [("user", "prompt"), ("assistant", "completion")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("input", "instruction", "output"): [("user", "instruction"), ("user", "input"), ("assistant", "output")],
}
#: Paths that tell layouts apart. All other columns, such as ids and dates, say nothing about the layout.
KNOWN_PATHS = {path for paths in LAYOUTS for path in paths}
#: Roles whose texts the loss applies to.
ASSISTANT_ROLES = ("assistant", "gpt", "bot", "model")
TURNS = "array<struct<role:string,text:string>>"


def _bodies(schema: StructType, prefix: str = "") -> Iterator[tuple[str, StructType]]:
    """The record itself and every struct in it, as (path with a final dot, its fields)."""
    yield prefix, schema
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from _bodies(field.dataType, f"{prefix}`{field.name}`.")


def _paths(prefix: str, body: StructType) -> dict[str, Column]:
    """Each known field path below ``prefix`` with the test whether a record has a value there."""
    out: dict[str, Column] = {}
    for field in body.fields:
        here, inner = F.col(f"{prefix}`{field.name}`").isNotNull(), getattr(field.dataType, "elementType", None)
        names = [f"{field.name}.{n}" for n in inner.fieldNames()] if isinstance(inner, StructType) else [field.name]
        out |= {name: here for name in names if name in KNOWN_PATHS}
    return out


def fingerprint(paths: dict[str, Column]) -> Column:
    """Hash of those of the sorted ``paths`` that hold a value in a record."""
    return F.xxhash64(F.concat_ws("\n", *[F.when(paths[p], F.lit(p)) for p in sorted(paths)]))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with a column ``turns``, an array of (role, text) in order; another column of that name is replaced.

    The layout may stand in the record itself or in a struct of it; the outermost one counts. Roles stay as
    given. Records of an unknown layout, empty ones among them, get null. Null roles and texts are empty.
    """
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    def turns_of(part: tuple[str, ...], prefix: str) -> Column:
        if len(part) == 2:
            return F.array(turn(F.lit(part[0]), F.col(f"{prefix}`{part[1]}`")))
        items, role, text = part
        return F.transform(F.col(f"{prefix}`{items}`"), lambda item: turn(item[role], item[text]))

    found = [F.lit(None).cast(TURNS)]
    for prefix, body in _bodies(records.schema):
        paths = _paths(prefix, body)
        for layout, parts in LAYOUTS.items():
            if paths.keys() >= set(layout):
                made = F.concat(*[turns_of(part, prefix) for part in parts])
                found.append(F.when(fingerprint(paths) == F.xxhash64(F.lit("\n".join(layout))), made))
    return records.withColumn("turns", F.coalesce(*found))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def format_turns(records: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` (the training text) and ``loss_spans``.

    A span is the place (start from 0, length, in characters) of an assistant's text in
    ``formatted``, where the loss applies. Null or no turns give an empty text without spans.
    """
    parts = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(TURN), escape(x["role"]), F.lit(TEXT)).alias("head"), escape(x["text"]).alias("body"),
        x["role"].isin(*ASSISTANT_ROLES).alias("loss")))
    rows = records.withColumn("turns", parts)
    sizes = F.transform("turns", lambda x: F.length(x["head"]) + F.length(x["body"]) + len(END))
    # running ends of the turns; a conversation's turns are few next to their characters
    ends = F.aggregate("sizes", F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
    spans = F.transform("turns", lambda x, i: F.struct(
        (F.get("ends", i) + F.length(x["head"])).alias("start"), F.length(x["body"]).alias("length"), x["loss"].alias("loss")))
    text = F.concat_ws("", F.transform("turns", lambda x: F.concat(x["head"], x["body"], F.lit(END))))
    return (rows.withColumn("sizes", sizes).withColumn("ends", ends)
            .withColumn("formatted", text)
            .withColumn("loss_spans", F.coalesce(F.transform(F.filter(spans, lambda s: s["loss"]), lambda s: F.struct(
                s["start"], s["length"])), F.array()))
            .drop("turns", "sizes", "ends"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(F.substring_index(x, TURN, -1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(x, TEXT, -1)).alias("text")))


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def conversation_records(turns: DataFrame) -> DataFrame:
    """One record of ``messages`` per conversation of ``turns(conv_id, turn, role, text)``.

    Turns stand in order of their number; equal numbers are ordered by role and text, and null
    numbers come first. Repeated rows are turns of their own.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["role"], x["content"])).alias("messages"))


def record_digests(records: DataFrame) -> DataFrame:
    """Format records of any known layouts, keyed by ``conv_id``, and describe what reads back from the formatted texts."""
    done = format_turns(canonical_turns(records)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.concat_ws("", read_loss_texts(F.col("formatted"), F.col("loss_spans"))).alias("loss"))
    said = F.concat_ws("", F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all formatted conversations."""
    return record_digests(conversation_records(read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"])))
