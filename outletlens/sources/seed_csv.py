"""Parsing the seed city file (``name_of_city,state_name,Value``) from its raw lines.

The file arrives as one row per line (``line_no``, ``line``), so parsing is a projection:
one trailing carriage return is removed, then a regular expression accepts lines of
exactly three CSV fields (comma separated, double-quote quoting, ``""`` an escaped quote,
no trimming). Other lines go to a quarantine table with a reason. No Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Header line of the seed file.
SEED_HEADER = "name_of_city,state_name,Value"

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_PLAIN = r'((?:[^",][^,]*)?)'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
#: A line of exactly three fields; groups (2k+1, 2k+2) are field k quoted / unquoted.
THREE_FIELDS = rf"^{_FIELD},{_FIELD},{_FIELD}\z"


def _field(line, k: int):
    quoted = F.regexp_extract(line, THREE_FIELDS, 2 * k + 1)
    plain = F.regexp_extract(line, THREE_FIELDS, 2 * k + 2)
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), plain)


def _clean_lines(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    return lines.select("line_no", text.alias("_text")).where(F.col("_text") != F.lit(SEED_HEADER))


def read_seed_csv(lines: DataFrame) -> DataFrame:
    """Seeds in file order: ``pos, name_of_city, state_name, value`` (spaces kept)."""
    clean = _clean_lines(lines).where(F.col("_text").rlike(THREE_FIELDS))
    line = F.col("_text")
    return clean.select(F.col("line_no").alias("pos"), _field(line, 0).alias("name_of_city"),
                        _field(line, 1).alias("state_name"), _field(line, 2).alias("value"))


def quarantined_seed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with ``line_no, line, reason`` (``unclosed_quote`` or ``field_count``)."""
    bad = _clean_lines(lines).where(~F.col("_text").rlike(THREE_FIELDS))
    quotes = F.length(F.col("_text")) - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    reason = F.when(quotes % 2 == 1, F.lit("unclosed_quote")).otherwise(F.lit("field_count"))
    return bad.select("line_no", F.col("_text").alias("line"), reason.alias("reason"))


def seed_file_lines(spark, path: str) -> DataFrame:
    """The lines of a seed file as ``line_no, line`` (numbered from 1 in file order), ready for
    :func:`read_seed_csv`. The file is read whole so its line order is kept; a seed file is a
    short list of cities. Lines end with ``\\n``; a trailing ``\\r`` stays for the parser."""
    pieces = spark.read.text(path, wholetext=True).select(F.split(F.col("value"), "\n").alias("p"))
    lines = pieces.select(F.size("p").alias("_n"), F.posexplode("p").alias("pos", "line"))
    # a final line end leaves one empty piece, which is not a line
    trailing = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
