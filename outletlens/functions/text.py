"""Text cleaning as native Spark column expressions.

All of these run inside whole-stage code generation; none calls Python. Java regular
expressions differ from Python's in what counts as a digit, a word character and
whitespace, so the classes are spelled out:

* ``WS``   Unicode whitespace, the characters for which Python's ``str.isspace`` is true;
* ``WORD`` letters, numbers and underscore in any script;
* digits are ``\\p{Nd}``, decimal digits in any script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Regex class of Unicode whitespace (tab to carriage return, the four separators
#: 0x1C-0x1F, next line 0x85 and every Unicode space or line/paragraph separator).
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

#: Regex class of word characters: letters, numbers and underscore in any script.
WORD = r"[\p{L}\p{N}_]"

#: The 29 whitespace characters, for ``btrim``: tab to carriage return, 0x1C-0x1F, space,
#: next line, no-break space, ogham space, the spaces 0x2000-0x200A, line and paragraph
#: separators, narrow no-break space, medium mathematical space and ideographic space.
WS_CHARS = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))

#: Six decimal digits with no word character directly before or after.
PIN_PATTERN = rf"(?<!{WORD})(\p{{Nd}}{{6}})(?!{WORD})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trim Unicode whitespace at both ends; inner text and case unchanged."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def collapse_whitespace(c) -> Column:
    """Turn every run of Unicode whitespace into one space, then trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WS + "+", " "))


def remove_newlines(c) -> Column:
    """Delete every ``\\n``; nothing else changes."""
    return F.regexp_replace(_col(c), "\n", "")


def extract_postal_code(c) -> Column:
    """The leftmost run of exactly six decimal digits between word boundaries, else null.

    Digits of any script match and are returned as written; no validity check.
    """
    return F.nullif(F.regexp_extract(_col(c), PIN_PATTERN, 1), F.lit(""))


def strip_label_annotations(c) -> Column:
    """Remove ``(digits)`` annotations, then any shortest ``(...)``, each with the
    whitespace before it. No final trim, so ``'A (b (c) d)'`` becomes ``'A d)'``."""
    no_counts = F.regexp_replace(_col(c), WS + r"*\(\p{Nd}+\)", "")
    return F.regexp_replace(no_counts, WS + r"*\([^\n]*?\)", "")


def join_stripped(nodes) -> Column:
    """Trim each text node and concatenate them with nothing in between."""
    return F.array_join(F.transform(_col(nodes), strip_text), "")


def heading_without_badge(has_span, first_child, nodes) -> Column:
    """A heading's name without its badge: the first child node trimmed when the heading holds
    a ``span``, else all its text nodes trimmed and joined with nothing."""
    return F.when(_col(has_span), strip_text(first_child)).otherwise(join_stripped(nodes))


def assemble_address(lines) -> Column:
    """An address from its lines (each line's text nodes already joined): the first three,
    trailing commas removed, joined by ', ', then whitespace runs collapsed and ends trimmed.
    An empty line keeps its separator."""
    first_three = F.slice(_col(lines), 1, 3)
    return collapse_whitespace(F.array_join(F.transform(first_three, lambda x: F.regexp_replace(x, ",+$", "")), ", "))


def run_date_text(d) -> Column:
    """A date as ``dd-MM-yyyy``, the form used in export file names."""
    return F.date_format(_col(d), "dd-MM-yyyy")


def search_text(city, state, country: str = "India") -> Column:
    """Search string ``strip(city) + ', ' + state + ', India'``.

    ``concat`` (not ``concat_ws``) so that a missing part gives a missing key."""
    return F.concat(strip_text(city), F.lit(", "), _col(state), F.lit(f", {country}"))


def state_url(template: str, state) -> Column:
    """A per-state locator address: ``template`` with ``{state}`` replaced by the state as
    written (no escaping, so spaces stay spaces)."""
    head, tail = template.split("{state}", 1)
    return F.concat(F.lit(head), _col(state), F.lit(tail))


def phrase_pattern(term: str) -> str:
    """Java regex matching ``term`` as a whole phrase, ignoring case (any script)."""
    quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return f"(?iu)(?<!{WORD}){quoted}(?!{WORD})"


def phrase_pattern_col(term) -> Column:
    """:func:`phrase_pattern` built from a column, for matching against a term table."""
    quoted = F.concat(F.lit("\\Q"), F.replace(_col(term), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit(f"(?iu)(?<!{WORD})"), quoted, F.lit(f"(?!{WORD})"))
