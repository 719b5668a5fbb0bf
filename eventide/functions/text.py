"""Tokenizers and trimming as JVM-side Column expressions.

All of them run inside whole-stage code generation; none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, digit or underscore; every other
# character (accented, Greek and CJK letters included) separates words.
WORD_CHARS = "A-Za-z0-9_"
NON_WORD_RUN = f"[^{WORD_CHARS}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(line: str | Column) -> Column:
    """Split at runs of non-word characters with the classic ``split("\\W+")`` edges.

    A line that starts with separators yields a leading empty token, trailing
    empty tokens are dropped, an empty line yields one empty token and a line
    made only of separators yields none: ``" a,b!"`` -> ``["", "a", "b"]``,
    ``""`` -> ``[""]``, ``"!!"`` -> ``[]``.
    """
    s = _col(line)
    stripped = F.regexp_replace(s, f"{NON_WORD_RUN}$", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, NON_WORD_RUN, -1)))


def word_runs(line: str | Column) -> Column:
    """The maximal runs of word characters, empty tokens dropped."""
    return F.regexp_extract_all(_col(line), F.lit(f"[{WORD_CHARS}]+"), 0)


def char_tokens(line: str | Column) -> Column:
    """One token per Unicode code point, spaces, tabs and line breaks included."""
    return F.regexp_extract_all(_col(line), F.lit("(?s)."), 0)


def java_trim(s: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (control characters and space)."""
    return F.regexp_replace(_col(s), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def trim_ws(s: str | Column, chars: str = r" \t") -> Column:
    """Remove leading and trailing characters of the given regex class body."""
    return F.regexp_replace(_col(s), rf"^[{chars}]+|[{chars}]+\z", "")


def comma_tokens(value: str | Column) -> Column:
    """Split a comma list: trailing empty pieces dropped, each piece trimmed.

    Leading and inner empty pieces survive as empty tokens, as with
    ``split(",")`` followed by ``trim``: ``"hello x, y"`` -> ``["hello x", "y"]``.
    """
    s = _col(value)
    stripped = F.regexp_replace(s, r",+\z", "")
    pieces = (F.when(stripped == "", F.array().cast("array<string>"))
              .otherwise(F.split(stripped, ",", -1)))
    return F.transform(pieces, lambda p: java_trim(p))


def json_string(value: str, field: str) -> Column:
    """A top-level JSON field if it is a string; NULL for numbers, objects and anything but one JSON object."""
    # The parser stops after the first value; inside brackets text behind it is an error, and a second value a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    found = F.try_variant_get(parsed, f"$[0].{field}", "variant")
    return F.when((F.schema_of_variant(found) == "STRING") & F.try_variant_get(parsed, "$[1]", "variant").isNull(),
                  F.try_variant_get(parsed, f"$[0].{field}", "string"))
