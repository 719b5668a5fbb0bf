"""The space-separated two-column file dialect: ``#`` quotes fields and starts comments.

A line starting with ``#`` is a comment and empty lines are skipped.  Fields
are separated by single spaces; a field starting with ``#`` runs to the next
``#`` and may hold spaces (the quotes are removed).  Only lines with exactly
two fields are kept; a leading space makes an empty first field and so a
line of three.  Tabs are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# field = '#...#' (quoted, may hold spaces) or a run without spaces that does
# not start with '#'; possibly empty.  A line = field ' ' field.
_FIELD = r"(?:#([^#]*)#|([^ #][^ ]*)?)"
PAIR_LINE = rf"^{_FIELD} {_FIELD}$"


def hash_quoted_pairs(lines: DataFrame, text: str = "line", line_no: str = "line_no") -> DataFrame:
    """Parse ``line_no, line`` rows into ``line_no, one, two``; other lines are dropped.

    A first field can never be quoted, because a line starting with ``#`` is a
    comment; the second is quoted when it starts with ``#``.
    """
    line = F.col(text)
    ok = line.rlike(PAIR_LINE) & ~line.startswith("#")
    after_first = F.expr(f"substr(`{text}`, instr(`{text}`, ' ') + 1)")
    one = F.regexp_extract(text, PAIR_LINE, 2)
    two = F.when(after_first.startswith("#"), F.regexp_extract(text, PAIR_LINE, 3)).otherwise(
        F.regexp_extract(text, PAIR_LINE, 4))
    return lines.filter(ok).select(line_no, one.alias("one"), two.alias("two"))


def read_hash_quoted_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in this dialect as ``one, two`` strings with an explicit schema."""
    return (spark.read.schema("one string, two string")
            .option("sep", " ").option("quote", "#").option("comment", "#")
            .option("mode", "DROPMALFORMED").csv(path))
