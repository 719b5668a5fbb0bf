"""Tag routing: every row carries the list of routes it belongs to.

``tag_rows`` adds an ``array<string>`` of tags (a row may take several, or
none); ``route`` selects one route; ``merge_routes`` brings routes back
together.  Routing is a projection and a filter, so it adds no shuffle, and
several routes read from one persisted input share a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, rules: dict[str, Column], name: str = "tags") -> DataFrame:
    """Add ``name`` = the tags whose condition holds for the row, in rule order."""
    return df.withColumn(name, F.array_compact(F.array(*[F.when(c, F.lit(t)) for t, c in rules.items()])))


def route(tagged: DataFrame, tag: str, name: str = "tags") -> DataFrame:
    """The rows tagged ``tag``."""
    return tagged.filter(F.array_contains(name, tag))


def merge_routes(*routes: DataFrame) -> DataFrame:
    """Union of routes by column name; duplicates are kept."""
    out = routes[0]
    for r in routes[1:]:
        out = out.unionByName(r)
    return out


def project_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Select columns by zero-based position; a position may repeat."""
    cols = df.columns
    return df.select(*[F.col(cols[i]) for i in positions])
