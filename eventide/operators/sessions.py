"""Sessions of a key: rows that follow each other without a long quiet gap.

Rows of one key less than a gap apart are always in the same session.  So each
key is first cut into slices of one gap's width, which combine before the
shuffle, and only the slices are put in order.  A key has at most one slice per
gap of time, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import duration_us


def gap_slice(time: str, gap: str) -> Column:
    """Start, in epoch microseconds, of the slice that holds a timestamp."""
    us = F.unix_micros(time)
    return us - F.pmod(us, F.lit(duration_us(gap)))


def number_slices(slices: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Add ``session_start`` to rows with ``keys``, ``slice`` and the slice's ``first`` and ``last`` time.

    A row at most ``gap`` after the one before it belongs to the same session.
    """
    w = Window.partitionBy(*keys).orderBy("slice")
    joins = F.col("first") <= F.lag("last").over(w) + F.expr(f"INTERVAL {gap}")
    opened = slices.withColumn("_opened", F.when(F.coalesce(joins, F.lit(False)), None).otherwise(F.col("first")))
    return opened.withColumn("session_start", F.last("_opened", ignorenulls=True).over(w)).drop("_opened")


def with_sessions(rows: DataFrame, keys: list[str], time: str, gap: str) -> DataFrame:
    """``rows`` with the start of their session as ``session_start``; keys and times are not null."""
    sliced = rows.withColumn("slice", gap_slice(time, gap))
    slices = sliced.groupBy(*keys, "slice").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    numbered = number_slices(slices, keys, gap).select(*keys, "slice", "session_start")
    return sliced.join(numbered, [*keys, "slice"]).drop("slice")
