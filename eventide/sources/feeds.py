"""Parsers for the line-oriented socket feeds.

Every parser is a DataFrame -> DataFrame function of built-in expressions; a
line that does not parse is dropped (or, for the ingest jobs, routed to a
quarantine with a reason).  Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import epoch_ms, strict_int
from eventide.functions.text import json_string, trim_ws


def login_fields(df: DataFrame) -> DataFrame:
    """Split a login line ``user_id epoch_ms type`` into its fields.

    The line is trimmed of spaces, tabs and ``\\r`` and split on runs of spaces
    or tabs.  Adds ``n_fields``, ``user_id``, ``time`` (kept as text) and ``type``.
    """
    parts = F.split(trim_ws("line", r" \t\r"), r"[ \t]+", -1)
    return (df.withColumn("_parts", parts)
              .withColumn("n_fields", F.when(trim_ws("line", r" \t\r") == "", F.lit(0))
                          .otherwise(F.size("_parts")))
              .withColumn("user_id", F.get("_parts", 0))
              .withColumn("time", F.get("_parts", 1))
              .withColumn("type", F.get("_parts", 2))
              .drop("_parts"))


def login_events(lines: DataFrame) -> DataFrame:
    """Valid login events: ``line_seq, arrival_ts, user_id, time, type``.

    A valid line has exactly three fields; the time stays text.  Lines sent
    twice stay two events.
    """
    return (login_fields(lines.select("line_seq", "arrival_ts", "line"))
            .filter(F.col("n_fields") == 3)
            .select("line_seq", "arrival_ts", "user_id", "time", "type"))


def login_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed logins and the quarantine of lines that do not parse.

    Typed: ``line_seq, arrival_ts, user_id, event_ts, type`` where the time
    field must be ASCII digits (epoch milliseconds).  Quarantine:
    ``line_seq, line, reason`` with reason ``field_count`` or ``bad_time``.
    """
    parsed = (login_fields(lines.select("line_seq", "arrival_ts", "line"))
              .withColumn("event_ms", epoch_ms("time"))
              .withColumn("reason", F.when(F.col("n_fields") != 3, F.lit("field_count"))
                          .when(F.col("event_ms").isNull(), F.lit("bad_time"))))
    typed = (parsed.filter(F.col("reason").isNull())
             .select("line_seq", "arrival_ts", "user_id",
                     F.timestamp_millis("event_ms").alias("event_ts"), "type"))
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("line_seq", "line", "reason")
    return typed, quarantine


def keyed_value_events(lines: DataFrame) -> DataFrame:
    """Valid ``key value`` lines: ``line_seq, arrival_ts, key, value``.

    The line is trimmed of spaces and tabs and split on runs of them; it must
    have exactly two fields and the value must be a strict 32-bit integer.
    """
    trimmed = trim_ws("line", r" \t")
    parts = F.split(trimmed, r"[ \t]+", -1)
    return (lines.select("line_seq", "arrival_ts", "line")
            .withColumn("_parts", F.when(trimmed != "", parts))
            .filter(F.size("_parts") == 2)
            .withColumn("key", F.get("_parts", 0))
            .withColumn("value", strict_int(F.get("_parts", 1)))
            .filter(F.col("value").isNotNull())
            .select("line_seq", "arrival_ts", "key", "value"))


def keyed_line_keys(lines: DataFrame) -> DataFrame:
    """The key (first field) of every non-empty ``key value`` line, whatever follows it."""
    trimmed = trim_ws("line", r" \t")
    return (lines.select("line_seq", "arrival_ts", "line")
            .filter(trimmed != "")
            .select("line_seq", "arrival_ts", F.split(trimmed, r"[ \t]+", -1)[0].alias("key")))


TICK_LINE = r"^([^ \t]+) ([0-9]+)\z"


def tick_events(lines: DataFrame) -> DataFrame:
    """Clock lines ``key epoch_ms``: exactly a key, one space and digits.

    Returns ``line_seq, arrival_ts, key, event_ms``.
    """
    ok = F.col("line").rlike(TICK_LINE)
    return (lines.select("line_seq", "arrival_ts", "line")
            .filter(ok)
            .select("line_seq", "arrival_ts",
                    F.regexp_extract("line", TICK_LINE, 1).alias("key"),
                    epoch_ms(F.regexp_extract("line", TICK_LINE, 2)).alias("event_ms"))
            .filter(F.col("event_ms").isNotNull()))


def priced_events(lines: DataFrame) -> DataFrame:
    """Priced lines ``name,price,type``: ``line_seq, arrival_ts, name, price, type``.

    Exactly three fields, empty ones counted; the price must be a strict 32-bit
    integer with no spaces.  Names and types are kept as written.
    """
    return (lines.select("line_seq", "arrival_ts", "line")
            .withColumn("_parts", F.split("line", ",", -1))
            .filter(F.size("_parts") == 3)
            .select("line_seq", "arrival_ts",
                    F.get("_parts", 0).alias("name"),
                    strict_int(F.get("_parts", 1)).alias("price"),
                    F.get("_parts", 2).alias("type"))
            .filter(F.col("price").isNotNull()))


READING_SCHEMA = "struct<timestamp:string>"


def json_reading_events(ticks: DataFrame) -> DataFrame:
    """Flat JSON readings with a string ``type`` and an epoch-ms ``timestamp``.

    The timestamp may be a JSON integer or a string of digits.  Returns
    ``line_seq, arrival_ts, type, event_ms``.
    """
    j = F.from_json("value", READING_SCHEMA)
    return (ticks.select("line_seq", "arrival_ts", "value", j.alias("j"))
            .select("line_seq", "arrival_ts", json_string("value", "type").alias("type"),
                    epoch_ms("j.timestamp").alias("event_ms"))
            .filter(F.col("type").isNotNull() & F.col("event_ms").isNotNull()))
