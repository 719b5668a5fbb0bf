"""Streams that get their input in several parts and go on in a later run."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.plans.ids import ids_ingest, scan_callback_alert
from eventide.sources.feeds import priced_events
from eventide.functions.numbers import strict_int
from eventide.functions.text import comma_tokens
from eventide.streaming.keyed import delimiter_segments_stream
from eventide.streaming.logins import login_quarantine, login_table
from eventide.streaming.text import windowed_char_count_stream
from eventide.streaming.ticks import tick_window_counts_stream


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def feed(spark, source, name, time, folder, later_first):
    """Yield after each half of the table has been added to ``folder``."""
    table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    middle = table.select(F.percentile(F.unix_millis(time), 0.5)).first()[0]
    late = F.unix_millis(time) > middle
    for half in ((late, ~late) if later_first else (~late, late)):
        table.where(half).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield


@pytest.mark.parametrize("stream, name, later_first", [
    (windowed_char_count_stream, "text_lines", True), (windowed_char_count_stream, "text_lines", False),
    (tick_window_counts_stream, "tick_lines", False), (delimiter_segments_stream, "keyed_values", False),
    (login_table, "login_lines", True), (login_quarantine, "login_lines", True)])
def test_streams_continue_after_a_restart(spark, sf_small, tmp_path, stream, name, later_first):
    job = uuid.uuid4().hex
    for _ in feed(spark, sf_small, name, "arrival_ts", tmp_path, later_first):
        got = stream(spark, str(tmp_path), job)
    assert rows(got) == rows(stream(spark, sf_small))


def lines(spark, *texts):
    return spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "line_seq long, line string").withColumn("arrival_ts", F.timestamp_seconds(F.lit(0)))


def test_numbers_end_with_the_text(spark):
    found = spark.createDataFrame([("7",), ("7\n",), ("7\r",)], "v string").select(strict_int("v")).collect()
    assert [r[0] for r in found] == [7, None, None]


def test_line_break_after_empty_fields_keeps_them(spark):
    found = spark.createDataFrame([("a,b,,\n",), ("a,b,,",)], "v string").select(comma_tokens("v")).collect()
    assert [len(r[0]) for r in found] == [4, 2]


def test_priced_lines_have_three_fields(spark):
    assert [r.line_seq for r in priced_events(lines(spark, "AB,3,B", "AB,3,B,", "AB,3,B,,", "AB,3")).collect()] == [0]
