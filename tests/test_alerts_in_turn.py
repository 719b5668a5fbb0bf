"""Alerts that use up everything before them, against a plain loop; and alert records with text behind their JSON."""

import os
import random

import pytest

from eventide.functions.text import trim_ws
from eventide.plans.ids import ids_ingest, scan_callback_alert_unkeyed

COLUMNS = "kafka_partition int, kafka_offset long, ruleid long, sip string, dip string, event_ms long"
LIMIT = 30 * 60_000


def alerts(df):
    return sorted(tuple(r)[:5] for r in df.collect())


def test_trimming_reaches_the_last_character(spark):
    got = spark.createDataFrame([(" k \r",), ("k \n",), ("\tk",)], "v string").select(trim_ws("v", r" \t\r\n")).collect()
    assert [r[0] for r in got] == ["k", "k", "k"]
