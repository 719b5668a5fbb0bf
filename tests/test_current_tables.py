"""Streams that keep a table current, and alerts that come in while the input is quiet."""

import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators.components import first_connected
from eventide.plans import ids, ids_sql, orders_sql, ticks_sql, words_sql
from eventide.session import job_dir
from eventide.streaming.devices import device_silence_alert
from eventide.streaming.orders import category_totals_stream, order_union_stream
from eventide.streaming.runner import latest_by, merge_batch, read_merged
from eventide.streaming.ticks import tick_window_counts_stream
from eventide.streaming.topics import multi_topic_fanout_stream, topic_latest_state
from tests.oracle import assert_same
from tests.test_resumed_streams import feed, rows

JOBS = [(topic_latest_state, words_sql.LATEST_KEYED_MESSAGES, "topic_messages", "kafka_ts", True),
        (multi_topic_fanout_stream, words_sql.LINES_TOKEN_FANOUT, "topic_messages", "kafka_ts", True),
        (order_union_stream, orders_sql.ORDER_UNION, "order_feed", "arrival_ts", False),
        (category_totals_stream, orders_sql.PRODUCT_TOTALS, "order_feed", "arrival_ts", True),
        (device_silence_alert, ticks_sql.DEVICE_SILENCES, "json_ticks", "arrival_ts", False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("stream, sql", [job[:2] for job in JOBS] + [(ids.alert_incidents, ids_sql.ALERTS_BY_INCIDENT)])
def test_same_rows_as_the_reference_sql(spark, data_root, folder, stream, sql):
    assert_same(stream(spark, os.path.join(data_root, folder)), os.path.join(data_root, folder), sql)


@pytest.mark.parametrize("stream, sql, name, time, later_first", JOBS)
def test_two_runs_give_the_rows_of_one(spark, sf_small, tmp_path, stream, sql, name, time, later_first):
    job = uuid.uuid4().hex
    for _ in feed(spark, sf_small, name, time, tmp_path, later_first):
        got = stream(spark, str(tmp_path), job=job)
    assert_same(got, sf_small, sql)


def test_merged_table_after_every_batch(spark, tmp_path):
    draw, newest, schema = random.Random(5), {}, "k int, t int, v string"
    latest = latest_by(["k"], ["t"])
    for batch in range(9):
        new = [(draw.randrange(6), t, f"{batch}-{t}") for t in draw.sample(range(batch * 9 - 5, batch * 9 + 9), 4)]
        new = [r for r in new if all(r[1] != old[1] for old in newest.values())]
        merge_batch(spark.createDataFrame(new, schema), f"{tmp_path}/t", batch, latest)
        for row in new:
            newest[row[0]] = max(row, newest.get(row[0], row), key=lambda r: r[1])
        assert sorted(map(tuple, read_merged(spark, f"{tmp_path}/t", schema, latest).collect())) == sorted(newest.values())


def test_silence_is_reported_without_another_reading(spark, tmp_path):
    # Made-up readings: device d speaks at hour 0 and again at hour 9; the other lines are no readings.
    job, seen = uuid.uuid4().hex, []
    for seq, (hour, value) in enumerate([(0, '{"device":"d"}'), (3, "noise"), (4, "noise"), (5, None), (9, '{"device":"d"}'), (12, "noise")]):
        line = spark.createDataFrame([(seq, value)], "line_seq long, value string").withColumn("arrival_ts", F.timestamp_seconds(F.lit(hour * 3600)))
        line.coalesce(1).write.mode("append").parquet(f"{tmp_path}/json_ticks.parquet")
        alerts = device_silence_alert(spark, str(tmp_path), job=job).withColumn("hour", F.unix_seconds("alert_ts") / 3600)
        seen.append(sorted((r.status, r.last_seq, r.hour) for r in alerts.collect()))
    silent, back = ("silent", 0, 4.0), ("back", 0, 9.0)
    assert seen == [[], [], [silent], [silent], [back, silent], [back, silent]]


def test_windows_are_appended_once_and_only_when_closed(spark, sf_small, tmp_path):
    job, before = uuid.uuid4().hex, set()
    for _ in feed(spark, sf_small, "tick_lines", "arrival_ts", tmp_path, later_first=False):
        tick_window_counts_stream(spark, str(tmp_path), job)
        root = job_dir(spark, "tick_window_counts", job)
        newest = spark.read.parquet(f"{root}/watermark").agg(F.max("max_event_ms")).first()[0]
        closed = [tuple(r) for r in spark.read.parquet(f"{root}/out").select("key", "window_start_ms", "count").collect()]
        assert all(start + 10_000 <= newest - 5000 for _, start, _ in closed)
        assert len({r[:2] for r in closed}) == len(closed) and before < set(closed)
        before = set(closed)


def test_components_of_long_chains_and_large_groups(spark):
    draw = random.Random(3)
    order = draw.sample(range(300), 300)
    chain = [(node, f"c{i + d}") for i, node in enumerate(order[:60]) for d in (0, 1)]
    members = chain + [(node, "large") for node in order[60:200]] + [(node, f"own{node}") for node in order[200:]]
    got = dict(map(tuple, first_connected(spark.createDataFrame(members, "node int, g string"), "node", ["g"]).collect()))
    want = {n: min(part) for part in (order[:60], order[60:200], *[[n] for n in order[200:]]) for n in part}
    assert got == want


def test_no_alerts_make_no_incidents(spark, sf_small):
    assert rows(ids.incidents(ids.scan_callback_alert(spark, sf_small).limit(0))) == []
