"""Results that are handed to other programs: messages, files, database rows and windows."""

import uuid

import pytest
from eventide.plans.ids import alert_topic_publish
from eventide.plans.outputs import publish_alerts
from eventide.plans.text import windowed_char_count
from eventide.session import job_dir
from eventide.sinks.files import write_delimited
from eventide.sinks.topics import send_from_outbox
from eventide.sources.delimited import hash_quoted_pairs
from eventide.streaming.text import windowed_char_count_stream


def rows(df):
    return sorted(map(str, df.collect()))


def test_alert_messages_reach_the_sender(spark, sf_small):
    sent = []
    stored = publish_alerts(spark, sf_small, lambda m: sent.extend(rows(m)))
    assert sent == rows(stored) == rows(alert_topic_publish(spark, sf_small)) and sent


def test_messages_wait_in_the_outbox_when_sending_fails(spark, tmp_path):
    def broken(messages):
        raise ConnectionError("no broker")

    messages = spark.createDataFrame([("t", None, "1"), ("t", "k", "2")], "topic string, key string, value string")
    with pytest.raises(ConnectionError):
        send_from_outbox(messages, f"{tmp_path}/outbox", broken)
    assert rows(spark.read.parquet(f"{tmp_path}/outbox")) == rows(messages)


def test_delimited_files_read_back_as_written(spark, tmp_path):
    pairs = [("a", "b"), ("e", "f g"), ("", "a"), ("a", ""), ("a", " x "), ("q\"", "c#d"), ("t\tu", "\u00e9"), ("b\\", "\\")]
    write_delimited(spark.createDataFrame(pairs, "one string, two string"), f"{tmp_path}/pairs")
    lines = spark.read.text(f"{tmp_path}/pairs").selectExpr("monotonically_increasing_id() AS line_no", "value AS line")
    assert sorted((r.one, r.two) for r in hash_quoted_pairs(lines).collect()) == sorted(pairs)


def test_windows_are_written_when_they_close(spark, tmp_path):
    job, table = uuid.uuid4().hex, f"{tmp_path}/text_lines.parquet"
    written = f"{job_dir(spark, 'windowed_char_count', job)}/out"
    # After a line at second 10 no window that ends later is written; the line at second 20 closes those of the first two lines.
    for second, closed in ((10, 0), (12, 2), (20, 7)):
        spark.createDataFrame([(second, "x")], "s long, line string").selectExpr(
            "s AS line_id", "timestamp_seconds(s) AS arrival_ts", "line", "'a' AS source").write.mode("append").parquet(table)
        result = windowed_char_count_stream(spark, str(tmp_path), job)
        out = spark.read.parquet(written)
        assert out.count() == out.select("window_start", "token").distinct().count() == closed
    assert rows(result) == rows(windowed_char_count(spark, str(tmp_path)))
