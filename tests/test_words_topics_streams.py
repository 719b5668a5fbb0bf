"""Topic, word, delivery and streaming jobs against their reference SQL, plus round trips."""

import json
import os

import pytest

from eventide.functions.json_values import first_values
from eventide.plans import topics as T
from eventide.plans import words as W


def test_fruit_messages_decode_to_records(spark, sf_small):
    parsed = sorted(((r["msg_key"], r["fruit"], r["number"], r["time_ms"])
                     for r in T.fruit_message_parse(spark, sf_small).collect()), key=str)
    decoded = []
    for m in T.fruit_json_publish(spark, sf_small).collect():
        v = json.loads(m["value"])
        assert set(v) == {"fruit", "number", "time"} and m["topic"] == "fruit-json-out"
        decoded.append((m["key"], v["fruit"], v["number"], v["time"]))
    assert sorted(decoded, key=str) == sorted(parsed, key=str) and parsed


def test_positional_values_keep_text_as_written():
    # Made-up reading with a nested object, a float with a trailing zero and
    # separators inside a string.
    text = '{"z":"1","a":2,"t":"10:30", "n" : { "x" : 1 },"f":13.80,"b":true,"q":"x"}'
    assert first_values(text, 6) == ["1", "2", "10:30", '{ "x" : 1 }', "13.80", "true"]
    assert first_values('{"a":1', 6) is None
    assert first_values("[1, 2]", 6) is None
    assert first_values("{}", 6) == []


def test_json_positional_values_runs(spark, sf_small):
    rows = W.json_positional_values(spark, sf_small).collect()
    assert rows and all(1 <= len(r["vals"]) <= 6 for r in rows)


def test_chunks_of_eleven_with_tail(spark, tmp_path):
    from eventide.sinks.delivery import FolderService, deliver_in_chunks

    df = spark.range(0, 25, numPartitions=1).selectExpr("id AS line_id", "CAST(id AS STRING) AS line")
    folder = str(tmp_path / "received")
    deliver_in_chunks(df, FolderService(folder), 11)
    sizes = sorted(int(name.split("-")[1]) for name in os.listdir(folder) if name.endswith(".json"))
    assert sizes == [3, 11, 11]
    got = sorted(r["line_id"] for r in spark.read.schema("line_id bigint, line string").json(folder).collect())
    assert got == list(range(25))


def test_service_error_fails_the_delivery(spark, tmp_path):
    from eventide.sinks.delivery import FolderService, deliver_in_chunks

    df = spark.range(0, 30, numPartitions=1).selectExpr("id AS line_id")
    with pytest.raises(Exception):
        deliver_in_chunks(df, FolderService(str(tmp_path / "down"), fail_after=1), 11)


def test_fanout_writes_tables_and_index(spark, tmp_path):
    from pyspark.sql import functions as F

    from eventide.plans.topics import fanout_rows
    from eventide.sinks.fanout import bulk_lines, deliver_fanout

    tokens = spark.createDataFrame([("hello x",), ("y",)], "token string")
    routed = fanout_rows(tokens)
    written = {}

    def writer(name):
        def write(df):
            written[name] = sorted(r["name"] for r in df.collect())
        return write

    deliver_fanout(routed, {"a": writer("a"), "b": writer("b")}, None)
    assert written == {"a": ["hello x", "hello x", "y"], "b": ["hello x", "y", "y"]}
    body = bulk_lines([{"doc": '{"name":"y","count":"1"}'}], "names")
    assert body.splitlines()[1] == '{"name":"y","count":"1"}'
    assert routed.filter(F.col("sink") == "index").count() == 2


def test_many_small_calls_leave_few_files(spark, tmp_path):
    from eventide.sinks.delivery import FolderService, deliver_in_chunks

    df = spark.range(0, 1000, numPartitions=2).selectExpr("id AS line_id")
    folder = str(tmp_path / "received")
    deliver_in_chunks(df, FolderService(folder, rows_per_file=200), 1)
    assert len(os.listdir(folder)) == 6  # 500 rows from each of two callers
    assert sorted(r["line_id"] for r in spark.read.schema("line_id bigint").json(folder).collect()) == list(range(1000))
