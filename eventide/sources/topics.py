"""Broker topics: pattern subscription and the fruit producer's three wire formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import DIGITS
from eventide.functions.text import json_string

RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value"]


def subscribe_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern``.

    On a live broker use :func:`kafka_stream` with ``subscribePattern``, which
    also picks up topics and partitions created while the query runs.
    """
    return records.filter(F.col("topic").rlike(rf"^(?:{pattern})\z"))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, pattern: str | None = None,
                 topics: str | None = None, starting_offsets: str = "latest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of broker topics as ``topic, kafka_partition, kafka_offset, kafka_ts,
    msg_key, value`` (text).  Needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", topics)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


FRUIT_JSON_SCHEMA = "number int, time bigint"


def parse_fruit_messages(records: DataFrame) -> DataFrame:
    """Fruit records from ``fruit-json`` (JSON numbers only), ``fruit-kv``/``fruit-kv-1``
    (three fields split by single spaces) and ``fruit-csv`` (three fields split by
    commas, digits only).  Returns ``topic, kafka_partition, kafka_offset, msg_key,
    fruit, number, time_ms``; other records are dropped."""
    j = F.from_json("value", FRUIT_JSON_SCHEMA)
    sp = F.split("value", " ", -1)
    cs = F.split("value", ",", -1)
    topic = F.col("topic")
    parts = F.when(topic.isin("fruit-kv", "fruit-kv-1"), sp).when(topic == "fruit-csv", cs)

    def digits(c, cast):
        return F.when(c.rlike(DIGITS), c.try_cast(cast))

    base = records.filter(topic.isin("fruit-json", "fruit-kv", "fruit-kv-1", "fruit-csv")
                          & F.col("value").isNotNull())
    parsed = base.select(
        "topic", "kafka_partition", "kafka_offset", "msg_key",
        F.when(topic == "fruit-json", json_string("value", "fruit"))
         .when(F.size(parts) == 3, F.get(parts, 0)).alias("fruit"),
        F.when(topic == "fruit-json", j.getField("number"))
         .when(F.size(parts) == 3, digits(F.get(parts, 1), "int")).alias("number"),
        F.when(topic == "fruit-json", j.getField("time"))
         .when(F.size(parts) == 3, digits(F.get(parts, 2), "bigint")).alias("time_ms"))
    return parsed.filter(F.col("fruit").isNotNull() & F.col("number").isNotNull()
                         & F.col("time_ms").isNotNull())
