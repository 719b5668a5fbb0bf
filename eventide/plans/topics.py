"""Jobs over several broker topics (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import comma_tokens
from eventide.operators.ordered import ordered_scan, time_bucket
from eventide.sources.tables import read_table
from eventide.sources.topics import RECORD_COLUMNS, parse_fruit_messages, subscribe_pattern

# lines-test- followed by exactly one digit.
LINES_TOPICS = r"lines-test-[0-9]"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def topic_pattern_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the topics matching ``lines-test-<digit>``, null and empty values
    included.  The continuous form is :func:`eventide.streaming.topics.topic_pattern_scan_stream`."""
    return subscribe_pattern(_messages(spark, base_dir), LINES_TOPICS).select(*RECORD_COLUMNS)


def line_tokens(records: DataFrame) -> DataFrame:
    """Comma-list tokens of non-empty values: ``topic, kafka_partition, kafka_offset, pos, token``."""
    usable = records.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return (usable.select("topic", "kafka_partition", "kafka_offset",
                          F.posexplode(comma_tokens("value")).alias("pos", "token"))
            .withColumn("pos", F.col("pos") + 1))


def comma_list_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed comma-list tokens of the pattern-matched topics."""
    return line_tokens(subscribe_pattern(_messages(spark, base_dir), LINES_TOPICS))


def fanout_rows(tokens: DataFrame, needle: str = "hello") -> DataFrame:
    """Routes of each token: tables ``a`` and ``b`` get every token, then tokens holding
    ``needle`` go again to ``a``, the others again to ``b``; every token goes to the
    search ``index``.  One row per delivered record: ``sink, name, count`` (= 1)."""
    routed = F.when(F.col("token").contains(needle), F.lit("a")).otherwise(F.lit("b"))
    return tokens.select(F.explode(F.array(F.lit("a"), F.lit("b"), routed, F.lit("index"))).alias("sink"),
                         F.col("token").alias("name"), F.lit(1).alias("count"))


def multi_topic_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of the pattern-matched topics fanned out to two database tables and a
    search index (see :func:`eventide.sinks.fanout.deliver_fanout`)."""
    return fanout_rows(comma_list_tokens(spark, base_dir))


def fruit_message_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fruit records parsed from their JSON, space- and comma-separated topics."""
    return parse_fruit_messages(_messages(spark, base_dir))


def fruit_messages(fruit: DataFrame, topic: str = "fruit-json-out") -> DataFrame:
    """JSON messages ``{"fruit", "number", "time"}`` keyed by the original message key."""
    value = F.to_json(F.struct("fruit", "number", F.col("time_ms").alias("time")))
    return fruit.select(F.lit(topic).alias("topic"), F.col("msg_key").alias("key"), value.alias("value"))


def fruit_json_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed fruit records re-encoded as JSON messages for one topic
    (see :func:`eventide.sinks.topics.publish`)."""
    return fruit_messages(fruit_message_parse(spark, base_dir))


def fruit_topic_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ``fruit-kv`` message with the latest ``fruit-kv-1`` message of the same key.

    Latest by the times in the messages, at most the left one's; on equal times
    the larger partition, then offset.  Messages without such a partner stay, with
    nulls; null keys match nothing.
    """
    fruit = fruit_message_parse(spark, base_dir).filter(F.col("topic").isin("fruit-kv", "fruit-kv-1"))
    sided = fruit.withColumn("left", F.col("topic") == "fruit-kv")
    keyless = sided.filter(F.col("left") & F.col("msg_key").isNull()).withColumn("r", F.lit(None))
    order = ["time_ms", "left", "kafka_partition", "kafka_offset"]
    paired = (ordered_scan(sided.filter(F.col("msg_key").isNotNull()), ["msg_key"], order, time_bucket("time_ms", "1 hour", unit="ms"))
              .prev_where("r", ~F.col("left"), F.struct("fruit", "number", "time_ms")).apply().filter("left"))
    return paired.unionByName(keyless).select(
        "kafka_partition", "kafka_offset", "msg_key", "fruit", "number", "time_ms",
        *[F.col("r")[c].alias(f"right_{c}") for c in ("fruit", "number", "time_ms")])
