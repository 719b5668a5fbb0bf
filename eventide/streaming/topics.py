"""Continuous jobs over broker records: pattern subscription, the latest message per key, fan-out to several sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.topics import LINES_TOPICS, fanout_rows, line_tokens
from eventide.session import job_dir
from eventide.sinks.fanout import index_documents
from eventide.sources.tables import stream_table
from eventide.sources.topics import RECORD_COLUMNS, subscribe_pattern
from eventide.streaming.runner import latest_by, merge_batch, read_batches, read_merged, run_to_end, write_batch

STATE = "topic string, msg_key string, value string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"
latest_message = latest_by(["topic", "msg_key"], ["kafka_ts", "kafka_partition", "kafka_offset"])


def topic_pattern_scan_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Records of every ``lines-test-<digit>`` topic, read as a stream into a Parquet
    sink (exactly once through the sink's commit log) and returned from it.  A ``job`` named
    again goes on after the records that it has read.

    On a live broker the same plan starts from
    :func:`eventide.sources.topics.kafka_stream` with ``subscribePattern``.
    """
    root = job_dir(spark, "topic_pattern_scan", job)
    stream = subscribe_pattern(stream_table(spark, base_dir, "topic_messages"), LINES_TOPICS)
    q = (stream.select(*RECORD_COLUMNS).writeStream.format("parquet")
         .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{root}/out")


def topic_latest_state(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """The latest message of every key of the broker topics, as a table that each micro-batch brings up to date.

    Latest by broker time, then partition, then offset.  A message without a
    value deletes its key.  The deletion stays in the stored table, so an earlier
    message that is read after it does not bring the key back.  Messages without
    a key are ignored.  A ``job`` named again goes on after what it has read.
    """
    root = job_dir(spark, "topic_latest_state", job)
    columns = [c.split()[0] for c in STATE.split(", ")]
    keyed = stream_table(spark, base_dir, "topic_messages").filter("msg_key IS NOT NULL").select(*columns)
    query = (keyed.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, f"{root}/table", batch_id, latest_message))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    return read_merged(spark, f"{root}/table", STATE, latest_message).filter("value IS NOT NULL")


def multi_topic_fanout_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Tokens of the pattern-matched topics written to tables ``a`` and ``b`` and as documents for a search index.

    One stream feeds all three: each micro-batch is read once and kept while its
    sinks are written, each to a folder of its own that a replay replaces.  The
    documents are JSON lines with the text fields ``name`` and ``count``.
    Returns what the sinks hold as ``sink, name, count``.
    """
    root = job_dir(spark, "multi_topic_fanout", job)
    routed = fanout_rows(line_tokens(subscribe_pattern(stream_table(spark, base_dir, "topic_messages"), LINES_TOPICS)))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for table in ("a", "b"):
                write_batch(batch.filter(F.col("sink") == table).select("name", "count"), f"{root}/{table}", batch_id)
            write_batch(index_documents(batch.filter(F.col("sink") == "index")), f"{root}/index", batch_id)
        finally:
            batch.unpersist()

    query = (routed.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    tables = [read_batches(spark, f"{root}/{t}", "name string, count int").select(F.lit(t).alias("sink"), "name", "count") for t in ("a", "b")]
    fields = F.from_json("doc", "name string, count string")
    documents = read_batches(spark, f"{root}/index", "doc string").select(
        F.lit("index").alias("sink"), fields["name"].alias("name"), fields["count"].cast("int").alias("count"))
    return tables[0].unionByName(tables[1]).unionByName(documents)
