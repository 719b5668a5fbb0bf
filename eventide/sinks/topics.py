"""Publishing ``topic, key, value`` rows to a broker."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

MESSAGES = "topic string, key string, value string"


def publish(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Write messages (columns ``topic``, ``key``, ``value`` as strings) to the broker.

    Each row names its topic, so one call can feed several topics.  Needs the
    Spark Kafka connector on the classpath; without it Spark raises.
    """
    writer = messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value") \
        .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def send_from_outbox(messages: DataFrame, outbox: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Store messages in the table ``outbox``, hand the stored rows to ``send`` and return them.

    ``send`` is, for example, ``lambda m: publish(m, "broker:9092")``.  If it
    fails, the error is raised and the same messages can be sent again from
    the outbox without computing them anew.  Without ``send`` they only wait there.
    """
    messages.select("topic", "key", "value").write.parquet(outbox)
    stored = messages.sparkSession.read.schema(MESSAGES).parquet(outbox)
    if send is not None:
        send(stored)
    return stored


def publish_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                   options: dict[str, str] | None = None):
    """Continuous form of :func:`publish`; returns the started query."""
    writer = (messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
              .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
