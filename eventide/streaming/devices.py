"""Continuous alerts for devices that have gone quiet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import json_string
from eventide.operators.ordered import duration_us, ordered_scan
from eventide.session import job_dir
from eventide.sources.tables import stream_table
from eventide.streaming.runner import latest_by, merge_batch, read_batch, read_batches, read_merged, run_to_end, write_batch

ALERTS = "device string, status string, last_seq bigint, alert_ts timestamp"
READING = "device string, us bigint, line_seq bigint"
latest_reading = latest_by(["device"], ["us", "line_seq"])


def silence_alerts(readings: DataFrame, before: int | None, clock: int, quiet: str) -> DataFrame:
    """Alerts that become due while the clock goes from ``before`` to ``clock`` (epoch microseconds).

    ``readings`` are the new ones and, marked as ``carried``, each device's last one up to ``before``.
    """
    due = F.col("us") + duration_us(quiet)
    # An hour of one device is a small share of a busy device's readings.
    followed = (ordered_scan(readings, ["device"], ["us", "line_seq"], F.floor(F.col("us") / duration_us("1 hour")))
                .lead("next_us", F.col("us")).apply())
    reported = F.col("carried") & (due <= F.lit(before)) if before is not None else F.lit(False)
    silent = (F.col("next_us").isNull() | (F.col("next_us") >= due)) & (due <= clock) & ~reported
    back = F.col("next_us") >= due
    alerts = F.array(F.when(silent, F.struct(F.lit("silent").alias("status"), due.alias("at"))),
                     F.when(back, F.struct(F.lit("back").alias("status"), F.col("next_us").alias("at"))))
    return (followed.select("device", "line_seq", F.explode(F.array_compact(alerts)).alias("alert"))
            .select("device", "alert.status", F.col("line_seq").alias("last_seq"), F.timestamp_micros("alert.at").alias("alert_ts")))


def device_silence_alert(spark: SparkSession, base_dir: str, quiet: str = "4 hours", job: str | None = None) -> DataFrame:
    """Alert when a device has sent no reading for ``quiet``, and again when it is back.

    The clock is the latest arrival of any line, also of lines that are no
    readings, so a silence is reported while it lasts.  Each micro-batch appends
    the alerts that became due since the one before.  Between batches only the
    clock and each device's last reading are kept; a ``job`` named again goes on
    from them.  Lines must be read in order of arrival from batch to batch.
    """
    root = job_dir(spark, "device_silence_alert", job)
    lines = stream_table(spark, base_dir, "json_ticks").filter("arrival_ts IS NOT NULL").select(
        json_string("value", "device").alias("device"), F.unix_micros("arrival_ts").alias("us"), "line_seq")

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = read_batch(spark, f"{root}/clock", "us bigint", batch_id - 1).agg(F.max("us")).first()[0]
            newest = batch.agg(F.max("us")).first()[0]
            clock = max((t for t in (before, newest) if t is not None), default=None)
            new = batch.filter("device IS NOT NULL")
            carried = read_merged(spark, f"{root}/last", READING, latest_reading, batch_id - 1)
            readings = new.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
            write_batch(silence_alerts(readings, before, clock or 0, quiet), f"{root}/alerts", batch_id)
            merge_batch(new, f"{root}/last", batch_id, latest_reading)
            write_batch(spark.createDataFrame([(clock,)], "us bigint"), f"{root}/clock", batch_id)
        finally:
            batch.unpersist()

    query = (lines.writeStream.foreachBatch(one_batch).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_batches(spark, f"{root}/alerts", ALERTS)
