"""Streaming per-key counts of clock events with an exact per-record watermark.

Spark advances its watermark between micro-batches, so rows of one batch are
never late against each other.  This job applies the per-record rule instead:
inside each micro-batch the watermark before a row is the largest event time
among earlier arrivals (the running maximum of the ordered scan), carried
across batches by one number that each batch writes beside its counts.  Kept
rows are counted per (key, window).  A window is appended to the output once,
by the batch in which the watermark passes its end; the counts of windows that
are still open are handed from batch to batch.  Every batch writes to its own
folders, so a replayed batch replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import fitting_width
from eventide.plans.ids import late_rows
from eventide.session import job_dir
from eventide.sources.feeds import tick_events
from eventide.sources.tables import stream_table
from eventide.streaming.runner import last_batch, read_batch, read_batches, run_to_end, write_batch

STATE_SCHEMA = "max_event_ms bigint"
COUNT_SCHEMA = "key string, window_start_ms bigint, count bigint"


def tick_window_counts_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Per-key counts of clock events in 10-second event-time windows, rows behind the
    5-second watermark at their arrival dropped; checkpointed and restartable.

    Returns the closed windows and, as the input has ended, those still open."""
    root = job_dir(spark, "tick_window_counts", job)
    events = tick_events(stream_table(spark, base_dir, "tick_lines"))

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        carried = read_batch(spark, f"{root}/watermark", STATE_SCHEMA, batch_id - 1).agg(F.max("max_event_ms")).first()[0]
        stamped = late_rows(batch, ["arrival_ts", "line_seq"], "event_ms", "10 seconds", "5 seconds",
                            fitting_width(batch, "arrival_ts", "10 minutes"))
        if carried is not None:
            wm = F.greatest(F.col("watermark_ms"), F.lit(carried - 5000).cast("long"))
            stamped = stamped.withColumn("watermark_ms", wm).withColumn(
                "is_late", F.col("window_start_ms") + 10_000 <= F.col("watermark_ms"))
        stamped.persist()
        try:
            newest = stamped.agg(F.max("event_ms")).first()[0]
            newest = max((t for t in (carried, newest) if t is not None), default=None)
            kept = stamped.filter(~F.col("is_late")).groupBy("key", "window_start_ms").agg(F.count(F.lit(1)).alias("count"))
            counts = (kept.unionByName(read_batch(spark, f"{root}/open", COUNT_SCHEMA, batch_id - 1))
                      .groupBy("key", "window_start_ms").agg(F.sum("count").alias("count")).persist())
            closed = F.col("window_start_ms") + 10_000 <= F.lit((newest or 0) - 5000)
            write_batch(counts.filter(closed), f"{root}/out", batch_id)
            write_batch(counts.filter(~closed), f"{root}/open", batch_id)
            write_batch(spark.createDataFrame([(newest,)], STATE_SCHEMA), f"{root}/watermark", batch_id)
            counts.unpersist()
        finally:
            stamped.unpersist()

    q = (events.writeStream.foreachBatch(one_batch).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    still_open = read_batch(spark, f"{root}/open", COUNT_SCHEMA, last_batch(spark, f"{root}/watermark"))
    return (read_batches(spark, f"{root}/out", COUNT_SCHEMA).unionByName(still_open)
            .select("key", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + 10_000).alias("window_end"), "count"))
