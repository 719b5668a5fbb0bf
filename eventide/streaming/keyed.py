"""Continuous segments of the ``keyed_values`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import fitting_width, time_bucket
from eventide.operators.running import delimiter_segments
from eventide.session import job_dir
from eventide.sources.feeds import keyed_value_events
from eventide.sources.tables import stream_table
from eventide.streaming.runner import read_batch, read_batches, run_to_end, write_batch

VALUES = "arrival_ts timestamp, line_seq bigint, value int"
SEGMENTS = "end_seq bigint, count bigint, vals array<int>, text string"


def delimiter_segments_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Cut the unkeyed value sequence at each value 1 and append every segment when its 1 arrives.

    The values behind the last 1 are stored with each micro-batch and open the
    next one, so a ``job`` named again goes on in the middle of a segment.
    Lines must be read in order of arrival from batch to batch.
    """
    root = job_dir(spark, "delimiter_segments", job)
    values = keyed_value_events(stream_table(spark, base_dir, "keyed_values")).select("arrival_ts", "line_seq", "value")
    place = F.struct(F.unix_micros("arrival_ts").alias("us"), F.col("line_seq").alias("seq"))

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.unionByName(read_batch(spark, f"{root}/open", VALUES, batch_id - 1)).persist()
        try:
            bucket = time_bucket("arrival_ts", fitting_width(rows, "arrival_ts", "1 hour"))
            write_batch(delimiter_segments(rows, ["arrival_ts", "line_seq"], bucket, "value"), f"{root}/segments", batch_id)
            last = rows.where("value = 1").agg(F.max(place)).first()[0]
            behind = place > F.struct(F.lit(last.us).alias("us"), F.lit(last.seq).alias("seq")) if last else F.lit(True)
            write_batch(rows.where(behind), f"{root}/open", batch_id)
        finally:
            rows.unpersist()

    run_to_end(values.writeStream.foreachBatch(one_batch).option("checkpointLocation", f"{root}/checkpoint")
               .trigger(availableNow=True).start())
    return read_batches(spark, f"{root}/segments", SEGMENTS)
