"""Streaming text jobs: windowed character counts and a checkpointed two-sink fan-out."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import char_tokens
from eventide.session import job_dir, ship_package
from eventide.sources.tables import stream_table
from eventide.streaming.runner import last_batch, read_batch, read_batches, run_to_end, run_with_restarts, write_batch

COUNTS = "window_start timestamp, token string, count bigint"


def windowed_char_count_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """The packaged streaming job: character counts over 5-second windows sliding every
    second of arrival time.

    The clock is the newest arrival of any line.  A micro-batch that takes it to
    a window's end writes the counts of that window; those of open windows are
    handed to the next micro-batch, also over a restart of ``job``.  A line that
    is read after its windows have closed is written as a further count for
    them, and the result adds it up, so no line is lost.

    Returns the closed windows and, as the input has ended, those still open.
    """
    root = job_dir(spark, "windowed_char_count", job)
    lines = stream_table(spark, base_dir, "text_lines").select("arrival_ts", "line")
    second = F.date_trunc("second", "arrival_ts")
    starts = F.sequence(F.col("second") - F.expr("INTERVAL 4 SECONDS"), F.col("second"), F.expr("INTERVAL 1 SECOND"))

    def totals(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "token").agg(F.sum("count").alias("count"))

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(spark, f"{root}/clock", "us bigint", batch_id - 1).agg(F.max("us")).first()[0]
        newest = batch.agg(F.unix_micros(F.max("arrival_ts"))).first()[0]
        clock = max((t for t in (before, newest) if t is not None), default=0)
        seconds = (batch.select(second.alias("second"), F.explode(char_tokens("line")).alias("token"))
                   .groupBy("second", "token").agg(F.count(F.lit(1)).alias("count")))
        windows = seconds.select(F.explode(starts).alias("window_start"), "token", "count")
        counts = totals(windows.unionByName(read_batch(spark, f"{root}/open", COUNTS, batch_id - 1))).persist()
        try:
            closed = F.unix_micros("window_start") + 5_000_000 <= clock
            write_batch(counts.filter(closed), f"{root}/out", batch_id)
            write_batch(counts.filter(~closed), f"{root}/open", batch_id)
            write_batch(spark.createDataFrame([(clock,)], "us bigint"), f"{root}/clock", batch_id)
        finally:
            counts.unpersist()

    q = (lines.writeStream.foreachBatch(one_batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    still_open = read_batch(spark, f"{root}/open", COUNTS, last_batch(spark, f"{root}/clock"))
    return (totals(read_batches(spark, f"{root}/out", COUNTS).unionByName(still_open))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"), "token", "count"))


class LineCounter:
    """``mapInPandas`` function turning each line into ``(line, 1)``, with per-task
    set-up and tear-down around the batches of one task."""

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = self.open()
        try:
            for pdf in batches:
                yield pdf.assign(count=1)[["line_id", "line", "count"]]
        finally:
            self.close(opened)

    def open(self) -> dict:
        return {"rows": 0}

    def close(self, state: dict) -> None:
        state.clear()


def checkpointed_line_fanout(spark: SparkSession, base_dir: str, attempts: int = 5,
                             delay_s: float = 30.0, job: str | None = None) -> DataFrame:
    """``socket-a`` lines mapped to ``(line, 1)`` and fed to sinks ``1`` and ``2`` from one
    stream, restarted from its checkpoint up to ``attempts`` times ``delay_s`` apart.

    The production trigger is a two-second interval; this run drains the
    available input.  Each sink writes one folder per micro-batch, so a
    replayed batch replaces its own output.
    """
    ship_package(spark)
    root = job_dir(spark, "checkpointed_line_fanout", job)
    lines = stream_table(spark, base_dir, "text_lines").filter(F.col("source") == "socket-a")
    mapped = lines.select("line_id", "line").mapInPandas(LineCounter(), "line_id long, line string, count int")

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in ("1", "2"):
                write_batch(batch.select(F.lit(sink).alias("sink"), "line_id", "line", "count"),
                            f"{root}/sink{sink}", batch_id)
        finally:
            batch.unpersist()

    def start():
        return (mapped.writeStream.foreachBatch(fan_out)
                .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())

    run_with_restarts(start, attempts=attempts, delay_s=delay_s)
    schema = "sink string, line_id bigint, line string, count int"
    return read_batches(spark, f"{root}/sink1", schema).unionByName(read_batches(spark, f"{root}/sink2", schema))
