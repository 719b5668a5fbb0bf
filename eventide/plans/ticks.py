"""Event-time jobs over the out-of-order clock feed (``tick_lines``) and flat JSON
readings (``json_ticks``).

The watermark a stream would hold when a row arrives is computed exactly in
batch: the largest event time among rows that arrived strictly earlier, minus
the lag, as a running maximum over the whole arrival sequence in time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import duration_ms, fitting_width, ordered_scan, time_bucket
from eventide.plans.ids import late_rows
from eventide.sources.feeds import json_reading_events, tick_events
from eventide.sources.tables import read_table

ARRIVAL = ["arrival_ts", "line_seq"]


def _bucket(spark: SparkSession, base_dir: str, feed: str) -> str:
    """Bucket width for a scan over all rows of ``feed`` in order of arrival."""
    return fitting_width(read_table(spark, base_dir, feed), "arrival_ts", "10 minutes")


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tick_events(read_table(spark, base_dir, "tick_lines"))


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clock event with the watermark at its arrival (5 s lag, in ms) and whether
    its 10-second window had already closed."""
    s = late_rows(_ticks(spark, base_dir), ARRIVAL, "event_ms", "10 seconds", "5 seconds", _bucket(spark, base_dir, "tick_lines"))
    return s.select("line_seq", "key", "event_ms", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.col("watermark_ms").alias("watermark"), "is_late")


def tick_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, clock events in 10-second event-time windows, rows behind a 5-second
    watermark dropped; the final content of :func:`eventide.streaming.ticks.tick_window_counts_stream`."""
    s = late_rows(_ticks(spark, base_dir), ARRIVAL, "event_ms", "10 seconds", "5 seconds", _bucket(spark, base_dir, "tick_lines"))
    return (s.filter(~F.col("is_late")).groupBy("key", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("key", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + 10_000).alias("window_end"), "count"))


def tumbling_window_reorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's clock events re-emitted sorted by event time inside 10-second windows.

    A row is dropped when its window ended at or before the per-record
    watermark (latest earlier arrival time minus 5 s).  The sort runs per
    (key, window), a group bounded by the window.
    """
    t = _ticks(spark, base_dir)
    stamped = (ordered_scan(t, [], ARRIVAL, time_bucket("arrival_ts", _bucket(spark, base_dir, "tick_lines")))
               .running("_prev_arrival", "max", F.unix_millis("arrival_ts"), inclusive=False).apply())
    w = 10_000
    kept = (stamped.withColumn("_ws", F.floor(F.col("event_ms") / w) * w)
            .filter(F.col("_prev_arrival").isNull()
                    | (F.col("_ws") + w > F.col("_prev_arrival") - duration_ms("5 seconds"))))
    pos = F.row_number().over(Window.partitionBy("key", "_ws").orderBy("event_ms", "line_seq"))
    return kept.select("key", F.timestamp_millis("_ws").alias("window_start"), "event_ms", "line_seq",
                       pos.alias("pos"))


def event_time_sliding_type_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON readings counted per type in 10-second event-time windows sliding every
    5 s; a row counts only in those of its windows that end after the watermark
    (5-second lag) at its arrival."""
    ev = json_reading_events(read_table(spark, base_dir, "json_ticks"))
    stamped = (ordered_scan(ev, [], ARRIVAL, time_bucket("arrival_ts", _bucket(spark, base_dir, "json_ticks")))
               .running("_prior_max", "max", F.col("event_ms"), inclusive=False).apply())
    first = F.floor(F.col("event_ms") / 5000) * 5000 - 5000
    rows = (stamped.withColumn("_wm", F.col("_prior_max") - 5000)
            .withColumn("_ws", F.explode(F.array(first, first + 5000)))
            .filter(F.col("_wm").isNull() | (F.col("_ws") + 10_000 > F.col("_wm"))))
    return (rows.groupBy("_ws", "type")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.min(F.struct("arrival_ts", "line_seq")).getField("line_seq").alias("first_seq"))
            .select(F.timestamp_millis("_ws").alias("window_start"),
                    F.timestamp_millis(F.col("_ws") + 10_000).alias("window_end"), "type", "count",
                    "first_seq"))


def running_price_condition(spark: SparkSession, base_dir: str, within: str = "60 seconds") -> DataFrame:
    """After a type-``B`` priced event, the following events named ``A...`` taken while
    their price total stays under 4, within ``within`` of the ``B`` event.

    The very next event must qualify, or the ``B`` starts nothing.  Later
    candidates meet their ``B`` through a join on arrival-time buckets as wide
    as ``within`` (a row only meets its own and the previous bucket), and each
    ``B``'s candidates are folded in arrival order with a running total.
    One row per taken event.
    """
    from eventide.operators.ordered import duration_us
    from eventide.sources.feeds import priced_events

    lim = duration_us(within)
    ev = priced_events(read_table(spark, base_dir, "priced_lines"))
    nxt = (ordered_scan(ev, [], ARRIVAL, time_bucket("arrival_ts", _bucket(spark, base_dir, "priced_lines")))
           .lead("nxt", F.struct("arrival_ts", "name", "price"), 1).apply())
    starts = nxt.filter((F.col("type") == "B") & F.col("nxt.name").startswith("A") & (F.col("nxt.price") < 4)
                        & (F.unix_micros("nxt.arrival_ts") - F.unix_micros("arrival_ts") < lim))
    bucket = F.floor(F.unix_micros("arrival_ts") / lim)
    s = starts.select(F.col("line_seq").alias("begin_seq"), F.col("arrival_ts").alias("b_ts"),
                      F.explode(F.array(bucket, bucket + 1)).alias("_jb"))
    cands = ev.filter(F.col("name").startswith("A")).withColumn("_cb", bucket)
    later = (F.col("arrival_ts") > F.col("b_ts")) | (
        (F.col("arrival_ts") == F.col("b_ts")) & (F.col("line_seq") > F.col("begin_seq")))
    pairs = (s.join(cands, F.col("_jb") == F.col("_cb"))
             .filter(later & (F.unix_micros("arrival_ts") - F.unix_micros("b_ts") < lim)))
    grouped = pairs.groupBy("begin_seq").agg(F.array_sort(F.collect_list(
        F.struct("arrival_ts", "line_seq", "name", "price", "type"))).alias("_c"))
    init = F.struct(F.lit(0).cast("bigint").alias("s"),
                    F.array().cast("array<struct<line_seq:bigint,name:string,price:int,type:string,"
                                   "price_sum:bigint>>").alias("t"))

    def step(acc, x):
        total = acc["s"] + x["price"]
        taken = F.struct(x["line_seq"].alias("line_seq"), x["name"].alias("name"), x["price"].alias("price"),
                         x["type"].alias("type"), total.alias("price_sum"))
        return F.when(total < 4, F.struct(total.alias("s"), F.array_append(acc["t"], taken).alias("t"))) \
            .otherwise(acc)

    folded = grouped.select("begin_seq", F.explode(F.aggregate("_c", init, step)["t"]).alias("r"))
    return folded.select("begin_seq", "r.line_seq", "r.name", "r.price", "r.type", "r.price_sum")
