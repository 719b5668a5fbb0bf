"""Intrusion-detection jobs over the ``ids_records`` broker topic.

All jobs share one parse (:mod:`eventide.sources.ids`): JSON with an object
``payload``, quoted or bare integers, trimmed addresses, and one record per
``(topic, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.components import first_connected
from eventide.operators.ordered import duration_ms, duration_us, fitting_width, ordered_scan, time_bucket
from eventide.operators.sequence_rules import take_turns
from eventide.operators.sessions import gap_slice, number_slices, with_sessions
from eventide.sources.ids import CALLBACK_RULE, SCAN_RULE, ids_alerts, ids_quarantine
from eventide.sources.tables import read_table

ALERT_MSG = "target scanned for router backdoor, then sent botnet traffic"
ALERT_COLUMNS = ["start_time", "end_time", "sip", "dip", "info1", "msg"]
# Width of the ordered-scan buckets on event time; the shared gateway, a tenth
# of all rows, is spread over one task per bucket.
BUCKET = "1 hour"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ids_records")


def ids_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid alert records, de-duplicated and typed.

    Columns ``topic, kafka_partition, kafka_offset, kafka_ts, ruleid, sip, dip,
    sport, dport, proto, sensor, event_ts``; bad records go to
    :func:`ids_quarantine_records`.  The continuous, checkpointed form that
    writes both tables is :func:`eventide.streaming.ids.ids_ingest_stream`.
    """
    return ids_alerts(_records(spark, base_dir)).drop("event_ms")


def ids_quarantine_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that are not JSON objects (``bad_json``) or lack an object payload
    (``no_payload``)."""
    return ids_quarantine(_records(spark, base_dir))


def addressed() -> Column:
    """Whether a record has its rule, time and both addresses."""
    return (F.col("ruleid").isNotNull() & F.col("event_ms").isNotNull()
            & F.col("sip").isNotNull() & F.col("dip").isNotNull())


def scans_with_callback(alerts: DataFrame, within: str = "30 minutes", bucket: str = BUCKET) -> DataFrame:
    """All scans, each with the callback that owns it and whether it is in that callback's run.

    A scan (rule 41472) targets host ``dip``; a callback (rule 41533) comes from
    host ``sip``.  Per host, events are ordered by time, callbacks first on ties,
    then partition and offset.  Each callback owns the host's scans since its
    previous callback; those under ``within`` before it form its run.

    Every scan finds its owning callback with an ordered scan keyed by host, so
    a busy host is spread over time buckets.  Returns ``host, sip, event_ms,
    kafka_partition, kafka_offset, cb, in_run``.
    """
    is_scan = F.col("ruleid") == SCAN_RULE
    events = (alerts.filter(addressed() & F.col("ruleid").isin(SCAN_RULE, CALLBACK_RULE))
              .select(F.when(is_scan, F.col("dip")).otherwise(F.col("sip")).alias("host"),
                      F.when(is_scan, F.lit(1)).otherwise(F.lit(0)).alias("kind"), "event_ms",
                      "kafka_partition", "kafka_offset", "sip", "dip"))
    order = ["event_ms", "kind", "kafka_partition", "kafka_offset"]
    owned = (ordered_scan(events, ["host"], order, time_bucket("event_ms", bucket, unit="ms"))
             .next_where("cb", F.col("kind") == 0,
                         F.struct("event_ms", "kafka_partition", "kafka_offset", "dip"))
             .apply())
    in_run = F.coalesce(F.col("cb.event_ms") - F.col("event_ms") < duration_ms(within), F.lit(False))
    return owned.filter(F.col("kind") == 1).withColumn("in_run", in_run).drop("kind", "dip")


def scan_callback_alerts(alerts: DataFrame, within: str = "30 minutes",
                         bucket: str = BUCKET) -> DataFrame:
    """Scan-then-callback alerts per host from typed, de-duplicated records.

    A callback with a non-empty run of scans (:func:`scans_with_callback`) gives
    one alert, which names the run's earliest scan.
    """
    runs = scans_with_callback(alerts, within, bucket).filter("in_run")
    first = runs.groupBy("host", "cb").agg(
        F.min(F.struct("event_ms", "kafka_partition", "kafka_offset", "sip")).alias("first"))
    return first.select(F.col("first.event_ms").alias("start_time"),
                        F.col("cb.event_ms").alias("end_time"),
                        F.col("first.sip").alias("sip"), F.col("host").alias("dip"),
                        F.col("cb.dip").alias("info1"), F.lit(ALERT_MSG).alias("msg"))


def scan_callback_alerts_in_turn(alerts: DataFrame, within: str = "30 minutes", bucket: str = BUCKET) -> DataFrame:
    """Scan-then-callback alerts found one after the other over all hosts.

    The first callback whose host was scanned under ``within`` before it gives an
    alert.  Everything up to that callback is then used up: the next alert is the
    first later callback whose host was scanned since, and so on.  An alert names
    the earliest of its host's scans that were not used up.

    A callback can only be next if no earlier one has a scan as late as its own,
    so of the others the one that is scanned first is also called first, and they
    can take turns by their scans.
    """
    def place(kind: int, at: Column) -> Column:
        """Order of records of one time: callbacks first, then by partition and offset."""
        return F.lit(kind << 61) + F.shiftleft(at["kafka_partition"].cast("long"), 44) + at["kafka_offset"]

    runs = scans_with_callback(alerts, within, bucket).filter("in_run")
    runs = runs.withColumn("scan", F.struct((F.col("event_ms") * 1000).alias("us"), place(1, F.struct("kafka_partition", "kafka_offset")).alias("at")))
    calls = runs.groupBy("host", "cb").agg(F.max("scan").alias("latest")).select(
        "host", "cb", "latest", F.lit(0).alias("feed"), F.col("latest.us").alias("start_us"), F.col("latest.at").alias("start"),
        (F.col("cb.event_ms") * 1000).alias("end_us"), place(0, F.col("cb")).alias("end"))
    order, by_time = ["end_us", "end"], F.floor(F.col("end_us") / duration_us(bucket))
    next_ones = (ordered_scan(calls, [], order, by_time).running("before", "max", F.col("latest"), inclusive=False).apply()
                 .filter("before IS NULL OR latest > before").drop("before", "latest"))
    taken = take_turns(next_ones, ["feed"], within, bucket)
    taken = ordered_scan(taken, [], order, by_time).lag("used", F.struct(*order)).apply().select("host", "cb", "used")
    first = (runs.join(taken, ["host", "cb"]).filter("used IS NULL OR scan.us > used.end_us OR (scan.us = used.end_us AND scan.at > used.end)")
             .groupBy("host", "cb").agg(F.min(F.struct("scan", "event_ms", "sip")).alias("first")))
    return first.select(F.col("first.event_ms").alias("start_time"), F.col("cb.event_ms").alias("end_time"), "first.sip",
                        F.col("host").alias("dip"), F.col("cb.dip").alias("info1"), F.lit(ALERT_MSG).alias("msg"))


def scan_callback_alert_unkeyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan-then-callback alerts as one pattern over all hosts, each alert using up everything before it."""
    return scan_callback_alerts_in_turn(_scans_and_callbacks(spark, base_dir))


def _scans_and_callbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ids_alerts(_records(spark, base_dir), F.col("ruleid").isin(SCAN_RULE, CALLBACK_RULE))


def scan_callback_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert when a host scanned for a router backdoor starts botnet traffic within
    30 minutes; keyed by host, one alert per callback."""
    return scan_callback_alerts(_scans_and_callbacks(spark, base_dir))


def scanner_infection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scanning address: its scans, the hosts it scanned and how many of them then
    started botnet traffic, with its first and last scan (epoch ms).

    Every scanner in an alert's run counts, not only the one the alert names.
    """
    per_host = (scans_with_callback(_scans_and_callbacks(spark, base_dir)).groupBy("sip", "host")
                .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("in_run").cast("bigint")).alias("infected"),
                     F.min("event_ms").alias("first"), F.max("event_ms").alias("last")))
    return per_host.groupBy("sip").agg(
        F.sum("n").alias("scans"), F.count(F.lit(1)).alias("hosts"), F.sum("infected").alias("infected_hosts"),
        F.min("first").alias("first_scan"), F.max("last").alias("last_scan"))


def callback_precursor_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that fire against a host in the 30 minutes before it starts botnet traffic:
    candidates for new alert patterns.

    Per rule: the callbacks it precedes, their hosts, their share of all
    callbacks, and all records of the rule.  Records are reduced to their first
    and last time per host, rule and half hour, which decides for every callback
    in this or the next half hour; so records and callbacks are never paired.
    """
    width = duration_ms("30 minutes")
    records = ids_alerts(_records(spark, base_dir), addressed())
    half_hour = F.col("event_ms") - F.pmod("event_ms", F.lit(width))
    fired = (records.groupBy(F.col("dip").alias("host"), "ruleid", half_hour.alias("at"))
             .agg(F.min("event_ms").alias("first"), F.max("event_ms").alias("last")))
    # Seen from a callback's half hour: the first record in it and the last one in the half hour before.
    seen = (fired.select("host", "ruleid", F.explode(F.array(
                F.struct(F.col("at"), F.col("first"), F.lit(None).cast("bigint").alias("last")),
                F.struct((F.col("at") + width).alias("at"), F.lit(None).cast("bigint").alias("first"), F.col("last")))).alias("s"))
            .groupBy("host", "ruleid", "s.at").agg(F.min("s.first").alias("first"), F.max("s.last").alias("last")))
    callbacks = records.filter(F.col("ruleid") == CALLBACK_RULE).select(F.col("sip").alias("host"), "event_ms", half_hour.alias("at"))
    precedes = (F.col("first") < F.col("event_ms")) | (F.col("last") > F.col("event_ms") - width)
    per_host = callbacks.join(seen, ["host", "at"]).filter(precedes).groupBy("ruleid", "host").agg(F.count(F.lit(1)).alias("n"))
    per_rule = per_host.groupBy("ruleid").agg(F.sum("n").alias("callbacks"), F.count(F.lit(1)).alias("hosts"))
    return (per_rule.join(records.groupBy("ruleid").agg(F.count(F.lit(1)).alias("records")), "ruleid")
            .select("ruleid", "callbacks", "hosts",
                    (F.col("callbacks") / callbacks.agg(F.count(F.lit(1))).scalar()).alias("share"), "records"))


def alert_messages(alerts: DataFrame, topic: str = "ids-alerts") -> DataFrame:
    """Broker messages for alerts: ``topic``, ``key`` = host, ``value`` = JSON object
    of the six alert fields (times as JSON integers)."""
    return alerts.select(F.lit(topic).alias("topic"), F.col("dip").alias("key"),
                         F.to_json(F.struct(*ALERT_COLUMNS)).alias("value"))


def alert_topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan-then-callback alerts encoded as JSON messages keyed by host for the
    ``ids-alerts`` topic (see :func:`eventide.sinks.topics.publish`)."""
    return alert_messages(scan_callback_alert(spark, base_dir))


def ids_rule_counts_windowed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per rule in 10-minute event-time windows, with distinct sources.

    Every record counts however late it arrived.  Both counts are partial
    aggregates, so a busy rule or window is combined map-side before the shuffle.
    """
    a = (ids_alerts(_records(spark, base_dir))
         .filter(F.col("ruleid").isNotNull() & F.col("event_ts").isNotNull()))
    return (a.groupBy(F.window("event_ts", "10 minutes").alias("w"), "ruleid")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("sip").alias("sources"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ruleid", "events", "sources"))


def late_rows(events: DataFrame, order: list[str], event_ms: str, window: str, lag: str,
              bucket: str = "10 minutes") -> DataFrame:
    """Stamp each row with the out-of-order watermark at its arrival and its window.

    ``watermark_ms`` = largest ``event_ms`` among rows strictly earlier in arrival
    ``order`` minus ``lag`` (NULL for the first row); ``window_start_ms`` = start of
    the epoch-aligned tumbling window of width ``window``; ``is_late`` = the
    window ended at or before the watermark.  The arrival sequence spans all
    keys, so the running maximum is computed in time buckets, not in one task.
    """
    w = duration_ms(window)
    stamped = (ordered_scan(events, [], order, time_bucket(order[0], bucket))
               .running("_prior_max", "max", F.col(event_ms), inclusive=False).apply())
    return (stamped
            .withColumn("watermark_ms", F.col("_prior_max") - F.lit(duration_ms(lag)))
            .withColumn("window_start_ms", F.floor(F.col(event_ms) / w) * w)
            .withColumn("is_late", F.coalesce(F.col("window_start_ms") + w <= F.col("watermark_ms"),
                                              F.lit(False)))
            .drop("_prior_max"))


def ids_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrive after their 10-second event-time window has closed under
    a 5-second watermark lag (arrival order: broker time, partition, offset)."""
    a = ids_alerts(_records(spark, base_dir)).filter(F.col("event_ms").isNotNull())
    stamped = late_rows(a, ["kafka_ts", "kafka_partition", "kafka_offset"], "event_ms", "10 seconds", "5 seconds",
                        fitting_width(_records(spark, base_dir), "kafka_ts", "10 minutes"))
    return (stamped.filter("is_late")
            .select("topic", "kafka_partition", "kafka_offset", "event_ts", "kafka_ts",
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis("watermark_ms").alias("watermark")))


def host_scan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backdoor scans of each target host grouped into sessions split by quiet gaps
    of more than 30 minutes, with the number of distinct scanners."""
    gap = "30 minutes"
    scans = ids_alerts(_records(spark, base_dir), (F.col("ruleid") == SCAN_RULE) & F.col("event_ts").isNotNull()
                       & F.col("dip").isNotNull())
    parts = scans.groupBy("dip", gap_slice("event_ts", gap).alias("slice"), "sip").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("n"))
    slices = parts.groupBy("dip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    numbered = number_slices(slices, ["dip"], gap).select("dip", "slice", "session_start")
    per_scanner = parts.join(numbered, ["dip", "slice"]).groupBy("dip", "session_start", "sip").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"))
    return per_scanner.groupBy("dip", "session_start").agg(
        (F.max("last") + F.expr(f"INTERVAL {gap}")).alias("session_end"), F.sum("n").alias("scans"),
        F.count("sip").alias("scanners"))


def incidents(alerts: DataFrame, within: str = "30 minutes") -> DataFrame:
    """Alerts grouped into incidents: ``dip, end_time, first_dip, first_end, alerts``.

    Alerts of one scanner, one host or one botnet server belong together when
    they end less than ``within`` apart, and so do all alerts that such links
    connect.  An incident is named by its earliest alert.

    Sorted by time, the alerts of one address fall into sessions, and being in
    one session links the same alerts as all their pairs would.
    """
    alert = F.struct("end_time", "dip").alias("alert")
    addresses = F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).alias("address")) for c in ("sip", "dip", "info1")])
    members = (alerts.select(alert, F.timestamp_millis("end_time").alias("ended"), F.explode(addresses).alias("_a"))
               .select("alert", "ended", "_a.*"))
    # Times are whole milliseconds: less than the limit is at most a millisecond under it.
    sessions = with_sessions(members, ["role", "address"], "ended", f"{duration_ms(within) - 1} milliseconds")
    named = first_connected(sessions.select("alert", "role", "address", "session_start").checkpoint(), "alert", ["role", "address", "session_start"])
    sizes = named.groupBy("first").agg(F.count(F.lit(1)).alias("alerts"))
    return named.join(sizes, "first").select("alert.dip", "alert.end_time", F.col("first.dip").alias("first_dip"),
                                             F.col("first.end_time").alias("first_end"), "alerts")


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan-then-callback alerts grouped into incidents, so that one attack is handled once."""
    return incidents(scan_callback_alert(spark, base_dir))
