"""Login-feed jobs: typed ingest, failed-login alerts and sequence patterns.

Input is the ``login_lines`` feed (``user_id epoch_ms type`` per line).  Every
job keeps lines sent twice as separate events, orders a user's events by
arrival time then line number and measures durations on arrival time.  Types
are case-sensitive: ``A``/``B``/``C`` come from the login service (``B`` is a
failed login), ``a``/``b``/``c`` from typed test sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import digits_long
from eventide.operators import patterns as P
from eventide.operators.ordered import fitting_width
from eventide.sources.feeds import login_events, login_ingest
from eventide.sources.tables import read_table

ORDER = ["arrival_ts", "line_seq"]
USER = ["user_id"]
# Width of the ordered-scan buckets on arrival time; a busy user is spread
# over one task per bucket.
BUCKET = "1 hour"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_events(read_table(spark, base_dir, "login_lines"))


def _type(t: str):
    return F.col("type") == t


def login_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed login table (``line_seq, arrival_ts, user_id, event_ts, type``).

    Lines that do not parse go to :func:`login_lines_quarantine`.
    """
    typed, _ = login_ingest(read_table(spark, base_dir, "login_lines"))
    return typed


def login_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login lines that do not parse, with ``field_count`` or ``bad_time`` as reason."""
    _, quarantine = login_ingest(read_table(spark, base_dir, "login_lines"))
    return quarantine


def _failure_pairs(ev: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    carry = ["line_seq", "user_id", "type", "time"]
    m = P.followed_by(ev, keys, ORDER, "arrival_ts", _type("B"), _type("B"), "1 second",
                      carry, bucket=bucket)
    return m.select(F.col("nxt.user_id").alias("user_id"), F.col("nxt.type").alias("type"),
                    F.col("nxt.time").alias("timestamp"), F.col("line_seq").alias("first_seq"),
                    F.col("nxt.line_seq").alias("second_seq"))


def login_failure_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user's failed login followed by their next failed login within one second.

    One warning per first failure, reporting the second failure's type and time.
    """
    return _failure_pairs(_events(spark, base_dir), USER, BUCKET)


def login_failure_alert_unkeyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any failed login followed by the next failed login of any user within one second.

    The sequence spans all users, so it is scanned in time buckets rather than
    in one task.
    """
    width = fitting_width(read_table(spark, base_dir, "login_lines"), "arrival_ts", BUCKET)
    return _failure_pairs(_events(spark, base_dir), [], width)


def pattern_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type ``a`` immediately followed by the same user's type ``b`` within 60 s."""
    m = P.strict_next(_events(spark, base_dir), USER, ORDER, "arrival_ts", _type("a"), _type("b"),
                      "60 seconds", ["line_seq"], bucket=BUCKET)
    return m.select("user_id", F.col("line_seq").alias("first_seq"),
                    F.col("nxt.line_seq").alias("second_seq"))


def pattern_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type ``a`` and the same user's first later type ``b``, within 60 s."""
    m = P.followed_by(_events(spark, base_dir), USER, ORDER, "arrival_ts", _type("a"), _type("b"),
                      "60 seconds", ["line_seq"], bucket=BUCKET)
    return m.select("user_id", F.col("line_seq").alias("first_seq"),
                    F.col("nxt.line_seq").alias("second_seq"))


def pattern_followed_by_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every type ``a`` with every later type ``b`` of the same user within 60 s."""
    m = P.followed_by_any(_events(spark, base_dir), USER, ORDER, "arrival_ts", _type("a"),
                          _type("b"), "60 seconds", ["line_seq"], ["line_seq"])
    return m.select("user_id", F.col("l_line_seq").alias("first_seq"),
                    F.col("r_line_seq").alias("second_seq"))


def pattern_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type ``a`` whose next login by the same user, within 60 s, is not type ``b``."""
    m = P.not_next(_events(spark, base_dir), USER, ORDER, "arrival_ts", _type("a"), _type("b"),
                   "60 seconds", ["line_seq"], bucket=BUCKET)
    return m.select("user_id", F.col("line_seq").alias("first_seq"),
                    F.col("nxt.line_seq").alias("next_seq"))


def pattern_one_or_more(spark: SparkSession, base_dir: str) -> DataFrame:
    """One or more type ``a`` then type ``b`` within 60 s; every loop prefix reported."""
    m = P.one_or_more_then(_events(spark, base_dir), USER, ORDER, "arrival_ts", _type("a"),
                           _type("b"), "60 seconds", ["line_seq"], bucket=BUCKET)
    return m.select("user_id", F.col("start_line_seq").alias("start_seq"),
                    F.col("end_line_seq").alias("end_seq"), F.col("then_line_seq").alias("b_seq"),
                    F.col("loop_count").cast("bigint").alias("a_count"))


def pattern_greedy_loop(spark: SparkSession, base_dir: str) -> DataFrame:
    """From each type ``a``, all following ``a`` up to the next ``b``, within 60 s."""
    m = P.greedy_loop_then(_events(spark, base_dir), USER, ORDER, "arrival_ts", _type("a"),
                           _type("b"), "60 seconds", ["line_seq"], bucket=BUCKET)
    return m.select("user_id", F.col("start_line_seq").alias("start_seq"),
                    F.col("then_line_seq").alias("b_seq"),
                    F.col("loop_count").cast("bigint").alias("a_count"))


def pattern_times_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two to four type ``a`` logins of one user, other logins in between skipped."""
    m = P.times_range(_events(spark, base_dir), USER, ORDER, _type("a"), 2, 4, ["line_seq"],
                      bucket=BUCKET)
    return m.select("user_id", F.col("start_line_seq").alias("start_seq"),
                    F.col("end_line_seq").alias("end_seq"), F.col("count").alias("a_count"))


def pattern_group_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type ``a`` strictly followed by the group (``a``, then later ``b``) twice.

    r1 is an ``a``; r2 the very next row, also ``a``; r3 the first ``b`` after r2;
    r4 the first ``a`` after r3; r5 the first ``b`` after r4.  No time limit.
    """
    ev = _events(spark, base_dir)
    links = (P._scan(ev, USER, ORDER, BUCKET)
             .lead("nxt", F.struct("line_seq", "type"), 1)
             .next_where("next_a", _type("a"), F.col("line_seq"))
             .next_where("next_b", _type("b"), F.col("line_seq"))
             .apply())
    # r3 is r1's next b (r2 is an a); r4 and r5 follow the links of r3 and r4.
    starts = (links.filter(_type("a") & (F.col("nxt.type") == "a") & F.col("next_b").isNotNull())
              .select("user_id", F.col("line_seq").alias("one_seq"),
                      F.col("nxt.line_seq").alias("two_one_1"), F.col("next_b").alias("two_two_1")))
    hop = links.select("line_seq", "next_a", "next_b")
    r4 = (starts.join(hop.select(F.col("line_seq").alias("two_two_1"),
                                 F.col("next_a").alias("two_one_2")), "two_two_1")
          .filter(F.col("two_one_2").isNotNull()))
    r5 = (r4.join(hop.select(F.col("line_seq").alias("two_one_2"),
                             F.col("next_b").alias("two_two_2")), "two_one_2")
          .filter(F.col("two_two_2").isNotNull()))
    return r5.select("user_id", "one_seq", "two_one_1", "two_two_1", "two_one_2", "two_two_2")


def _window_rows(ev: DataFrame, skip: str) -> DataFrame:
    m = P.consecutive_runs(ev, USER, ORDER, 4, skip, ["line_seq"], stage_split=2, bucket=BUCKET)
    return m.select("user_id", F.col("start_line_seq").alias("start_seq"),
                    F.col("end_line_seq").alias("end_seq"))


def pattern_skip_to_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-row stage strictly followed by a two-row stage, any types, skipping to the
    first row of the second stage after each match (starts 1, 3, 5, ...)."""
    return _window_rows(_events(spark, base_dir), "skip_to_first")


def pattern_skip_past_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-row stage strictly followed by a two-row stage, any types, skipping past the
    last matched row (starts 1, 5, 9, ...)."""
    return _window_rows(_events(spark, base_dir), "skip_past_last")


def login_timeout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any login strictly followed by two type ``a`` logins within 10 s, plus the
    partial matches that ran out of time (``status`` 'match' or 'timeout')."""
    carry = ["line_seq", "type", "arrival_ts"]
    m = P.timeout_sequence(_events(spark, base_dir), USER, ORDER, "arrival_ts", F.lit(True),
                           [_type("a"), _type("a")], "10 seconds", carry, bucket=BUCKET)
    return m.select("status", "user_id", F.col("start_line_seq").alias("start_seq"),
                    F.col("report_line_seq").alias("report_seq"),
                    F.col("report_type").alias("type"), F.col("report_arrival_ts").alias("arrival_ts"))


def login_skip_to_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of type ``a`` then a type ``b`` within 60 s, after-match skip to the ``b``;
    one row per matched event with ``stage`` 'one' (the a rows) or 'two' (the b).

    Taking the earliest start, then the earliest ``b``, then the most rows, and
    restarting after the taken ``b``, leaves exactly one match per ``b``: the
    ``a`` rows since the previous ``b`` that arrived under 60 s before it.
    """
    ev = _events(spark, base_dir)
    carry = ["line_seq", "user_id", "type", "time"]
    m = P.followed_by(ev, USER, ORDER, "arrival_ts", _type("a"), _type("b"), "60 seconds",
                      carry, bucket=BUCKET)
    # The a rows that share one b form one match; the group spans under 60 s.
    group = Window.partitionBy(F.col("nxt.line_seq"))
    m = m.withColumn("match_id", F.min(F.struct("arrival_ts", "line_seq")).over(group)
                     .getField("line_seq"))
    ones = m.select("match_id", F.lit("one").alias("stage"), "line_seq", "user_id", "type",
                    F.col("time").alias("timestamp"))
    twos = (m.filter(F.col("line_seq") == F.col("match_id"))
            .select("match_id", F.lit("two").alias("stage"), F.col("nxt.line_seq").alias("line_seq"),
                    F.col("nxt.user_id").alias("user_id"), F.col("nxt.type").alias("type"),
                    F.col("nxt.time").alias("timestamp")))
    return ones.unionByName(twos)


def pattern_tie_break(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type ``a`` then the first later type ``b`` within 1 s of event time, where rows
    with equal times are ordered by type, then line number.  One row per matched
    event (``stage`` 'one' for the a, 'two' for the b)."""
    ev = (_events(spark, base_dir).withColumn("event_ms", digits_long("time"))
          .filter(F.col("event_ms").isNotNull()))
    order = ["event_ms", "type", "line_seq"]
    scan = (P.ordered_scan(ev, USER, order, P.time_bucket("event_ms", BUCKET, unit="ms"))
            .next_where("nxt", _type("b"), F.struct("line_seq", "user_id", "type", "time",
                                                    "event_ms")))
    m = scan.apply().filter(_type("a") & F.col("nxt").isNotNull()
                            & (F.col("nxt.event_ms") - F.col("event_ms") < 1000))
    one = m.select(F.col("line_seq").alias("match_id"), F.lit("one").alias("stage"), "line_seq",
                   "user_id", "type", F.col("time").alias("timestamp"))
    two = m.select(F.col("line_seq").alias("match_id"), F.lit("two").alias("stage"),
                   F.col("nxt.line_seq").alias("line_seq"), F.col("nxt.user_id").alias("user_id"),
                   F.col("nxt.type").alias("type"), F.col("nxt.time").alias("timestamp"))
    return one.unionByName(two)


def pattern_any_loop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unconditioned one-or-more loop over each user's logins, no time bound.

    Every row matches and the loop may not skip a matching row, so the matches
    are the contiguous runs of a user's rows.  Each row is the first event of one
    run per row from itself on: ``matches`` gives their number.
    """
    ev = _events(spark, base_dir)
    totals = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    pos = P._scan(ev, USER, ORDER, BUCKET).running("_pos", "count", F.lit(1)).apply()
    return pos.join(totals, "user_id").select("user_id", F.col("line_seq").alias("first_seq"), "type",
                                              F.col("time").alias("timestamp"),
                                              (F.col("_n") - F.col("_pos") + 1).alias("matches"))
