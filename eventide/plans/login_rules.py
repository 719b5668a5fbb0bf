"""Rules over every user's logins: freely composed patterns and the longest run of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import ordered_scan, time_bucket
from eventide.operators.sequence_rules import longest_matches, take_turns
from eventide.sources.feeds import login_events
from eventide.sources.tables import read_table

ORDER = ["arrival_ts", "line_seq"]
BUCKET = "1 hour"
RULES = {
    "guessing": "(B{2,} C?){2,} A",
    "alternating": "(A+ B+){2,} C?",
    "rounds": "a a [^b]* b ([^a]* a [^b]* b)+",
}


def login_rule_book(spark: SparkSession, base_dir: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Matches of each rule in each user's successive logins, under 60 seconds long and without overlaps.

    The earliest match is taken, the longest from that login on, and the search
    goes on behind it.  How rules are written: :mod:`eventide.operators.sequence_rules`.
    """
    events = login_events(read_table(spark, base_dir, "login_lines"))
    found = take_turns(longest_matches(events, rules, "user_id", "arrival_ts", "line_seq", "type"), ["rule", "user_id"])
    return found.select("rule", "user_id", F.col("start").alias("start_seq"), F.col("end").alias("end_seq"), F.col("events").alias("logins"))


def longest_failure_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: logins, failed ones (type B), the longest unbroken run of these and the type that came after it.

    A user's logins are scanned in time buckets and each run is added up from
    partial counts, so neither a busy user nor a very long run sits in one task.
    """
    failed = F.col("type") == "B"
    events = login_events(read_table(spark, base_dir, "login_lines")).select("user_id", *ORDER, "type")
    rows = (ordered_scan(events, ["user_id"], ORDER, time_bucket("arrival_ts", BUCKET))
            .running("run", "count", F.when(~failed, 1)).next_where("next_type", ~failed, F.col("type")).apply())
    place = F.when(failed, F.struct(*ORDER))
    runs = rows.groupBy("user_id", "run").agg(F.count("*").alias("logins"), F.count_if(failed).alias("failures"), F.min(place).alias("first"),
                                              F.max(place).alias("last"), F.max(F.when(failed, F.col("next_type"))).alias("next_type"))
    best = F.min(F.when(F.col("failures") > 0, F.struct((-F.col("failures")).alias("size"), "first", "last", "next_type")))
    users = runs.groupBy("user_id").agg(F.sum("logins").alias("logins"), F.sum("failures").alias("failures"), best.alias("best"))
    return users.select("user_id", "logins", "failures", F.coalesce(-F.col("best.size"), F.lit(0)).alias("longest"),
                        F.col("best.first.line_seq").alias("start_seq"), F.col("best.last.line_seq").alias("end_seq"), "best.next_type")
