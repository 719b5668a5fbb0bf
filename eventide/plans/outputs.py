"""Jobs that write their result where other programs read it: split tables, text files and broker topics.

Each returns what was written, read back from there where the format keeps all columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.ids import alert_topic_publish
from eventide.plans.logins import login_timeout_report
from eventide.plans.text import text_file_word_count
from eventide.plans.topics import fruit_json_publish
from eventide.plans.words import csv_file_scan
from eventide.session import job_dir
from eventide.sinks.files import write_delimited, write_split, write_word_counts
from eventide.sinks.topics import send_from_outbox

Send = Callable[[DataFrame], None]


def publish_alerts(spark: SparkSession, base_dir: str, send: Send | None = None) -> DataFrame:
    """Scan-then-callback alerts as JSON messages of topic ``ids-alerts``, keyed by host, stored in an
    outbox and handed to ``send`` (see :func:`eventide.sinks.topics.send_from_outbox`)."""
    return send_from_outbox(alert_topic_publish(spark, base_dir), job_dir(spark, "alert_outbox"), send)


def publish_fruit(spark: SparkSession, base_dir: str, send: Send | None = None) -> DataFrame:
    """Parsed fruit records as JSON messages with their original keys, stored and sent like the alerts."""
    return send_from_outbox(fruit_json_publish(spark, base_dir), job_dir(spark, "fruit_outbox"), send)


def login_timeout_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login matches and timeouts written as two tables, ``status=match`` and ``status=timeout``, in one pass."""
    report = login_timeout_report(spark, base_dir)
    root = job_dir(spark, "login_timeouts")
    write_split(report, "status", root)
    return spark.read.schema(report.schema).parquet(root).select(*report.columns)


def word_count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count of the text file written as ``(word,count)`` lines, and read from them again."""
    root = job_dir(spark, "word_count_lines")
    write_word_counts(text_file_word_count(spark, base_dir), root)
    field = [F.regexp_extract("value", r"^\((.*),(\d+)\)$", i) for i in (1, 2)]
    return spark.read.text(root).select(field[0].alias("word"), field[1].cast("bigint").alias("count"))


def word_file_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept lines of the two-column word file written back as space-separated files.

    Returns the rows with their line numbers, which the files do not hold.
    """
    kept = csv_file_scan(spark, base_dir)
    write_delimited(kept.select("one", "two"), job_dir(spark, "word_file"))
    return kept
