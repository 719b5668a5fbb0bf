"""Continuous login jobs: the typed table with its quarantine, and the alert for users who get in after repeated failed logins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import job_dir, ship_package
from eventide.sources.feeds import login_events, login_ingest
from eventide.sources.tables import stream_table
from eventide.streaming.runner import read_batches, run_to_end, write_batch

WITHIN_US = 60_000_000
ALERTS = "user_id string, start_seq long, failures long, optional_seq long, end_seq long"
# A user's open run: times and line numbers of its failures, and the C login behind them.
OPEN_RUN = "times array<long>, lines array<long>, optional long"


def _alerts(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    times, lines, optional = state.getOption or ([], [], None)
    times, lines, found = list(times), list(lines), []
    rows = pd.concat(batches).sort_values(["us", "line_seq"])
    for us, line, kind in zip(rows["us"].tolist(), rows["line_seq"].tolist(), rows["type"].tolist()):
        if kind == "B":
            if optional is not None:
                times, lines, optional = [], [], None
            times.append(us)
            lines.append(line)
            # Failures too old for any later login are forgotten, so the state stays small.
            while us - times[0] >= WITHIN_US:
                del times[0], lines[0]
        elif kind == "C" and lines and optional is None:
            optional = line
        else:
            counted = [own for own, at in zip(lines, times) if us - at < WITHIN_US] if kind == "A" else []
            if len(counted) > 1:
                found.append((key[0], counted[0], len(counted), optional, line))
            times, lines, optional = [], [], None
    if lines:
        state.update((times, lines, optional))
    elif state.exists:
        state.remove()
    if found:
        out = pd.DataFrame(found, columns=["user_id", "start_seq", "failures", "optional_seq", "end_seq"])
        yield out.astype({"optional_seq": "Int64"})


def login_breakin_alert(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Alert when two or more failed logins (B), perhaps one C, and then an A follow each other within 60 seconds.

    Only users with an open run of failures have state, which Spark keeps in the
    checkpoint together with the progress of the stream; the alert table is
    appended by Spark's file sink, which writes each batch once.  With the name
    of an earlier ``job`` the stream goes on where that one stopped, also in the
    middle of a run.  Lines must be read in order of arrival from batch to batch.
    """
    ship_package(spark)
    root = job_dir(spark, "login_breakin_alert", job)
    logins = login_events(stream_table(spark, base_dir, "login_lines")).select("user_id", F.unix_micros("arrival_ts").alias("us"), "line_seq", "type")
    alerts = logins.groupBy("user_id").applyInPandasWithState(_alerts, ALERTS, OPEN_RUN, "append", GroupStateTimeout.NoTimeout)
    query = (alerts.writeStream.format("parquet").option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")


def ingest_login_lines(spark: SparkSession, base_dir: str, job: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write login lines to a typed table, and those that do not parse to a quarantine table with a reason.

    Returns both tables.  Each micro-batch is read once and replaces its own
    part of both after a failure; a ``job`` named again adds the lines that came since.
    """
    root = job_dir(spark, "login_lines_ingest", job)
    lines = stream_table(spark, base_dir, "login_lines")
    schemas = [part.schema for part in login_ingest(lines)]

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, part in zip(("typed", "quarantine"), login_ingest(batch)):
                write_batch(part, f"{root}/{name}", batch_id)
        finally:
            batch.unpersist()

    run_to_end(lines.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
               .trigger(availableNow=True).start())
    typed, quarantine = (read_batches(spark, f"{root}/{name}", schema) for name, schema in zip(("typed", "quarantine"), schemas))
    return typed, quarantine


def login_table(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """The typed table of :func:`ingest_login_lines`."""
    return ingest_login_lines(spark, base_dir, job)[0]


def login_quarantine(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """The quarantine table of :func:`ingest_login_lines`."""
    return ingest_login_lines(spark, base_dir, job)[1]
