"""Running streams: triggers, restarts and idempotent per-batch sinks."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; stop it on timeout; raise its error."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_with_restarts(start: Callable[[], StreamingQuery], attempts: int = 5, delay_s: float = 30.0,
                      timeout_s: float | None = None) -> None:
    """Start a query and restart it from its checkpoint after a failure, up to
    ``attempts`` restarts ``delay_s`` apart (a fixed-delay restart policy)."""
    for attempt in range(attempts + 1):
        try:
            run_to_end(start(), timeout_s)
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(delay_s)


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on replay is idempotent."""
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch folders of a sink written by :func:`write_batch`."""
    return spark.read.schema(schema).parquet(root).drop("batch")


def earlier_batches(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote; empty before the first one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch bigint").parquet(root).filter(f"batch < {batch_id}").drop("batch")


def last_batch(spark: SparkSession, root: str) -> int:
    """The newest batch that has been written as a whole; -1 before the first one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=-1)


def read_batch(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """The rows of one batch; none for the batch before the first one."""
    return spark.read.schema(schema).parquet(batch_folder(root, batch_id)) if batch_id >= 0 else spark.createDataFrame([], schema)


def _covering(last: int, first: int = 0) -> list[int]:
    """Batches whose folders together hold the batches ``first`` to ``last`` once each (see :func:`merge_batch`)."""
    found, end = [], last + 1
    while end > first:
        found.append(end - 1)
        end &= end - 1
    return found


def merge_batch(df: DataFrame, root: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Add a micro-batch to a table of one row per key without rewriting the table.

    ``combine`` reduces rows of equal keys to one, whatever their order, and
    returns the columns that it gets.  Each batch writes one folder.  Batch 1
    takes in batch 0, batch 3 the batches 0 to 2, batch 5 batch 4, batch 7 the
    batches 0 to 6, and so on like the carries of a binary counter.  So a row
    is written again once per doubling of the batches, and :func:`read_merged`
    opens few folders.  No batch changes an earlier folder: a replay gives the same result.
    """
    end = batch_id + 1
    merged = combine(df)
    older = _covering(batch_id - 1, end & (end - 1))
    if older:
        stored = df.sparkSession.read.schema(merged.schema).parquet(*[batch_folder(root, b) for b in older])
        merged = combine(merged.unionByName(stored))
    write_batch(merged, root, batch_id)


def read_merged(spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame], last: int | None = None) -> DataFrame:
    """The table of :func:`merge_batch` as it was after batch ``last``, or as it is now."""
    folders = [batch_folder(root, b) for b in _covering(last_batch(spark, root) if last is None else last)]
    return combine(spark.read.schema(schema).parquet(*folders)) if folders else spark.createDataFrame([], schema)


def latest_by(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A ``combine`` that keeps each key's row with the largest ``order`` columns."""
    def latest(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in keys and c not in order]
        newest = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_newest"))
        return newest.select(*[c if c in keys else F.col("_newest")[c].alias(c) for c in df.columns])
    return latest
