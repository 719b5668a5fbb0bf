"""Sequence numbers for a table: parallel instances that each count their rows 1, 2, 3, ...

Rows are dealt to instances by a seeded hash of their id.  Derived columns are
seeded hashes of instance and number, so a re-run or a retried task gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import ordered_scan


def number_rows(df: DataFrame, row_id: str, order: list[str], bucket: Column, instances: int, seed: int = 42,
                derived: dict[str, int] | None = None) -> DataFrame:
    """``df`` with ``instance`` (from 0), ``value`` (from 1 within the instance, along ``order``) and, for
    each ``name -> n`` in ``derived``, a column ``name`` of numbers below ``n``.

    The numbers come from a scan in buckets, so an instance is not bound to one task.
    """
    dealt = df.withColumn("instance", F.pmod(F.xxhash64(row_id, F.lit(seed)), F.lit(instances)))
    numbered = ordered_scan(dealt, ["instance"], order, bucket).running("value", "count", F.lit(1)).apply()
    return numbered.withColumns({name: F.pmod(F.xxhash64("instance", "value", F.lit(name), F.lit(seed)), F.lit(n))
                                 for name, n in (derived or {}).items()})
