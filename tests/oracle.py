"""Compare a Spark job with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        # DuckDB returns maps as {'key': [...], 'value': [...]} only for MAP; lists stay lists.
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    got = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    want = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{len(s_rows)} rows vs {len(d_rows)}; extra {extra}; missing {missing}")
    return len(s_rows)
