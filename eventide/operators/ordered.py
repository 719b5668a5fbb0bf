"""Ordered scans per key that stay parallel when one key holds most rows.

Many event operators need, for every row, something computed over the rows of
its key in order: a running total, the first later row that satisfies a
condition, the previous row, the row two places ahead.  The direct window
form, ``Window.partitionBy(key).orderBy(ts)``, moves every row of a key into one
task and an unkeyed sequence into a single task for the whole table.

``OrderedScan`` computes the same values in two levels instead:

1. Rows are cut into buckets by a column that never decreases along the
   order (a time bucket of the leading order column).  Everything inside a
   bucket is computed by window functions partitioned by ``(keys, bucket)``,
   so a hot key is spread over as many tasks as it has buckets.
2. Each bucket is summarised in one small row (totals, the first and last
   matching row, its first and last few rows).  A window over those summary
   rows, partitioned by key and ordered by bucket, carries values across
   bucket borders; the summaries are joined back on ``(keys, bucket)``.

The main rows cross the network once (hash partitioning on ``(keys, bucket)``,
shared by the windows and the join); only the summaries are shuffled again.
The summary table has one row per non-empty bucket and key, and the
summary-level window holds at most the buckets of one key.

Bucket width trades the two levels: narrow buckets bound the rows per task,
wide ones shrink the summary table.  :func:`fitting_width` counts a feed's rows
and returns a width under which no bucket holds more than one task handles comfortably.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000,
}


def duration_us(text: str) -> int:
    """Parse ``"5 seconds"``, ``"10 minutes"``, ``"1 hour"`` into microseconds."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS_US:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(float(amount) * _UNITS_US[unit])


def duration_ms(text: str) -> int:
    return duration_us(text) // 1000


def time_bucket(col: str | Column, width: str, unit: str = "timestamp") -> Column:
    """Bucket number of a timestamp (``unit="timestamp"``) or epoch-ms column."""
    c = F.col(col) if isinstance(col, str) else col
    if unit == "timestamp":
        return F.floor(F.unix_micros(c) / F.lit(duration_us(width)))
    if unit == "ms":
        return F.floor(c / F.lit(duration_ms(width)))
    raise ValueError(f"unknown unit {unit!r}")


def fitting_width(feed: DataFrame, time: str, widest: str, rows: int = 1_000_000) -> str:
    """The width of time buckets that hold at most ``rows`` rows of ``feed`` each, at most ``widest``.

    Counting reads the time column alone, once if ``widest`` fits; otherwise the
    width shrinks by what the fullest bucket holds too much, and is counted
    again.  Rows of the same millisecond always stay together.
    """
    width = duration_us(widest)
    while width > 1000:
        counts = feed.groupBy(F.floor(F.unix_micros(time) / width)).agg(F.count(F.lit(1)).alias("n"))
        fullest = counts.agg(F.max("n")).first()[0] or 0
        if fullest <= rows:
            break
        width = max(width * rows // fullest // 1000 * 1000, 1000)
    return f"{width} microseconds"


def even_buckets(feed: DataFrame, time: str, buckets: int = 32) -> Column:
    """Bucket number of a timestamp column, for about ``buckets`` buckets with equal shares of ``feed``'s rows.

    For scans whose buckets each cost much, however long the feed is.  The
    borders are approximate quantiles, read from the time column alone; rows of
    the same time stay together.
    """
    shares = [i / buckets for i in range(1, buckets)]
    borders = feed.agg(F.percentile_approx(F.unix_micros(time), shares)).first()[0] or [0]
    return F.size(F.filter(F.array(*[F.lit(b) for b in borders]), lambda b: b <= F.unix_micros(time)))


@dataclass
class _Spec:
    name: str
    kind: str
    expr: Column | None = None
    cond: Column | None = None
    offset: int = 0
    inclusive: bool = True


@dataclass
class OrderedScan:
    """Collects per-row ordered computations and evaluates them in one pass.

    ``keys`` may be empty for one sequence over the whole table.  ``order`` are
    column names whose values are non-null and unique within a key; ``bucket``
    must never decrease along ``order``.
    """

    df: DataFrame
    keys: list[str]
    order: list[str]
    bucket: Column
    specs: list[_Spec] = field(default_factory=list)

    # ---- declarations -------------------------------------------------------------
    def running(self, name: str, kind: str, expr: Column, inclusive: bool = True) -> "OrderedScan":
        """Running ``sum``, ``count``, ``min`` or ``max`` of ``expr`` over the key's rows
        up to this one (``inclusive``) or strictly before it.  ``min``/``max`` of a
        struct give arg-min/arg-max rows."""
        if kind not in ("sum", "count", "min", "max"):
            raise ValueError(kind)
        self.specs.append(_Spec(name, kind, expr=expr, inclusive=inclusive))
        return self

    def next_where(self, name: str, cond: Column, value: Column) -> "OrderedScan":
        """``value`` of the first row strictly after this one where ``cond`` holds."""
        self.specs.append(_Spec(name, "next", expr=value, cond=cond))
        return self

    def prev_where(self, name: str, cond: Column, value: Column) -> "OrderedScan":
        """``value`` of the last row strictly before this one where ``cond`` holds."""
        self.specs.append(_Spec(name, "prev", expr=value, cond=cond))
        return self

    def lead(self, name: str, value: Column, offset: int = 1) -> "OrderedScan":
        """``value`` of the row ``offset`` places later in the key's order."""
        if offset < 1:
            raise ValueError("offset must be positive")
        self.specs.append(_Spec(name, "lead", expr=value, offset=offset))
        return self

    def lag(self, name: str, value: Column, offset: int = 1) -> "OrderedScan":
        """``value`` of the row ``offset`` places earlier in the key's order."""
        if offset < 1:
            raise ValueError("offset must be positive")
        self.specs.append(_Spec(name, "lag", expr=value, offset=offset))
        return self

    # ---- evaluation ---------------------------------------------------------------
    def apply(self) -> DataFrame:
        keys, order = list(self.keys), list(self.order)
        bk = "_bk"
        d = self.df.withColumn(bk, self.bucket)
        part = [*keys, bk]
        w_asc = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
        w_desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
        order_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])

        k_lead = max([s.offset for s in self.specs if s.kind == "lead"], default=0)
        k_lag = max([s.offset for s in self.specs if s.kind == "lag"], default=0)
        need_pos = k_lead > 0 or k_lag > 0

        inner_cols: list[Column] = []
        bucket_aggs: list[Column] = []
        for i, s in enumerate(self.specs):
            t = f"_t{i}"
            if s.kind in ("sum", "count", "min", "max"):
                fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[s.kind]
                frame = w_asc.rowsBetween(_UNB, 0 if s.inclusive else -1)
                inner_cols.append(fn(s.expr).over(frame).alias(f"{t}_in"))
                bucket_aggs.append(fn(s.expr).alias(f"{t}_b"))
            elif s.kind == "next":
                inner_cols.append(F.last(F.when(s.cond, s.expr), ignorenulls=True)
                                  .over(w_desc.rowsBetween(_UNB, -1)).alias(f"{t}_in"))
                bucket_aggs.append(F.min(F.when(s.cond, F.struct(order_struct.alias("o"),
                                                                 s.expr.alias("v"))))
                                   .alias(f"{t}_b"))
            elif s.kind == "prev":
                inner_cols.append(F.last(F.when(s.cond, s.expr), ignorenulls=True)
                                  .over(w_asc.rowsBetween(_UNB, -1)).alias(f"{t}_in"))
                bucket_aggs.append(F.max(F.when(s.cond, F.struct(order_struct.alias("o"),
                                                                 s.expr.alias("v"))))
                                   .alias(f"{t}_b"))
            elif s.kind == "lead":
                inner_cols.append(F.lead(s.expr, s.offset).over(w_asc).alias(f"{t}_in"))
            elif s.kind == "lag":
                inner_cols.append(F.lag(s.expr, s.offset).over(w_asc).alias(f"{t}_in"))
        if need_pos:
            inner_cols.append(F.row_number().over(w_asc).alias("_rn"))
            inner_cols.append(F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_cnt"))

        inner = d.select("*", *inner_cols)

        lead_specs = [(i, s) for i, s in enumerate(self.specs) if s.kind == "lead"]
        lag_specs = [(i, s) for i, s in enumerate(self.specs) if s.kind == "lag"]
        if need_pos:
            # The first and last few rows of each bucket, bounded by the largest offset.
            head_val = F.struct(F.col("_rn").alias("rn"),
                                *[s.expr.alias(f"v{i}") for i, s in lead_specs])
            tail_val = F.struct(F.col("_rn").alias("rn"),
                                *[s.expr.alias(f"v{i}") for i, s in lag_specs])
            if k_lead:
                bucket_aggs.append(F.array_sort(F.collect_list(
                    F.when(F.col("_rn") <= k_lead, head_val))).alias("_heads"))
            if k_lag:
                bucket_aggs.append(F.array_sort(F.collect_list(
                    F.when(F.col("_rn") > F.col("_cnt") - k_lag, tail_val))).alias("_tails"))
        # The summaries are aggregated from the windowed rows, which are already
        # clustered by (keys, bucket): the aggregate needs no shuffle of its own
        # and both branches share one exchange of the input.
        summary_src = inner

        if not bucket_aggs:
            return inner.drop(bk)

        summary = summary_src.groupBy(*part).agg(*bucket_aggs)
        bw = Window.partitionBy(*keys).orderBy(F.col(bk).asc()) if keys else \
            Window.orderBy(F.col(bk).asc())
        bw_desc = Window.partitionBy(*keys).orderBy(F.col(bk).desc()) if keys else \
            Window.orderBy(F.col(bk).desc())
        carried: list[Column] = []
        for i, s in enumerate(self.specs):
            t = f"_t{i}"
            if s.kind in ("sum", "count"):
                carried.append(F.sum(f"{t}_b").over(bw.rowsBetween(_UNB, -1)).alias(f"{t}_c"))
            elif s.kind == "min":
                carried.append(F.min(f"{t}_b").over(bw.rowsBetween(_UNB, -1)).alias(f"{t}_c"))
            elif s.kind == "max":
                carried.append(F.max(f"{t}_b").over(bw.rowsBetween(_UNB, -1)).alias(f"{t}_c"))
            elif s.kind == "next":
                carried.append(F.last(f"{t}_b", ignorenulls=True)
                               .over(bw_desc.rowsBetween(_UNB, -1)).getField("v").alias(f"{t}_c"))
            elif s.kind == "prev":
                carried.append(F.last(f"{t}_b", ignorenulls=True)
                               .over(bw.rowsBetween(_UNB, -1)).getField("v").alias(f"{t}_c"))
        if k_lead:
            following = F.flatten(F.collect_list("_heads").over(bw.rowsBetween(1, k_lead)))
            carried.append(F.slice(following, 1, k_lead).alias("_next_rows"))
        if k_lag:
            preceding = F.flatten(F.collect_list("_tails").over(bw.rowsBetween(-k_lag, -1)))
            carried.append(preceding.alias("_prev_rows"))
        summary = summary.select(*[F.col(k).alias(f"_sk{j}") for j, k in enumerate(keys)],
                                 F.col(bk).alias("_sbk"), *carried)

        cond = F.col(bk) == F.col("_sbk")
        for j, k in enumerate(keys):
            cond = cond & F.col(k).eqNullSafe(F.col(f"_sk{j}"))
        joined = inner.join(summary, cond, "left")

        out_cols: list[Column] = []
        for i, s in enumerate(self.specs):
            t = f"_t{i}"
            inn, car = F.col(f"{t}_in"), F.col(f"{t}_c")
            if s.kind in ("sum", "count"):
                val = F.when(inn.isNull() & car.isNull(), F.lit(None)) \
                    .otherwise(F.coalesce(car, F.lit(0)) + F.coalesce(inn, F.lit(0)))
                if s.kind == "count":
                    val = F.coalesce(car, F.lit(0)) + F.coalesce(inn, F.lit(0))
            elif s.kind == "min":
                val = F.least(car, inn)
            elif s.kind == "max":
                val = F.greatest(car, inn)
            elif s.kind in ("next", "prev"):
                val = F.coalesce(inn, car)
            elif s.kind == "lead":
                beyond = F.col("_rn") + s.offset > F.col("_cnt")
                idx = F.lit(s.offset) - (F.col("_cnt") - F.col("_rn")) - 1
                val = F.when(~beyond, inn).otherwise(
                    F.get(F.col("_next_rows"), idx.cast("int")).getField(f"v{i}"))
            else:  # lag
                before = F.col("_rn") - s.offset < 1
                idx = F.size("_prev_rows") - (F.lit(s.offset) - F.col("_rn") + 1)
                val = F.when(~before, inn).otherwise(
                    F.when(idx >= 0, F.get(F.col("_prev_rows"), idx.cast("int"))
                           .getField(f"v{i}")))
            out_cols.append(val.alias(s.name))

        keep = [c for c in self.df.columns]
        return joined.select(*[F.col(c) for c in keep], *out_cols)


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column) -> OrderedScan:
    """Start an :class:`OrderedScan` over ``df``."""
    return OrderedScan(df, list(keys), list(order), bucket)
