"""Event-sequence detection over keyed, ordered event tables.

A pattern is described by Column conditions on single rows (which row may
start a match, which may continue it) plus a contiguity rule:

* strict (``next``): the very next row of the key must match;
* relaxed (``followed_by``): the first later matching row, others skipped;
* non-deterministic relaxed (``followed_by_any``): every later matching row;
* negated strict (``not_next``): the next row exists and does not match;
* loops (``one_or_more``, ``times``, greedy), groups and after-match skips.

Every operator returns match rows and is built on :mod:`eventide.operators.ordered`
(look-ahead and running counts that stay parallel under skewed keys) or on
time-bucketed equi-joins for the "any later row within a duration" forms, so a
busy key never turns into a cross product: a row only meets partners from its
own and the next time bucket.

Common arguments: ``keys`` (may be empty for one global sequence), ``order``
(non-null columns, unique within a key, leading column a timestamp or epoch
ms), ``time_col`` (timestamp used for ``within`` durations) and ``bucket``
(width of the scan buckets, see :mod:`eventide.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import duration_us, ordered_scan, time_bucket


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _row(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _scan(df: DataFrame, keys: list[str], order: list[str], bucket: str):
    return ordered_scan(df, keys, order, time_bucket(order[0], bucket))


def strict_next(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                first: Column, second: Column, within: str, carry: list[str],
                bucket: str = "1 hour") -> DataFrame:
    """Rows matching ``first`` whose very next row matches ``second`` in under ``within``.

    Returns the first row's columns plus ``nxt`` (struct of ``carry`` of the next row).
    """
    nxt_cols = list(dict.fromkeys(carry + [time_col, "_second"]))
    d = df.withColumn("_first", first).withColumn("_second", second)
    out = (_scan(d, keys, order, bucket).lead("nxt", _row(nxt_cols), 1).apply())
    lim = duration_us(within)
    return (out.filter(F.col("_first") & F.col("nxt._second")
                       & (_micros(F.col("nxt")[time_col]) - _micros(time_col) < lim))
            .drop("_first", "_second"))


def not_next(df: DataFrame, keys: list[str], order: list[str], time_col: str,
             first: Column, second: Column, within: str, carry: list[str],
             bucket: str = "1 hour") -> DataFrame:
    """Rows matching ``first`` whose next row exists, arrives in under ``within`` and
    does not match ``second``."""
    nxt_cols = list(dict.fromkeys(carry + [time_col, "_second"]))
    d = df.withColumn("_first", first).withColumn("_second", second)
    out = _scan(d, keys, order, bucket).lead("nxt", _row(nxt_cols), 1).apply()
    lim = duration_us(within)
    return (out.filter(F.col("_first") & F.col("nxt").isNotNull() & ~F.col("nxt._second")
                       & (_micros(F.col("nxt")[time_col]) - _micros(time_col) < lim))
            .drop("_first", "_second"))


def followed_by(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                first: Column, second: Column, within: str, carry: list[str],
                bucket: str = "1 hour") -> DataFrame:
    """Rows matching ``first`` paired with the first later row matching ``second``,
    kept when it arrives in under ``within``.  Adds ``nxt``."""
    nxt_cols = list(dict.fromkeys(carry + [time_col]))
    d = df.withColumn("_first", first)
    out = (_scan(d, keys, order, bucket)
           .next_where("nxt", second, _row(nxt_cols)).apply())
    lim = duration_us(within)
    return (out.filter(F.col("_first") & F.col("nxt").isNotNull()
                       & (_micros(F.col("nxt")[time_col]) - _micros(time_col) < lim))
            .drop("_first"))


def followed_by_any(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                    first: Column, second: Column, within: str,
                    left: list[str], right: list[str]) -> DataFrame:
    """Every pair of a ``first`` row and a later ``second`` row of the same key that
    arrives in under ``within``.

    A time-bucketed equi-join: buckets are ``within`` wide, so the partner of a
    row lies in its own bucket or the next one; each row meets only those two
    buckets of its key.  Output columns: ``l_<col>`` for ``left``, ``r_<col>`` for
    ``right``.
    """
    lim = duration_us(within)
    firsts = (df.filter(first)
              .select(*keys, *[F.col(c).alias(f"l_{c}") for c in dict.fromkeys(left + order)],
                      F.explode(F.array(F.floor(_micros(order[0]) / lim),
                                        F.floor(_micros(order[0]) / lim) + 1)).alias("_jb")))
    seconds = (df.filter(second)
               .select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                       *[F.col(c).alias(f"r_{c}") for c in dict.fromkeys(right + order)],
                       F.floor(_micros(order[0]) / lim).alias("_rb")))
    cond = F.col("_jb") == F.col("_rb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
    later = _later(order, "l_", "r_")
    pairs = (firsts.join(seconds, cond, "inner")
             .filter(later & (_micros(f"r_{order[0]}") - _micros(f"l_{order[0]}") < lim)))
    lcols = [f"l_{c}" for c in left]
    rcols = [f"r_{c}" for c in right]
    return pairs.select(*keys, *lcols, *rcols)


def _later(order: list[str], a: str, b: str) -> Column:
    """True when row ``b`` comes strictly after row ``a`` in lexicographic ``order``."""
    result = F.lit(False)
    for i in reversed(range(len(order))):
        c = order[i]
        gt = F.col(f"{b}{c}") > F.col(f"{a}{c}")
        eq = F.col(f"{b}{c}") == F.col(f"{a}{c}")
        result = gt | (eq & result)
    return result


def one_or_more_then(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                     loop: Column, then: Column, within: str, carry: list[str],
                     bucket: str = "1 hour") -> DataFrame:
    """Relaxed loop ``loop+`` followed by ``then``, every loop prefix reported.

    For loop rows ``i`` and ``j`` of one key (``i`` first or equal) the match is
    every loop row from ``i`` through ``j`` and the first ``then`` row after ``j``;
    it counts when that row arrives in under ``within`` after ``i``.  Returns
    ``keys``, ``start_*``/``end_*`` (carry of i and j), ``then_*`` and ``loop_count``.
    """
    lim = duration_us(within)
    then_cols = list(dict.fromkeys(carry + [time_col]))
    d = df.withColumn("_loop", loop)
    scanned = (_scan(d, keys, order, bucket)
               .running("_rank", "count", F.when(F.col("_loop"), F.lit(1)))
               .next_where("_then", then, _row(then_cols)).apply()
               .filter(F.col("_loop")))
    ends = (scanned.filter(F.col("_then").isNotNull())
            .select(*keys, *[F.col(c).alias(f"e_{c}") for c in dict.fromkeys(carry + order)],
                    F.col("_rank").alias("e_rank"), F.col("_then"),
                    F.explode(F.array(F.floor(_micros(F.col("_then")[time_col]) / lim) - 1,
                                      F.floor(_micros(F.col("_then")[time_col]) / lim)))
                    .alias("_jb")))
    starts = scanned.select(*[F.col(k).alias(f"_sk_{k}") for k in keys],
                            *[F.col(c).alias(f"s_{c}") for c in dict.fromkeys(carry + order)],
                            F.col("_rank").alias("s_rank"),
                            F.floor(_micros(time_col) / lim).alias("_sb"))
    cond = F.col("_jb") == F.col("_sb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_sk_{k}"))
    pairs = (ends.join(starts, cond, "inner")
             .filter((F.col("s_rank") <= F.col("e_rank"))
                     & (_micros(F.col("_then")[time_col]) - _micros(f"s_{time_col}") < lim)))
    return pairs.select(*keys, *[F.col(f"s_{c}").alias(f"start_{c}") for c in carry],
                        *[F.col(f"e_{c}").alias(f"end_{c}") for c in carry],
                        *[F.col("_then")[c].alias(f"then_{c}") for c in carry],
                        (F.col("e_rank") - F.col("s_rank") + 1).alias("loop_count"))


def greedy_loop_then(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                     loop: Column, then: Column, within: str, carry: list[str],
                     bucket: str = "1 hour") -> DataFrame:
    """Greedy loop: from each loop row ``i``, every loop row up to the first ``then`` row
    after ``i``, kept when that row arrives in under ``within``.

    Returns ``keys``, ``start_*`` (carry of i), ``then_*`` and ``loop_count``.
    """
    lim = duration_us(within)
    then_cols = list(dict.fromkeys(carry + [time_col]))
    d = df.withColumn("_loop", loop)
    matched = (_scan(d, keys, order, bucket)
               .next_where("_then", then, _row(then_cols)).apply()
               .filter(F.col("_loop") & F.col("_then").isNotNull()
                       & (_micros(F.col("_then")[time_col]) - _micros(time_col) < lim)))
    # Loop rows sharing one closing row: the count from i to the closing row is the
    # number of such rows at or after i.  The group is bounded by ``within``.
    grp = Window.partitionBy(*keys, F.col("_then")).orderBy(*[F.col(c).desc() for c in order])
    return matched.select(*keys, *[F.col(c).alias(f"start_{c}") for c in carry],
                          *[F.col("_then")[c].alias(f"then_{c}") for c in carry],
                          F.count(F.lit(1)).over(grp.rowsBetween(Window.unboundedPreceding, 0))
                          .alias("loop_count"))


def times_range(df: DataFrame, keys: list[str], order: list[str], cond: Column,
                low: int, high: int, carry: list[str], bucket: str = "1 hour") -> DataFrame:
    """Runs of ``low`` to ``high`` consecutive matching rows (others in between skipped).

    Returns ``keys``, ``start_*``, ``end_*`` and ``count``.
    """
    rows = df.filter(cond)
    scan = _scan(rows, keys, order, bucket)
    for k in range(low - 1, high):
        scan = scan.lead(f"_l{k}", _row(carry), k)
    out = scan.apply()
    ends = F.array(*[F.struct(F.lit(k + 1).cast("bigint").alias("n"), F.col(f"_l{k}").alias("r"))
                     for k in range(low - 1, high)])
    return (out.select(*keys, *[F.col(c).alias(f"start_{c}") for c in carry],
                       F.explode(ends).alias("_e"))
            .filter(F.col("_e.r").isNotNull())
            .select(*keys, *[f"start_{c}" for c in carry],
                    *[F.col("_e.r")[c].alias(f"end_{c}") for c in carry],
                    F.col("_e.n").alias("count")))


def consecutive_runs(df: DataFrame, keys: list[str], order: list[str], length: int,
                     skip: str, carry: list[str], stage_split: int | None = None,
                     bucket: str = "1 hour") -> DataFrame:
    """Matches of ``length`` consecutive rows of any kind under an after-match skip rule.

    ``skip`` is ``"no_skip"`` (every start), ``"skip_past_last"`` (after a match the
    next starts after its last row) or ``"skip_to_first"`` (the next starts at the
    first row of the second stage, which begins at offset ``stage_split``).  With
    any-row conditions the taken starts are positions 1, 1+s, 1+2s, ... for step
    ``s`` = 1, ``length`` or ``stage_split``.  Returns ``keys``, ``start_*`` and ``end_*``.
    """
    step = {"no_skip": 1, "skip_past_last": length,
            "skip_to_first": stage_split or 1}[skip]
    out = (_scan(df, keys, order, bucket)
           .running("_pos", "count", F.lit(1))
           .lead("_end", _row(carry), length - 1).apply())
    return (out.filter(F.col("_end").isNotNull() & (((F.col("_pos") - 1) % step) == 0))
            .select(*keys, *[F.col(c).alias(f"start_{c}") for c in carry],
                    *[F.col("_end")[c].alias(f"end_{c}") for c in carry]))


def timeout_sequence(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                     first: Column, steps: list[Column], within: str, carry: list[str],
                     bucket: str = "1 hour") -> DataFrame:
    """Strict sequence ``first`` then each of ``steps`` on the very next rows, with
    partial matches that run out of time reported as timeouts.

    Each ``first`` row starts a candidate.  When every step row matches and the
    last arrives in under ``within``: ``status = 'match'``, reported row = last.
    Otherwise the first step that fails decides: a missing row, or one arriving
    ``within`` or more after the start, is a ``'timeout'`` reported on the start
    row; an earlier row of another kind ends the candidate silently.
    Returns ``status``, ``keys``, ``start_*`` and ``report_*`` (carry).
    """
    lim = duration_us(within)
    cols = list(dict.fromkeys(carry + [time_col]))
    d = df.withColumn("_first", first)
    for i, s in enumerate(steps):
        d = d.withColumn(f"_ok{i}", s)
    scan = _scan(d, keys, order, bucket)
    for i in range(len(steps)):
        scan = scan.lead(f"_n{i}", F.struct(*[F.col(c) for c in cols],
                                            F.col(f"_ok{i}").alias("ok")), i + 1)
    out = scan.apply().filter(F.col("_first"))
    start_us = _micros(time_col)
    status = F.lit("match")
    # Walk the steps from the last to the first so the earliest failing step wins.
    for i in reversed(range(len(steps))):
        n = F.col(f"_n{i}")
        late = n.isNull() | (_micros(n[time_col]) - start_us >= lim)
        status = F.when(late, F.lit("timeout")).when(~n["ok"], F.lit(None)).otherwise(status)
    last = F.col(f"_n{len(steps) - 1}")
    res = out.withColumn("status", status).filter(F.col("status").isNotNull())
    return res.select("status", *keys, *[F.col(c).alias(f"start_{c}") for c in carry],
                      *[F.when(F.col("status") == "match", last[c]).otherwise(F.col(c))
                        .alias(f"report_{c}") for c in carry])
