"""The two-level ordered scan against a brute-force walk over each key."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.ordered import fitting_width, ordered_scan, time_bucket


def _rows(seed, n=400, keys=("k1", "k2", "hot")):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(keys)
        rows.append((key, rnd.randint(0, 60), seq, rnd.choice("aab"), rnd.randint(-5, 9)))
    return rows


def _brute(rows, keyed):
    groups = {}
    for r in rows:
        groups.setdefault(r[0] if keyed else None, []).append(r)
    out = {}
    for seq_rows in groups.values():
        seq_rows.sort(key=lambda r: (r[1], r[2]))
        total = 0
        run_min = None
        for i, r in enumerate(seq_rows):
            prior = total
            total += r[4]
            run_min = r[4] if run_min is None else min(run_min, r[4])
            nxt_b = next((x[2] for x in seq_rows[i + 1:] if x[3] == "b"), None)
            prv_a = next((x[2] for x in reversed(seq_rows[:i]) if x[3] == "a"), None)
            lead1 = seq_rows[i + 1][2] if i + 1 < len(seq_rows) else None
            lead3 = seq_rows[i + 3][2] if i + 3 < len(seq_rows) else None
            lag2 = seq_rows[i - 2][2] if i - 2 >= 0 else None
            out[r[2]] = (total, prior if i else None, run_min, i + 1, nxt_b, prv_a, lead1, lead3, lag2)
    return out


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("seed", [1, 2])
def test_ordered_scan_matches_brute_force(spark, keyed, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, t int, seq long, kind string, v int")
    keys = ["k"] if keyed else []
    scan = (ordered_scan(df, keys, ["t", "seq"], F.floor(F.col("t") / 7))
            .running("total", "sum", F.col("v"))
            .running("prior", "sum", F.col("v"), inclusive=False)
            .running("run_min", "min", F.col("v"))
            .running("pos", "count", F.lit(1))
            .next_where("next_b", F.col("kind") == "b", F.col("seq"))
            .prev_where("prev_a", F.col("kind") == "a", F.col("seq"))
            .lead("lead1", F.col("seq"), 1)
            .lead("lead3", F.col("seq"), 3)
            .lag("lag2", F.col("seq"), 2))
    got = {r["seq"]: (r["total"], r["prior"], r["run_min"], r["pos"], r["next_b"], r["prev_a"],
                      r["lead1"], r["lead3"], r["lag2"])
           for r in scan.apply().collect()}
    assert got == _brute(rows, keyed)


def test_buckets_stay_small_in_a_dense_hour(spark):
    # Six quiet hours with a row a minute, and 5,000 rows within one minute of the third.
    times = [m * 60_000 for m in range(360)] + [3 * 3_600_000 + i * 12 for i in range(5000)]
    feed = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq int, ms long").withColumn("at", F.timestamp_millis("ms"))
    assert fitting_width(feed, "at", "1 hour") == "3600000000 microseconds"
    width = fitting_width(feed, "at", "1 hour", rows=200)
    assert feed.groupBy(time_bucket("at", width)).count().agg(F.max("count")).first()[0] <= 200
    found = [ordered_scan(feed, [], ["at", "seq"], time_bucket("at", w)).running("n", "count", F.lit(1)).lag("before", F.col("seq"), 3)
             .apply().select("seq", "n", "before") for w in (width, "1 hour")]
    assert found[0].exceptAll(found[1]).isEmpty() and found[0].count() == len(times)


def test_rows_of_one_millisecond_and_empty_feeds_have_a_width(spark):
    feed = spark.range(50).withColumn("at", F.timestamp_millis(F.lit(7)))
    assert fitting_width(feed, "at", "1 hour", rows=10) == "1000 microseconds"
    assert fitting_width(feed.limit(0), "at", "1 hour", rows=10) == "3600000000 microseconds"
