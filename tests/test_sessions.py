"""Session numbering against a walk over the ordered times."""

import random

from pyspark.sql import functions as F

from eventide.operators.sessions import with_sessions


def test_sessions_match_a_walk(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice([5, 10, 15, rng.randrange(400)]), i) for i, k in enumerate("aab" * 60)]
    expected, last, start = {}, {}, {}
    for key, second, i in sorted(rows):
        if key not in last or second - last[key] > 5:
            start[key] = second
        last[key] = second
        expected[i] = start[key]
    df = spark.createDataFrame(rows, "key string, s int, i int").withColumn("time", F.timestamp_seconds("s"))
    got = with_sessions(df, ["key"], "time", "5 seconds").select("i", F.unix_seconds("session_start")).collect()
    assert dict(map(tuple, got)) == expected and len(got) == len(rows)
