"""Clusters against a plain loop over made-up vectors, with ties, repeated and unusable rows."""

import hashlib
import math
import random

from eventide.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for *_, d in found)
    return sorted((i, j, d, sum(e for _, c, e in found if c == j), total,
                   hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, j, d in found)


def test_clusters_match_a_plain_loop(spark):
    r = random.Random(3)
    rows = [(i, [r.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) + r.choice([0.0, 0.0, 0.01]) for _ in range(4)], "x", 1) for i in range(400)]
    rows += [rows[5], rows[5], (900, None, None, None), (901, [1.0] * 3, "x", 1), (902, [1.0, None, 0.0, 0.0], "x", 1),
             (903, [math.nan, 0.0, 0.0, 0.0], "x", 1), (904, [math.inf, 0.0, 0.0, 0.0], "x", 1), (905, [], "x", 1)]
    for part, k in ((rows, 12), (rows[:3], 12), (rows[-5:], 12)):
        table = spark.createDataFrame(part, SCHEMA).repartition(3)
        got = sorted(tuple(x) for x in cluster_vectors(table, "vec_id", "embedding", k, 5, 4).collect())
        assert got == plain([(i, v) for i, v, *_ in table.collect()], k, 5, 4)
