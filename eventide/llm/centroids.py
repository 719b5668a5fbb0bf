"""Clusters of integer vectors around k centroids, with exact arithmetic.

The nearest centroid is found by a tournament.  For every pair of centroids the
plane between them is prepared as an integer normal and a threshold; a vector's
side of it says which of the two is nearer.  The current winner meets one
challenger after the other, so k - 1 such tests leave one centroid, and only its
distance is computed.  On a plane the smaller number wins.

Centroids move to the floored mean of their vectors.  Each task adds up its own
vectors per cluster first, so a cluster of any size costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
SIZE = 64
STEPS = 256  # integer steps per unit of a component
REACH = 1 << 27  # integers up to this size keep every squared distance within a long
ROWS_AT_ONCE = 4096


class Tournament:
    """Nearest of a few integer centroids, by the planes between them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[:, None] - centroids[None])
        self.thresholds = squares[:, None] - squares[None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's centroid and the squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, challenger])
            best[side < self.thresholds[best, challenger]] = challenger
        apart = vectors - self.centroids[best]
        return best, (apart * apart).sum(axis=1)


def whole_vectors(column: pa.Array, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in an Arrow list column, and their components as integers.

    Usable are vectors with ``size`` components, none of them null, infinite or
    not a number, or so large that a squared distance would not fit a long.
    """
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(invalid="ignore", over="ignore"):
        steps = np.floor(values * STEPS)
        fit = (np.abs(steps) <= REACH).all(axis=1)  # false for NaN, which nulls become
    return right[fit], steps[fit].astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            places, vectors = whole_vectors(part.column(part.num_columns - 1), size)
            if len(places):
                yield part.take(pa.array(places)), vectors


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster that has vectors: their number, summed distance and summed components."""
    k, size = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        count, distance, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, part in _slices(batches, size):
            cluster, far = tournament.nearest(part)
            count += np.bincount(cluster, minlength=k)
            np.add.at(distance, cluster, far)
            np.add.at(sums, cluster, part)
        used = np.flatnonzero(count)
        lists = pa.ListArray.from_arrays(np.arange(0, len(used) * size + 1, size, dtype=np.int32), sums[used].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(distance[used]), lists],
                                         names=["cluster", "n", "distance", "sums"])

    parts = vectors.mapInArrow(added, "cluster long, n long, distance long, sums array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]))
    return {r[0]: (r[1], r[2], r[3]) for r in rows.collect()}


def cluster_vectors(vectors: DataFrame, key: str, vector: str, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    size: int = SIZE, seed: int = 2) -> DataFrame:
    """Cluster the rows of ``vectors`` after ``rounds`` rounds of moving centroids.

    Components become ``floor(256 * x)``.  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:key``; where there are fewer vectors than
    clusters, each starts one.  A centroid without vectors stays where it is.

    One row per usable vector (see ``whole_vectors``; all others are left out):
    ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all rows) and
    ``centroid_sha256``, a digest of the cluster's final centroid.  Rows that
    repeat each count; a null key hashes as an empty text.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    key_type = rows.schema["id"].dataType.simpleString()

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _slices(batches, size):
            yield part

    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.mapInArrow(usable, rows.schema).orderBy(name, "vector").limit(clusters).toArrow()
    centroids = whole_vectors(first.column("vector").combine_chunks(), size)[1] if len(first) else np.zeros((0, size), np.int64)

    for _ in range(rounds if len(centroids) else 0):
        moved = _totals(rows, centroids)
        centroids = np.array([[s // moved[c][0] for s in moved[c][2]] if c in moved else own.tolist() for c, own in enumerate(centroids)])
    final = _totals(rows, centroids) if len(centroids) else {}

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for part, found in _slices(batches, size):
            cluster, far = tournament.nearest(found)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(far)], names=["id", "cluster", "distance"])

    inertia = sum(distance for _, distance, _ in final.values())
    about = [(c, distance, inertia, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, (_, distance, _) in final.items()]
    # One row per cluster.
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.mapInArrow(assigned, f"id {key_type}, cluster int, distance long").join(F.broadcast(about), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: its cluster, how far it is from the centroid, and how tight the clusters are."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
