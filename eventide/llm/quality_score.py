"""Quality scores learned from preferences: a Bradley-Terry model over text traits.

Documents meet in groups, and each training pair holds a good and a bad document
of one group; logistic loss on the difference of their features makes the good
one score higher.  Every labelled document takes part, and each step of the fit
is summed up where the groups lie.  A quantile of the training scores then
becomes the threshold between the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_stats import SHARES, held_out, text_counts
from eventide.session import ship_package
from eventide.sources.tables import read_table

GROUP = 512  # documents that meet
THRESHOLD = 0.3
# Where traits are cut; the tails matter most for junk, so they get borders of their own.
QUANTILES = [0.005, 0.02, 0.05, *(i / 8 for i in range(1, 8)), 0.95, 0.98, 0.995]


class Ranking(NamedTuple):
    """A score of a text: the sum of one weight for each bin border that a trait has passed."""

    borders: list[list[float]]
    weights: list[list[float]]
    cut: float    # the raw score that separates the classes
    scale: float


def _raw_score(traits: list[str], borders: list[list[float]], weights: list[list[float]]) -> str:
    total = "0D"
    for trait, own, steps in zip(traits, borders, weights):
        sums = np.cumsum(steps).tolist()
        cases = " ".join(f"WHEN {trait} >= {b!r}D THEN {s!r}D" for b, s in reversed(list(zip(own, sums))))
        total += f" + CASE {cases} ELSE 0D END" if cases else ""
    return total


def pair_sums(traits: np.ndarray, good: np.ndarray, borders: list[list[float]], weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the log-likelihood over all pairs of a good and a bad document, and the number of pairs."""
    x = np.hstack([traits[:, [t]] >= np.array(b)[None, :] for t, b in enumerate(borders)]).astype(float)
    better, worse = x[good], x[~good]
    p = 1 / (1 + np.exp(-np.clip((better @ weights)[:, None] - (worse @ weights)[None, :], -30, 30)))
    slope = better.T @ (1 - p).sum(1) - worse.T @ (1 - p).sum(0)
    w = p * (1 - p)
    across = better.T @ w @ worse
    curve = (better.T * w.sum(1)) @ better + (worse.T * w.sum(0)) @ worse - across - across.T
    return np.concatenate((slope, curve.ravel(), [p.size]))


def _learn_weights(groups: DataFrame, borders: list[list[float]], decay: float = 1e-3) -> np.ndarray:
    """Newton steps over the pairs of all groups; without pairs every weight is 0."""
    size = sum(map(len, borders))
    weights = np.zeros(size)
    for _ in range(25):
        def summed(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + size * size + 1)
            for batch in batches:
                for group in batch.column(0):
                    rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in group.values.flatten()])
                    total += pair_sums(rows[:, 1:], rows[:, 0] == 1, borders, weights)
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

        total = np.sum([r.sums for r in groups.mapInArrow(summed, "sums array<double>").collect()] or [np.zeros(size + size * size + 1)], axis=0)
        if not total[-1]:
            break
        slope, curve = total[:size] / total[-1], total[size:-1].reshape(size, size) / total[-1]
        step = np.linalg.solve(curve + decay * np.eye(size), slope - decay * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights.round(9)  # sums of another order give the same weights


def fit_quality_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from ``labels.quality`` on all labelled documents outside the held-out fifth.

    With only one class there is nothing to prefer: every text then scores the same.
    """
    ship_package(docs.sparkSession)
    names = list(SHARES)
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).cast("double").alias("_good"))
    # Texts are counted before the join, so that only their traits are shuffled.
    counted = docs.where(~held_out()).select("doc_id", text_counts("text").alias("_n")).select("doc_id", "_n.*")
    traits = (counted.select("doc_id", *[F.expr(share).cast("double").alias(name) for name, share in SHARES.items()])
              .join(known, "doc_id").checkpoint())
    # Rounded, so that the exact quantiles need to count few different values.
    found = traits.agg(F.count("*").alias("_rows"), F.sum(1 - F.col("_good")).alias("_bad"),
                       *[F.percentile(F.round(name, 4), QUANTILES).alias(name) for name in names]).first()
    borders = [sorted(set(found[name] or [])) for name in names]
    group = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(found["_rows"] // GROUP + 1))
    groups = traits.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("_good", *names))).alias("_group")).select("_group").checkpoint()
    weights = np.split(_learn_weights(groups, borders), np.cumsum([len(b) for b in borders])[:-1])
    weights = [w.tolist() for w in weights]
    if not found["_rows"]:
        return Ranking(borders, weights, 0.0, 1.0)
    # As many training documents fall below the cut as are labelled bad.
    below = min(max((found["_bad"] - 0.5) / max(found["_rows"] - 1, 1), 0.0), 1.0)
    raw = traits.select(F.expr(_raw_score(names, borders, weights)).alias("raw"))
    cut, scale = raw.agg(F.percentile(F.round("raw", 4), F.lit(below)), F.round(F.stddev_pop("raw"), 9)).first()
    return Ranking(borders, weights, cut, scale or 1.0)


def ranking_score(model: Ranking, threshold: float = THRESHOLD) -> Column:
    """Score from 0 to 1 over the trait counts; it equals ``threshold`` where the raw score meets the cut."""
    total = f"{_raw_score(list(SHARES.values()), model.borders, model.weights)} - {model.cut!r}D"
    shift = float(np.log(threshold / (1 - threshold)))
    return F.expr(f"1 / (1 + exp(-(({total}) / {model.scale!r}D * 3 + {shift!r}D)))")


def score_quality(docs: DataFrame, model: Ranking, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a quality score; null and empty texts get the score of a text without words."""
    ship_package(docs.sparkSession)
    counted = docs.select(F.struct("*").alias("_row"), text_counts(text).alias("_n")).select("_row", "_n.*")
    scored = counted.select("_row", ranking_score(model).alias("_score"))
    return scored.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != into], F.col("_score").alias(into))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: whether it is held out, its quality score and the predicted label."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality_ranking(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
