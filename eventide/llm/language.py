"""Language identification by the nearest of several TF-IDF centroids per language.

A text becomes a vector of hashed letter pairs and triples (over its UTF-8
bytes, in lower case), weighted by inverse document frequency and normalised.
Every language has a few centroids, found by clustering; the language of the
most similar centroid wins.  A text farther from all centroids than nearly all
training texts of that language is marked as far off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text_arrays import SPACE, text_slices
from eventide.llm.text_stats import held_out
from eventide.session import ship_package
from eventide.sources.tables import read_table

WIDTH = 2048            # entries of a text's vector
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
UNKNOWN = "und"


class Centroids(NamedTuple):
    names: list[str]        # language of each centroid
    vectors: np.ndarray     # one row per centroid, normalised
    farthest: np.ndarray    # similarity below which a text is far off
    idf: np.ndarray


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed letter pairs and triples, a matrix for each slice of the texts."""
    for part in text_slices(pc.utf8_lower(texts), per_row=WIDTH):
        # Punctuation and digits count as spaces, and runs of spaces as one.
        letter = (part.data >= 0x80) | ((part.data >= 0x61) & (part.data <= 0x7A))
        data = np.where(letter, part.data, 0x20).astype(np.uint32)
        kept = letter | np.append(True, letter[:-1])
        doc = np.repeat(np.arange(part.size), np.diff(part.offsets))[kept]
        data = data[kept]
        counts = np.zeros(part.size * WIDTH, np.int64)
        for n in (2, 3):
            if len(data) < n:
                continue
            code = np.full(len(data) - n + 1, n, np.uint32)
            for i in range(n):
                code = code * np.uint32(0x01000193) ^ data[i:len(data) - n + 1 + i]
            code = (code * np.uint32(0x9E3779B1)) >> np.uint32(21)
            own = doc[:len(doc) - n + 1] == doc[n - 1:]
            counts += np.bincount(doc[:len(doc) - n + 1][own] * WIDTH + code[own], minlength=len(counts))
        yield counts.reshape(part.size, WIDTH)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def gram_idf(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of every vector entry over all given texts."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WIDTH + 1, np.int64)
        for batch in batches:
            for counts in gram_counts(batch.column(0)):
                total[:WIDTH] += (counts > 0).sum(axis=0)
                total[WIDTH] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH + 1)), pa.array(total)], names=["entry", "n"])

    found = dict(texts.select(text).mapInArrow(frequencies, "entry long, n long").groupBy("entry").agg(F.sum("n")).collect())
    return np.log((1 + found.get(WIDTH, 0)) / np.array([1 + found.get(i, 0) for i in range(WIDTH)])).astype(np.float32) + 1


def cluster(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of up to ``k`` groups of normalised vectors, by cosine."""
    centres = points[[0]]
    while len(centres) < min(k, len(points)):
        centres = np.vstack((centres, points[[(points @ centres.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        centres = np.array([points[own == i].sum(axis=0) for i in np.unique(own)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> Centroids:
    """Learn centroids from documents with a known language.

    The inverse document frequencies cover all of ``docs``; the clustering uses at
    most ``sample_per_language`` texts of each language, drawn by a hash of the key.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    idf = gram_idf(known, text)
    order = Window.partitionBy(lang).orderBy(F.xxhash64(F.col(key).cast("string")), key)
    drawn = (known.select(key, lang).withColumn("_nth", F.row_number().over(order))
             .where(F.col("_nth") <= sample_per_language).select(key, F.col(lang).alias("_lang")).distinct())

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype("<f4").tobytes() for counts in gram_counts(texts) for row in vectors(counts, idf)], pa.binary())

    rows = sorted(known.select(key, text).join(F.broadcast(drawn), key).select("_lang", packed(text)).collect())
    names, found, farthest = [], [np.zeros((0, WIDTH), np.float32)], []
    for name in sorted({r[0] for r in rows}):
        points = np.array([np.frombuffer(r[1], "<f4") for r in rows if r[0] == name])
        centres = cluster(points, centroids)
        names += [name] * len(centres)
        found.append(centres)
        farthest += [float(np.quantile((points @ centres.T).max(axis=1), 0.01))] * len(centres)
    return Centroids(names, np.vstack(found).astype(np.float32), np.array(farthest), idf)


def identify_language(docs: DataFrame, model: Centroids, text: str = "text", into: str = "_language") -> DataFrame:
    """``docs`` with a struct ``into``: ``lang``, ``score`` (cosine, 0 to 1) and ``far_off``.

    Null texts, texts without a letter and all texts under a model without
    languages get ``und``, score 0 and ``far_off``.
    """
    ship_package(docs.sparkSession)
    names, centres, farthest, idf = model

    @F.arrow_udf("lang string, score double, far_off boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        for counts in gram_counts(texts):
            likeness = vectors(counts, idf) @ centres.T
            best.append(likeness.argmax(axis=1))
            score.append(likeness.max(axis=1))
        best, score = np.concatenate(best), np.clip(np.concatenate(score).astype(float), 0, 1)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(score),
                                           pa.array(score < farthest[best])], ["lang", "score", "far_off"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("far_off"))
    if not names:
        return docs.withColumn(into, unknown)
    found = docs.withColumn(into, nearest(text))
    return found.withColumn(into, F.when(F.col(text).rlike(r"\p{L}"), F.col(into)).otherwise(unknown))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: whether it is held out, its predicted language and how near that language's centroid is."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("_language.lang").alias("lang_pred"),
        F.col("_language.score").alias("score"), F.col("_language.far_off").alias("far_off"))
