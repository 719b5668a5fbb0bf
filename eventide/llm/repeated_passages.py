"""Removal of word passages that an earlier document already holds.

A window is a run of 50 words.  Each window's minimiser is the smallest hash of
the eight-word runs in it, so equal windows have equal minimisers, and windows
that follow each other mostly share one.  Such a run of windows travels as one
packed string to the bucket of its minimiser, where its windows are sorted
together with those of all other strings, and each learns the smallest document
id that has it.

Only minimisers that several documents share travel at all.  One that very many
strings share, as in a passage that thousands of documents quote, is not sorted
in one task: equal strings are combined first, and the windows of those that are
left are counted one by one, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bit_table import bit_table
from eventide.llm.text_arrays import Texts, mix, text_slices
from eventide.session import ship_package
from eventide.sources.tables import read_table

WINDOW = 50
PART = 8
MOST_WINDOWS = 64  # windows that one packed string holds at most
IN_BUCKET = 4_000  # packed strings that a bucket holds on average
CROWDED = 1_000  # strings from which a minimiser's windows are counted one by one
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _rolling(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, put together from runs of 1, 2, 4 ... words."""
    total, have, part, size, factor = np.zeros(len(words), np.uint64), 0, words, 1, int(_FACTOR)
    while True:
        if n & size:
            length = len(part) - have
            total, have = total[:length] * np.uint64(factor) + part[have:], have + size
        if have == n:
            return mix(total)
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def window_runs(texts: Texts, window: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: first word, number of windows and the minimiser."""
    n = len(texts.starts)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _rolling(texts.hashes(texts.starts, texts.ends), part)
    reach, left = 1, window - part + 1
    while reach < left:  # the smallest of the next 2, 4, 8 ... parts
        step = min(reach, left - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    first = np.flatnonzero(texts.doc[:n - window + 1] == texts.doc[window - 1:])
    if not len(first):
        return first, first, np.zeros(0, np.uint64)
    least, doc, at = least[first], texts.doc[first], np.arange(len(first))
    new = np.append(True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % MOST_WINDOWS == 0
    starts = np.flatnonzero(new)
    return first[starts], np.diff(np.append(starts, len(first))), least[starts]


def plain_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with one blank after each word, and each word's start and end there."""
    sizes = texts.ends - texts.starts
    ends = np.cumsum(sizes + 1) - 1
    at = np.arange(int(ends[-1]) + 1 if len(ends) else 0) + np.repeat(texts.starts - (ends - sizes), sizes + 1)
    data = np.append(texts.data, 0x20).astype(np.uint8)[at]
    data[ends] = 0x20
    return data, ends - sizes, ends


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an Arrow string column."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(int(offsets[-1])) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _windows(packed: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The string of each window in a column of packed strings, and two hashes of its words."""
    texts = Texts(packed)
    n = len(texts.starts)
    first = np.flatnonzero(texts.doc[:n - window + 1] == texts.doc[window - 1:])
    words = texts.hashes(texts.starts, texts.ends)
    return texts.doc[first], texts.hashes(texts.starts[first], texts.ends[first + window - 1]), _rolling(words, window)[first]


def _sorted_hits(pieces: DataFrame, buckets: int, window: int) -> DataFrame:
    """First words of the windows that a smaller id has too, found by sorting each bucket's windows."""
    def hits(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        owner, a, b = _windows(rows.column("packed").chunk(0), window)
        ids = rows.column("id").to_numpy()[owner]
        begins = np.searchsorted(owner, np.arange(rows.num_rows))
        order = np.lexsort((ids, b, a))
        a, b, ids = a[order], b[order], ids[order]
        group = np.cumsum(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) - 1
        later = ids[np.searchsorted(group, np.arange(group[-1] + 1))][group] < ids
        place = np.sort(order[later])
        owner = np.repeat(np.arange(rows.num_rows), np.diff(np.append(begins, len(order))))[place]
        used, first = np.unique(owner, return_index=True)
        at = rows.column("at").to_numpy()[owner] + place - begins[owner]
        return pa.table({"id": rows.column("id").take(pa.array(used)), "text_key": rows.column("text_key").take(pa.array(used)),
                         "windows": pa.ListArray.from_arrays(np.append(first, len(owner)).astype(np.int32), at.astype(np.int32))})

    return (pieces.withColumn("bucket", F.pmod(F.xxhash64("minimiser"), F.lit(buckets))).groupBy("bucket")
            .applyInArrow(hits, "id long, text_key long, windows array<int>"))


def _counted_hits(pieces: DataFrame, window: int) -> DataFrame:
    """The same, with every window of every different string as a row of its own."""
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def windows(packed: pa.Array) -> pa.Array:
        owner, a, b = _windows(packed, window)
        both = pa.StructArray.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(packed) + 1)).astype(np.int32), both)

    pieces = pieces.withColumn("string", F.xxhash64("packed"))
    strings = pieces.groupBy("minimiser", "string", "packed").agg(F.min("id").alias("first"))
    rows = strings.select("minimiser", "string", "first", F.posexplode(windows("packed")).alias("nth", "words")).checkpoint()
    least = rows.groupBy("words").agg(F.min("first").alias("least"))
    firsts = (rows.join(least, "words").groupBy("minimiser", "string")
              .agg(F.array_sort(F.collect_list(F.struct("nth", "least"))).alias("x")).select("minimiser", "string", F.col("x.least").alias("firsts")))
    later = F.expr("filter(transform(firsts, (f, i) -> IF(f < id, at + i, -1)), w -> w >= 0)")
    return pieces.drop("packed").join(firsts, ["minimiser", "string"]).select("id", "text_key", later.alias("windows")).where("size(windows) > 0")


def repeated_windows(docs: DataFrame, key: str, text: str, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """First words (from 0) of all windows that also start in a document with a smaller key.

    Columns ``doc`` (struct of key and text hash) and ``windows``, only for documents that have any.
    """
    part = min(PART, window)
    # Null keys come after all others.
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text).alias("text_key"),
                       F.col(text).alias("text"))

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                first, _, least = window_runs(texts, window, part)
                yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), batch.column(0).take(pa.array(done + texts.doc[first]))],
                                                 names=["minimiser", "id"])
                done += texts.size

    shared = (rows.select("id", "text").mapInArrow(minimisers, "minimiser long, id long").groupBy("minimiser")
              .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where("low < high").select("minimiser", "n").checkpoint())
    known, hot = bit_table(shared, "minimiser"), bit_table(shared.where(F.col("n") > crowded), "minimiser")

    def pieces(many: bool) -> DataFrame:
        """Packed strings of shared minimisers.  A table decides which are crowded, so all strings of one go the same way."""
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for texts in text_slices(batch.column(2)):
                    first, count, least = window_runs(texts, window, part)
                    own = known.has(least) & (hot.has(least) == many)
                    first, count, least = first[own], count[own], least[own]
                    data, starts, ends = plain_words(texts)
                    doc = pa.array(done + texts.doc[first])
                    at = first - np.searchsorted(texts.doc, texts.doc[first])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(doc), batch.column(1).take(doc), pa.array(at.astype(np.int32)), pa.array(least.view(np.int64)),
                         _cut(data, starts[first], ends[first + count + window - 2])], names=["id", "text_key", "at", "minimiser", "packed"])
                    done += texts.size

        return rows.mapInArrow(packed, "id long, text_key long, at int, minimiser long, packed string")

    found = _sorted_hits(pieces(False), -(-(shared.agg(F.sum("n")).first()[0] or 1) // IN_BUCKET), window)
    if hot.bits.any():
        found = found.unionByName(_counted_hits(pieces(True), window))
    return (found.groupBy("id", "text_key").agg(F.flatten(F.collect_list("windows")).alias("windows"))
            .select(F.struct(F.when(F.col("id") < (1 << 63) - 1, F.col("id")).alias("id"), "text_key").alias("doc"), "windows"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                             crowded: int = CROWDED) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by blanks.

    A word goes if it lies in a window of ``window`` words that also starts in a
    document with a smaller key; all windows are judged on the texts as given.
    Keys are integers; null keys come after all others.  Rows that share their
    key never take words from each other.  Null texts have no words.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_words long, n_removed long, text string")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, windows in batches:
            parts, done = [], 0
            for texts in text_slices(column):
                own = windows.slice(done, texts.size)
                first = np.searchsorted(texts.doc, np.arange(texts.size + 1))
                covered = np.zeros(len(texts.doc) + 1, np.int64)
                at = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], [len(x.values or ()) for x in own])
                np.add.at(covered, at, 1)
                np.subtract.at(covered, at + window, 1)
                stays = np.cumsum(covered[:-1]) == 0
                data, starts, ends = plain_words(texts)
                kept = np.bincount(texts.doc[stays], minlength=texts.size)
                data = data[np.repeat(stays, ends - starts + 1)]
                sizes = np.concatenate(([0], np.cumsum(np.where(stays, ends - starts + 1, 0))))[first]
                ends = np.where(kept > 0, sizes[1:] - 1, sizes[1:])  # without the last blank
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(first)), pa.array(np.diff(first) - kept), _cut(data, sizes[:-1], ends)], ["n_words", "n_removed", "text"]))
                done += texts.size
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    doc: Column = F.struct(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("text_key"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), doc.alias("doc"))
    return (rows.join(repeated_windows(docs, key, text, window, crowded), "doc", "left")
            .select("id", without("text", F.coalesce("windows", F.array().cast("array<int>"))).alias("x")).select("id", "x.*"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many words it has, how many an earlier document holds, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
