"""Phrases that occur together far more often than their parts would by chance.

Words become 64-bit ids.  Runs of two to five ids are counted in quotient
filters: each task fills its own, cuts it into blocks, and the blocks of all
tasks are merged.  Only runs whose two shorter parts are frequent are counted,
since no other can be frequent itself; a bit table of fixed size tells which
these are, and a part that only seems frequent costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bit_table import BitTable, bit_table
from eventide.llm.quotient_filter import CountingFilter, places
from eventide.llm.text_arrays import Texts, mix, text_slices
from eventide.session import ship_package
from eventide.sources.tables import read_table

LEAST = 100
LONGEST = 5
PER_LANGUAGE = 2000
UNKNOWN = "und"
IN_TASK = 1 << 19  # keys that a task's filter holds before its blocks are handed on
IN_BLOCK = 1 << 20  # words of the corpus for each block
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BREAKS = PIECE_ENDS.copy()
BREAKS[[0x20, 0x09]] = True


def _words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[pa.Array, Texts, np.ndarray]]:
    """Slices of (hash of the language, language, text): languages, texts and the id of every word."""
    for batch in batches:
        done, lang = 0, batch.column(0).to_numpy().view(np.uint64)
        for texts in text_slices(pc.ascii_lower(batch.column(2)), apart=BREAKS, most=1 << 22):
            own = mix(lang[done:done + texts.size] + np.uint64(seed))
            yield batch.column(1).slice(done, texts.size), texts, mix(texts.hashes(texts.starts, texts.ends) + own[texts.doc])
            done += texts.size


def _vocabulary(rows: DataFrame) -> tuple[DataFrame, int]:
    """``lang``, ``word``, ``id`` and ``n`` of all words, and the seed that gives each an id of its own."""
    seed = 0
    while True:
        def counted(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for langs, texts, ids in _words(batches, seed):
                ids, first, n = np.unique(ids, return_index=True, return_counts=True)
                sizes = texts.ends[first] - texts.starts[first]
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                body = texts.data[np.arange(offsets[-1]) + np.repeat(texts.starts[first] - offsets[:-1], sizes)]
                words = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(body)])
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(texts.doc[first])), words, pa.array(ids.view(np.int64)), pa.array(n)],
                                                 names=["lang", "word", "id", "n"])

        found = (rows.mapInArrow(counted, "lang string, word string, id long, n long").groupBy("lang", "word", "id")
                 .agg(F.sum("n").alias("n")).checkpoint())
        if found.groupBy("id").agg(F.count("*").alias("words")).where("words > 1").isEmpty():
            return found, seed
        seed += 1


def _runs(rows: DataFrame, size: int, known: BitTable, seed: int, bits: int, least: int) -> DataFrame:
    """Runs of ``size`` word ids that occur ``least`` times or more: ``ids``, ``a`` and their ``place``."""
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[CountingFilter] = []

        def handed_on() -> pa.RecordBatch:
            blocks = CountingFilter.merged(waiting).blocks(bits) if waiting else []
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in blocks], pa.int64()),
                                               pa.array([c for _, c in blocks], pa.binary())], names=["block", "content"])

        for _, texts, ids in _words(batches, seed):
            if len(ids) < size:
                continue
            ends = np.cumsum(PIECE_ENDS[texts.data])[texts.starts]
            together = (ends[size - 1:] == ends[:len(ends) - size + 1]) & (texts.doc[size - 1:] == texts.doc[:len(ids) - size + 1])
            parts = np.lib.stride_tricks.sliding_window_view(ids, size - 1)
            frequent = known.has(places(parts) if size > 2 else ids)
            first = np.flatnonzero(together & frequent[:-1] & frequent[1:])
            keys = np.lib.stride_tricks.sliding_window_view(ids, size)[first]
            waiting.append(CountingFilter(places(keys), keys))
            if sum(map(len, waiting)) > IN_TASK:
                waiting[:] = [CountingFilter.merged(waiting)]
                if len(waiting[0]) > IN_TASK // 2:
                    yield handed_on()
        yield handed_on()

    def merged(blocks: pa.Table) -> pa.Table:
        parts = zip(blocks.column("content").to_pylist(), blocks.column("block").to_pylist())
        found = CountingFilter.merged([CountingFilter.from_block(c, b, bits, size) for c, b in parts])
        often = found.counts >= least
        keys = found.keys[often]
        lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, size, dtype=np.int32), np.ascontiguousarray(keys).view(np.int64).ravel())
        return pa.table({"ids": lists, "a": found.counts[often], "place": found.place[often].view(np.int64)})

    return (rows.mapInArrow(filled, "block long, content binary").groupBy("block")
            .applyInArrow(merged, "ids array<long>, a long, place long").checkpoint())


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 best: int = PER_LANGUAGE) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often they occur than their parts suggest.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    breaks, and these into words at blanks and tabs; phrases stay within a piece.
    A phrase of 2 to ``longest`` words with ``a`` occurrences, at least ``least``,
    is cut in two at each place: with ``l`` and ``r`` occurrences of the two parts
    and ``n`` words in the language its score is ``floor(1000 * a * n / (l * r))``,
    and the lowest of its cuts counts (the earliest of equal ones).  Phrases that
    only occur inside one longer phrase are left out.

    Columns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Null languages count as ``und``; null texts have no words; repeated rows count
    each time.  Equal scores are ordered by ``a``, then by the phrase's bytes.
    """
    ship_package(docs.sparkSession)
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    rows = docs.select(F.xxhash64(language).alias("key"), language.alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words, seed = _vocabulary(rows)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).checkpoint()
    bits = max(0, ((totals.agg(F.sum("n")).first()[0] or 0) // IN_BLOCK).bit_length())
    words = words.where(F.col("n") >= least).checkpoint()

    counts = words.select(F.array("id").alias("ids"), F.col("n").alias("a"))
    levels, known = [], bit_table(words, "id")
    for size in range(2, longest + 1):
        levels.append(_runs(rows, size, known, seed, bits, least))
        if size < longest:
            known = bit_table(levels[-1], "place")
    phrases = levels[0].drop("place")
    for level in levels[1:]:
        phrases = phrases.unionByName(level.drop("place"))
    counts = counts.unionByName(phrases)

    # A longer phrase that is as frequent has all occurrences of the shorter one.
    inner = (phrases.where("size(ids) > 2").select(F.explode(F.expr("array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))")).alias("ids"), "a"))
    apart = phrases.join(inner.distinct(), ["ids", "a"], "left_anti")
    cuts = (apart.join(words.select(F.col("id").alias("head"), "lang"), F.col("ids")[0] == F.col("head")).join(totals, "lang")
            .select("ids", "lang", "a", "n", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("cut"))
            .withColumn("left", F.expr("slice(ids, 1, cut)")).withColumn("right", F.expr("slice(ids, cut + 1, size(ids))")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(side), F.col("a").alias(name)), side)
    wide = {c: f"CAST({c} AS DECIMAL(17, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    scored = (cuts.withColumn("score", score).groupBy("ids").agg(F.min(F.struct("score", "cut", "lang", "a", "l", "r", "n")).alias("x"))
              .select("ids", "x.*"))
    spelled = (scored.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("ids")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("x")).select("ids", F.array_join("x.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(spelled, "ids").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return mine_phrases(read_table(spark, base_dir, "documents"))
