"""Near-duplicate texts: groups linked by a weighted Jaccard similarity of 0.8 or more.

Texts are sets of five-word shingles weighted by TF-IDF.  Improved consistent
weighted sampling gives each text a signature, cut into bands; texts that agree
on a band become candidates, and the similarity of their whole texts decides.

Equal texts are merged first, so a text with many copies is compared once.
Inside a band's bucket every text is first compared with one leader, the text
that meets most others over all bands: the original of a family, as a rule, since
its copies are closer to it than to each other.  Where texts of a bucket are then
still in different groups, they are dealt anew by their rarest shingles: two texts
can only be similar enough if one of the few rarest of the one is among the few
rarest of the other.  There more and more texts lead, until any two are in one
group, have been compared or cannot be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_arrays import Texts, mix, text_slices
from eventide.llm.weighted_minhash import BANDS, Rarity, band_keys, distinct, shingles, similarity
from eventide.session import ship_package
from eventide.sources.tables import read_table

SIMILAR = 0.8
FREQUENT = 0.01  # share of all texts from which a shingle counts as frequent
MOST_WEIGHT = 1.25
SUMMARY = 1 << 17  # shingles that a task's summary holds
MORE_LEADERS = 8  # times as many leaders a bucket in each round
COUNTERS = 1 << 18
ROWS_IN_TASK = 100_000
FEW_NODES = 500_000  # numbers of texts that are small enough to send to every task


def shingle_rarity(docs: DataFrame, text: str = "text", share: float = FREQUENT, most: float = MOST_WEIGHT) -> Rarity:
    """Exact document frequencies of all shingles that at least ``share`` of the texts hold.

    A first pass keeps a summary of bounded size per task, which may count a
    shingle too low but says by how much at most, and so misses no frequent one.
    A second pass counts those candidates exactly.  At most (mean number of
    shingles of a text) / ``share`` shingles can be that frequent.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, lost, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                texts += part.size
                own = distinct(*shingles(part))[1]
                hashes, which = np.unique(np.concatenate((hashes, own)), return_inverse=True)
                counts = np.bincount(which, np.concatenate((counts, np.ones(len(own)))), len(hashes)).astype(np.int64)
                if len(hashes) > SUMMARY:
                    least = int(np.partition(counts, -SUMMARY)[-SUMMARY])
                    hashes, counts, lost = hashes[counts > least], counts[counts > least] - least, lost + least
        rare = int(share * texts / 4)
        hashes, counts = hashes[counts > rare], counts[counts > rare] - rare
        kind = np.repeat(np.array([0, 1, 2]), [len(hashes), 1, 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind), pa.array(np.append(hashes.view(np.int64), [0, 0])), pa.array(np.append(counts, [lost + rare, texts]))],
            names=["kind", "shingle", "n"])

    texts = docs.select(text)
    summary = (texts.mapInArrow(summaries, "kind long, shingle long, n long").groupBy("kind", "shingle")
               .agg(F.sum("n").alias("n")).checkpoint())
    known = {r.kind: r.n for r in summary.where("kind > 0").collect()}
    lost, n = known.get(1, 0), known.get(2, 0)
    candidates = np.array(sorted(r.shingle for r in summary.where(F.col("kind") == 0).where(F.col("n") + lost >= share * n).collect()),
                          np.int64)

    def counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates) + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                own = distinct(*shingles(part))[1].view(np.int64)
                at = np.searchsorted(candidates, own)
                total += np.bincount(at[np.append(candidates, 0)[at] == own], minlength=len(total))
        found = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(candidates[found]), pa.array(total[found])], names=["shingle", "n"])

    if not len(candidates):
        return Rarity([], n, share, most)
    counted = texts.mapInArrow(counts_of, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return Rarity([tuple(r) for r in counted.where(F.col("n") >= share * n).collect()], n, share, most)


def _settled(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and read it in no more tasks than its rows are worth, so that small rounds cost little."""
    rows = rows.checkpoint()
    return rows.coalesce(rows.count() // ROWS_IN_TASK + 1)


def _components(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Smallest label (``node``, ``label``) that each node reaches over ``links`` (``a``, ``b``).

    ``labels`` holds every node of the links.  A round passes each group's label
    on to the groups it is linked with and then follows labels of labels.
    """
    both = _settled(links.select(F.explode(F.expr("array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a))")).alias("x")).select("x.*"))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        # The whole group of a node moves, not the node alone.
        moves = _settled(near.join(labels, near.a == labels.node).where("near < label").groupBy("label").agg(F.min("near").alias("to")))
        if moves.isEmpty():
            return labels
        labels = _settled(labels.join(moves, "label", "left").select("node", F.coalesce("to", "label").alias("label")))


def rarest_shingles(texts: DataFrame, rarity: Rarity, similar: float) -> DataFrame:
    """The rarest shingles of each text: ``node``, ``shingle``, ``weight`` of all its shingles and ``rest``.

    All texts put their shingles in one order, by how many texts hold them (added
    up in a fixed number of counters).  Similar texts have their first common
    shingle within the first ``1 - similar`` of their weight, and cannot share more
    than the ``rest`` of either's weight, from that shingle on.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(distinct(*shingles(part))[1] % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    known = texts.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(COUNTERS, np.int64)
    holders[known.column("slot").to_numpy()] = known.column("n").to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(1)):
                doc, hashes, times = distinct(*shingles(part))
                order = np.lexsort((hashes, holders[hashes % COUNTERS], doc))
                doc, hashes, own = doc[order], hashes[order], (times * rarity.of(hashes))[order]
                weight = np.bincount(doc, own, part.size)
                before = np.cumsum(own) - own
                before -= before[np.searchsorted(doc, doc)]
                near = np.flatnonzero(before <= (1 - similar + 1e-6) * weight[doc])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(done + doc[near])), pa.array(hashes[near].view(np.int64)), pa.array(weight[doc[near]]),
                     pa.array((weight[doc] - before)[near])], names=["node", "shingle", "weight", "rest"])
                done += part.size

    return texts.select("node", "text").mapInArrow(rarest, "node long, shingle long, weight double, rest double")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """One row per row of ``docs`` with its group of near copies.

    Columns: ``id`` (the key), ``text_key``, ``group_id`` (the smallest key in the
    group), ``group_size`` and ``kept``: true for one row of each group, the one
    with that key.  Texts of under five words are compared whole; null texts and
    texts without words are copies of each other.  Null keys come last in a
    group; of rows that share their key and text, exactly one can stay.
    """
    ship_package(docs.sparkSession)
    rarity = shingle_rarity(docs, text)

    @F.arrow_udf("content binary, bands array<long>")
    def signatures(texts: pa.Array) -> pa.Array:
        contents, bands = [], [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            doc, hashes = shingles(part)
            sums = np.zeros((part.size, 2), np.uint64)
            for i in (0, 1):  # order does not matter, number does
                np.add.at(sums[:, i], doc, mix(hashes + np.uint64(i + 1)))
            contents += [row.tobytes() for row in sums]
            doc, hashes, times = distinct(doc, hashes)
            bands.append(band_keys(part.size, doc, hashes, times * rarity.of(hashes)).view(np.int64).ravel())
        flat = np.concatenate(bands)
        return pa.StructArray.from_arrays(
            [pa.array(contents, pa.binary()), pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)],
            ["content", "bands"])

    rows = (docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), signatures(text).alias("s"))
            .select("id", "text_key", "s.*", F.monotonically_increasing_id().alias("row")).checkpoint())

    # A node for each different text; equal texts share everything that follows.
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row", "text_key")).alias("first")
    nodes = (rows.groupBy("content").agg(first, F.first("bands").alias("bands"), F.count("*").alias("copies"))
             .select("content", "first.id", "first.text_key", "first.row", "first.last", "bands", "copies").withColumnRenamed("row", "node").checkpoint())
    buckets = nodes.select("node", F.explode(F.array_distinct("bands")).alias("band"))
    shared = _settled(buckets.join(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    met = _settled(shared.groupBy("node").agg(F.sum("n").alias("met")))
    waiting = shared.select(F.struct("band").alias("bucket"), "node", F.lit(0.0).alias("weight"), F.lit(0.0).alias("rest")).join(met, "node")

    # Texts of the candidates alone, found again by key and content.
    places = nodes.join(met, "node").select("node", F.struct("id", "text_key").alias("place"))
    texts = (docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_key")).alias("place"), F.col(text).alias("text"))
             .join(places, "place").dropDuplicates(["node"]).select("node", "text").checkpoint())

    @F.arrow_udf("double")
    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [similarity(Texts(a[i:i + 256]), Texts(b[i:i + 256]), rarity) for i in range(0, len(a), 256)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    def linked(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        needed = _settled(needed)
        few = needed.count() <= FEW_NODES
        own = texts.join(F.broadcast(needed) if few else needed, "node", "left_semi")
        sides = [own.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
        return (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", likeness("text_a", "text_b").alias("likeness"))
                .where(F.col("likeness") >= similar).select("a", "b"))

    labels = met.select("node", F.col("node").alias("label"))
    compared, slices, dealt = None, 1, False
    part = similar / (1 + similar)  # of both weights, that similar texts share
    while True:
        # Members that have not led their bucket yet, of buckets where these are in several groups.
        members = waiting.join(labels, "node")
        # A member needs a partner that weighs enough to share enough with it, but not too much.
        mixed = (members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min(F.expr("weight - rest")).alias("before"))
                 .where("low < high").select("bucket", "before"))
        members = _settled(members.join(mixed, "bucket").where(f"({part} * weight + before) / {1 - part} <= rest / {part} - weight + 1e-6 * weight")
                           .drop("before"))
        if members.isEmpty():
            break
        if dealt:
            left = texts.join(members.select("node").distinct(), "node")
            waiting = rarest_shingles(left, rarity, similar).select(F.struct("shingle").alias("bucket"), "node", "weight", "rest",
                                                                    (F.col("rest") / F.col("weight")).alias("met"))
            dealt = False
            continue
        leaders = _settled(members.groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(slices)).alias("slice"))
                           .agg(F.max(F.struct("met", "node", "label", "weight", "rest")).alias("of")).select("bucket", "of"))
        enough = f"least(rest, of.rest) >= {part} * (1 - 1e-6) * (weight + of.weight)"
        pairs = (members.join(leaders, (members.bucket == leaders.bucket) & F.expr(f"label != of.label AND {enough}"))
                 .select(F.least("node", "of.node").alias("a"), F.greatest("node", "of.node").alias("b")).distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = _settled(pairs)
        labels = _components(linked(pairs), labels)
        compared = pairs if compared is None else compared.unionByName(pairs)
        waiting = members.drop("label").join(leaders.select("bucket", F.col("of.node").alias("node")), ["bucket", "node"], "left_anti")
        dealt, slices = compared is pairs, slices * MORE_LEADERS

    grouped = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    best = F.min(F.struct("last", "id", "node")).alias("best")
    groups = grouped.groupBy("label").agg(best, F.sum("copies").alias("group_size"))
    members = (grouped.select("content", "label").join(groups, "label")
               .select("content", F.col("best.id").alias("group_id"), F.col("best.node").alias("keep"), "group_size").checkpoint())
    return rows.join(members, "content").select("id", "text_key", "group_id", "group_size", (F.col("row") == F.col("keep")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest key."""
    place = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_key")).alias("place")
    kept = group_near_copies(docs, key, text, similar).where("kept").select(F.struct("id", "text_key").alias("place"))
    rows = docs.select(F.struct("*").alias("_row"), place)
    # Rows that share their key and text are one document.
    return rows.join(kept, "place", "left_semi").dropDuplicates(["place"]).select("_row.*")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of near copies, named by the smallest doc_id in it, and whether it stays."""
    found = group_near_copies(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "group_id", "group_size", "kept")
