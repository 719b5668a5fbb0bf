"""Exact duplicate texts, found by naming their content instead of comparing hashes.

Texts are cut into blocks of fixed size.  All different blocks are sorted and
numbered, so equal blocks share one integer name.  Then neighbouring names are
paired, and the different pairs are sorted and numbered again, until one name is
left for each text.  Equal names mean equal texts; there are no collisions.

Blocks find their names by a 64-bit key of the content, so whole texts are
shuffled only once.  Where different blocks share a key, their rows are matched
by the content itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

BLOCK_CHARS = 8192
SPACES = r"[\x20\x09-\x0D]+"


def normal_text(text: str) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _numbered(contents: DataFrame, *by: str) -> DataFrame:
    """Different contents, sorted and numbered.  The result is written, so that numbers are final."""
    return contents.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with an integer ``name`` in place of ``key`` and ``block``."""
    contents = blocks.groupBy("key", "block").agg(F.count("*"))
    keys = (_numbered(contents, "key", "block").select("key", "name").groupBy("key")
            .agg(F.min("name").alias("name"), F.count("*").alias("contents")).checkpoint())
    named = blocks.drop("block").join(keys.where("contents = 1"), "key").drop("key", "contents")
    shared = keys.where("contents > 1").select("key")
    if shared.isEmpty():
        return named
    unclear = blocks.join(shared, "key")
    own = _numbered(unclear.groupBy("block").agg(F.count("*")), "block").select("block", (-1 - F.col("name")).alias("name")).checkpoint()
    return named.unionByName(unclear.join(own, "block").drop("key", "block"))


def group_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS,
                       block_key: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``, saying which row of its group of equal texts stays.

    Columns: ``id`` (the key), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Texts are equal if they are the same up to white space;
    null counts as empty.  The row with the smallest key stays, null keys last;
    of rows that share that key as well, exactly one stays.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), normal_text(text).alias("body"))
    cut = F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = (texts.select("row", "id", F.sha2("body", 256).alias("text_sha256"), cut.alias("cut"))
              .select("row", "id", "text_sha256", F.size("cut").alias("blocks"), F.posexplode("cut").alias("pos", "block"))
              .withColumn("key", block_key("block")))
    names = _name_blocks(blocks).checkpoint()

    finished, level = [], 0
    while True:
        finished.append(names.where("blocks = 1").select("row", "id", "text_sha256", F.lit(level).alias("level"), "name"))
        names = names.where("blocks > 1")
        if names.isEmpty():
            break
        side = [F.max(F.when(F.col("pos") % 2 == i, F.col("name"))).alias(c) for i, c in enumerate(("left", "right"))]
        pairs = (names.groupBy("row", F.expr("pos div 2").cast("int").alias("pos"))
                 .agg(*side, *[F.first(c).alias(c) for c in ("id", "text_sha256", "blocks")])
                 .withColumn("right", F.coalesce("right", F.lit(-(1 << 63))))  # the last block of an odd number
                 .withColumn("blocks", F.expr("(blocks + 1) div 2").cast("int")))
        numbers = _numbered(pairs.select("left", "right").distinct(), "left", "right").checkpoint()
        names = pairs.join(numbers, ["left", "right"]).drop("left", "right").checkpoint()
        level += 1

    rows = finished[0]
    for more in finished[1:]:
        rows = rows.unionByName(more)
    # Only groups of two or more are joined back; their table is written first, so
    # that a group holding many rows can be split over several tasks.
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    groups = (rows.groupBy("level", "name").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("level", "name", F.col("first.id").alias("keep"), F.col("first.row").alias("keep_row"), "n").checkpoint())
    return rows.join(groups, ["level", "name"], "left").select(
        "id", F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def document_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the document that stays for its text, and how many share it."""
    return group_exact_copies(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")
