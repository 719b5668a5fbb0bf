"""Removal of line runs that repeat across a corpus, found by prefix doubling.

Every repeated line gets an integer name.  Then runs of two, four, eight ...
lines are named by the sorted pairs of their halves' names, as when a suffix
array is built by prefix doubling, and a line whose run is unique drops out.
Two names cover a run of any length, so all places that share a prefix of that
length (an interval of common prefixes in the suffix array) form one group.
The first place of a group stays and the later copies are deleted.

A run counts if it holds at least ``min_words`` words.  The shortest such runs
from every line on, and back from every line, together cover every longer run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.session import ship_package
from eventide.sources.tables import read_table

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"
LINE = "array(xxhash64(line), xxhash64(1, line))"


def _named(contents: DataFrame, *by: str) -> DataFrame:
    """Contents that occur more than once, sorted and numbered.  The result is written, so numbers are final."""
    return (contents.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").drop("n")
            .sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id()).checkpoint())


def repeated_runs(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """Line numbers (from 0) to delete: columns ``doc`` (struct of key and text hash) and ``lines``."""
    doc = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"))
    parts = F.expr("filter(transform(split(_text, '\\n'), (line, i) -> struct(i AS at, line)), "
                   "x -> x.line rlike '[^\\\\x20\\\\x09-\\\\x0D]')")
    lines = (docs.select(doc.alias("doc"), F.col(text).alias("_text")).select("doc", F.posexplode(parts).alias("seq", "x"))
             .select("doc", "seq", "x.at", F.col("x.line").alias("line")).withColumn("content", F.expr(LINE)))
    # A row that is there twice, with its key, is one document.
    places = (lines.join(_named(lines, "content"), "content")
              .select("doc", "seq", "at", F.regexp_count("line", F.lit(WORD)).alias("words"), F.col("name").alias("run0"))
              .dropDuplicates(["doc", "seq"]))

    # Stretches of neighbouring repeated lines, and the words before and after each line.
    order = Window.partitionBy("doc").orderBy("seq")
    places = (places.withColumn("part", F.col("seq") - F.row_number().over(order))
              .withColumn("after", F.sum("words").over(order)).withColumn("before", F.col("after") - F.col("words")).checkpoint())
    part = Window.partitionBy("doc", "part")
    onward = part.orderBy("before").rangeBetween(0, min_words - 1)
    back = part.orderBy("after").rangeBetween(1 - min_words, 0)
    runs = (places.withColumn("ahead", F.when(F.max("after").over(onward) >= F.col("before") + min_words, F.count("*").over(onward)))
            .withColumn("behind", F.when(F.min("before").over(back) <= F.col("after") - min_words, F.count("*").over(back)))
            .select("doc", F.explode(F.array(F.struct("seq", F.col("ahead").alias("size")),
                                             F.struct((F.col("seq") - F.col("behind") + 1).cast("int").alias("seq"), F.col("behind").alias("size"))))
                    .alias("run"))
            .select("doc", "run.*").where("size IS NOT NULL").distinct().checkpoint())
    longest = runs.agg(F.max("size")).first()[0] or 0

    for k in range(1, longest.bit_length()):
        half, step = f"run{k - 1}", 1 << (k - 1)
        pairs = places.withColumn("_next", F.lead(half, step).over(part.orderBy("seq")))
        whole = pairs.where(f"{half} IS NOT NULL AND _next IS NOT NULL")
        places = pairs.join(_named(whole, half, "_next").withColumnRenamed("name", f"run{k}"), [half, "_next"], "left").drop("_next").checkpoint()

    # Two runs of 2**k lines, one at the start and one at the end, cover each run.
    level = F.floor(F.log2("size") + 1e-9).cast("int")
    names = F.array(*[f"run{k}" for k in range(max(1, longest.bit_length()))])
    at = places.select("doc", "seq", names.alias("names"))
    covered = (runs.withColumn("level", level).withColumn("tail", (F.col("seq") + F.col("size") - F.pow(F.lit(2), "level")).cast("int"))
               .join(at.withColumnRenamed("names", "heads"), ["doc", "seq"])
               .join(at.select("doc", F.col("seq").alias("tail"), F.col("names").alias("tails")), ["doc", "tail"])
               .select("doc", "seq", "size", F.col("heads")[F.col("level")].alias("head"), F.col("tails")[F.col("level")].alias("end"))
               .where("head IS NOT NULL AND end IS NOT NULL").checkpoint())
    run = ["size", "head", "end"]
    first = F.min(F.struct(F.col("doc.id").isNull().alias("last"), "doc", "seq")).alias("first")
    firsts = covered.groupBy(*run).agg(first, F.count("*").alias("n")).where("n > 1").select(*run, "first").checkpoint()
    # A run that overlaps its own first copy is no copy of it.
    later = (covered.join(firsts, run).where((F.col("first.doc") != F.col("doc")) | (F.col("first.seq") + F.col("size") <= F.col("seq")))
             .select("doc", F.explode(F.expr("sequence(seq, CAST(seq + size - 1 AS INT))")).alias("seq")).distinct())
    return later.join(places.select("doc", "seq", "at"), ["doc", "seq"]).groupBy("doc").agg(F.collect_list("at").alias("lines"))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    def cut(text: str, lines: list[int]) -> str:
        dropped = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)

    return pa.array([t if not g else cut(t, g) for t, g in zip(texts.to_pylist(), gone.to_pylist())], pa.string())


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                          removed: str = "removed_lines") -> DataFrame:
    """``docs`` without later copies of repeated line runs; ``removed`` counts the lines taken out.

    Of equal runs the one in the document with the smallest key stays (null keys
    last), and the first one inside a document.  Lines without a word never
    count and always stay.  Null texts stay null.
    """
    ship_package(docs.sparkSession)
    gone = repeated_runs(docs, key, text, min_words)
    doc = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"))
    joined = docs.select(F.struct("*").alias("_row"), doc.alias("doc")).join(gone, "doc", "left")
    new = {text: _without(F.col("_row")[text], F.col("lines"))}
    return joined.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns if c != removed],
                         F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias(removed))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its text without later copies of repeated passages, and how many lines were removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
