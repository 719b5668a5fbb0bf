"""From raw documents to token ids: filter, clean, de-duplicate, mix and encode a corpus.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it has written, and ``run`` applies them all to the ``documents`` table
below a folder.  Every step but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.mixture import CORPUS_WEIGHTS, mix_to_weights, with_domain
from eventide.llm.near_copies import drop_near_copies
from eventide.llm.quality_rules import fit_quality_rules, judge_quality
from eventide.llm.repeated_lines import remove_repeated_lines
from eventide.llm.token_ids import encode_documents, load_tokenizer
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject, empty and null texts among them."""
    rules = fit_quality_rules(docs, read_table(spark, base_dir, "labels"))
    return judge_quality(docs, rules).where("_quality.kept").drop("_quality")


def repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete later copies of passages, and documents of which no word is left."""
    cleaned = remove_repeated_lines(docs).where(r"removed_lines = 0 OR text rlike '[^\\x20\\x09-\\x0D]'")
    length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).drop("removed_lines")


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mix sources to their target weights; a document comes once for each epoch it is used in."""
    return mix_to_weights(with_domain(docs), ["_domain", "lang", "source"], CORPUS_WEIGHTS).drop("_domain", "epoch")


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text, and decode the ids again as a check that nothing is lost."""
    return encode_documents(docs, load_tokenizer()).select("doc_id", "lang", "source", "token_ids", "decoded_text")


STAGES = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_copies", near_copies),
    ("mixture", mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
