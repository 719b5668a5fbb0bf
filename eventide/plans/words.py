"""Jobs over the relational word-frequency table and the space-separated word file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json_values import positional_values
from eventide.session import ship_package
from eventide.sources.delimited import hash_quoted_pairs
from eventide.sources.tables import read_table

# Total frequency per word; null words form one group, nulls are ignored in the sum.
WORD_FREQUENCY_SQL = "SELECT word, sum(frequency) AS frequency FROM {words} GROUP BY word"


def word_frequency_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL total frequency per word (words compare exactly)."""
    return spark.sql(WORD_FREQUENCY_SQL, words=read_table(spark, base_dir, "word_counts"))


def word_frequency_having(spark: SparkSession, base_dir: str, total: int = 2) -> DataFrame:
    """Words whose total frequency is exactly ``total``: an aggregate, then a filter."""
    agg = (read_table(spark, base_dir, "word_counts").groupBy("word")
           .agg(F.sum("frequency").alias("frequency")))
    return agg.filter(F.col("frequency") == total)


def csv_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept lines of the space-separated two-column word file as ``line_no, one, two``.

    :func:`eventide.sinks.files.write_delimited` writes them back as files.
    """
    return hash_quoted_pairs(read_table(spark, base_dir, "word_file_lines"))


def csv_second_column_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of the second column of the word file."""
    return csv_file_scan(spark, base_dir).groupBy("two").agg(F.count(F.lit(1)).alias("count"))


def json_positional_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first six values of each flat JSON reading, in document order, as text."""
    ship_package(spark)
    t = read_table(spark, base_dir, "json_ticks")
    return (t.select("line_seq", positional_values("value", 6).alias("vals"))
            .filter(F.col("vals").isNotNull()))
