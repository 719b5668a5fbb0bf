"""File sinks: text lines, delimited files and tables split by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(lines: DataFrame, path: str, files: int | None = None) -> None:
    """Write a one-column DataFrame as text, one line per row, replacing ``path``."""
    out = lines.repartition(files) if files else lines
    out.write.mode("overwrite").text(path)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word, count`` rows as ``(word,count)`` text lines."""
    write_text_lines(counts.select(F.format_string("(%s,%d)", "word", "count").alias("value")), path)


def write_delimited(df: DataFrame, path: str, sep: str = " ", quote: str = "#",
                    files: int | None = None) -> None:
    """Write ``df`` as delimited text files, replacing ``path``; fields holding the
    separator are quoted with ``quote``, all others stand as they are."""
    out = df.repartition(files) if files else df
    (out.write.mode("overwrite").option("sep", sep).option("quote", quote).option("escapeQuotes", False)
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_split(df: DataFrame, column: str, path: str) -> None:
    """Write one table per value of ``column``, all in one pass, to the folders ``<path>/<column>=<value>``."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)
