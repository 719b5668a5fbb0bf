"""Countable traits of whole texts: what quality rules and quality scores are learned from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_arrays import Texts, mix, text_slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_marks"]

# Traits as shares of a text's size, in SQL over the counts.
SHARES = {
    "words": "ln(1 + n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "upper_per_char": "n_upper / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
}


def _bytes(text: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(text, np.uint8))


_SYMBOLS, _MARKS, _DIGITS = _bytes(b"#*$%&|<>"), _bytes(b"!?;:="), _bytes(b"0123456789")
_UPPER = _bytes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _firsts(texts: Texts, doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of different hashes in each text."""
    _, first = np.unique(mix(hashes + mix(doc.astype(np.uint64))), return_index=True)
    return np.bincount(doc[first], minlength=texts.size)


def count_traits(texts: Texts) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each text."""
    data = texts.data
    words = texts.hashes(texts.starts, texts.ends)
    n_words = np.bincount(texts.doc, minlength=texts.size)
    first, runs = texts.windows(words, 3)
    _, which, times = np.unique(mix(runs + mix(texts.doc[first].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = first[times[which] > 1]
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[again + i] = True
    starts, ends, in_line = texts.lines()
    full = in_line > 0
    line_doc = texts.line_doc[full]
    n_lines = np.bincount(line_doc, minlength=texts.size)
    accented = np.zeros(len(data), bool)  # capital letters from À to Þ
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    character = (data & 0xC0) != 0x80
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[texts.starts] += 1
    np.subtract.at(in_word, texts.ends, 1)
    return [n_words, texts.per_doc(character & (np.cumsum(in_word[:-1], dtype=np.int8) > 0)), texts.per_doc(_SYMBOLS[data]),
            n_lines - _firsts(texts, line_doc, texts.hashes(starts[full], ends[full])),
            np.bincount(texts.doc[repeated], minlength=texts.size), n_lines, _firsts(texts, texts.doc, words),
            texts.per_doc(_UPPER[data] | accented), texts.per_doc(_DIGITS[data]), texts.per_doc(_MARKS[data])]


def text_counts(text: Column | str) -> Column:
    """A struct of ``COUNTS`` for a text column; null and empty texts count zero everywhere."""
    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [count_traits(t) for t in text_slices(column)]
            full = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.StructArray.from_arrays([pa.array(x) for x in full], COUNTS)

    return counts(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Traits and labels of at most ``rows`` labelled documents, drawn by a hash of the key.

    The sample is the only part of the corpus that a fit collects; its size is
    bounded by ``rows`` however large the corpus is.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
             .orderBy(F.xxhash64(F.col(key).cast("string")), key, "_label").limit(rows))
    found = (docs.select(key, F.col(text).alias("_text")).join(F.broadcast(drawn), key)
             .select("_label", text_counts("_text").alias("_n")).select("_label", "_n.*")
             .selectExpr("_label", *SHARES.values()).toPandas().to_numpy(np.float64))
    found = found[np.lexsort(found.T)]  # the same order on every run
    return found[:, 1:], found[:, 0].astype(int)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0
