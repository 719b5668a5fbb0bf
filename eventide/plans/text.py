"""Jobs over ``text_lines``: tokenizers, word counts, windowed counts and line joins.

Sources: ``socket-a`` and ``socket-b`` are two socket streams, ``file-words``
a text file.  Arrival time is the time axis for every windowed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import char_tokens as char_tokens_expr
from eventide.functions.text import word_runs, word_tokens as word_tokens_expr
from eventide.operators.ordered import duration_us, ordered_scan, time_bucket
from eventide.operators.routing import project_positions
from eventide.operators.sessions import with_sessions
from eventide.sources.tables import read_table

BUCKET = "1 hour"
CHARS_PER_TASK = 8_000_000


def _lines(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    df = read_table(spark, base_dir, "text_lines")
    if source is not None:
        df = df.filter(F.col("source") == source)
    return df


def token_rows(lines: DataFrame, tokens, name: str = "token", extra: tuple = ()) -> DataFrame:
    """One row per token: ``line_id, arrival_ts``, ``extra`` columns, ``pos`` (1-based)
    and the token."""
    return (lines.select("line_id", "arrival_ts", *extra, F.posexplode(tokens).alias("pos", name))
            .withColumn("pos", F.col("pos") + 1))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split at runs of non-word characters, keeping the leading empty
    token and the empty-line token of the classic tokenizer."""
    return token_rows(_lines(spark, base_dir), word_tokens_expr("line")).select("line_id", "pos", "token")


def char_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split into one token per character, spaces included."""
    return token_rows(_lines(spark, base_dir), char_tokens_expr("line")).select("line_id", "pos", "token")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, the running count of its occurrences in arrival order.

    ``hello`` is among the commonest words, so the per-word scan runs in time
    buckets (see :mod:`eventide.operators.ordered`).
    """
    occ = token_rows(_lines(spark, base_dir), word_runs("line"), "word")
    out = (ordered_scan(occ, ["word"], ["arrival_ts", "line_id", "pos"], time_bucket("arrival_ts", BUCKET))
           .running("count", "count", F.lit(1)).apply())
    return out.select("line_id", "pos", "word", "count")


def windowed_counts(lines: DataFrame, tokens: Column, name: str, size: str, slide: str) -> DataFrame:
    """Token counts per sliding arrival-time window: ``window_start, window_end``, the token and ``count``.

    Lines are dealt to tasks by window before they are cut into tokens, in as
    many tasks as their text needs: a task's counts stay small however long the
    feed is, and no token is shuffled.
    """
    windows = lines.select(F.window("arrival_ts", size, slide).alias("w"), "line")
    copies = -(-duration_us(size) // duration_us(slide))
    text = lines.agg(F.sum(F.char_length("line"))).first()[0] or 0
    return (windows.repartition(text * copies // CHARS_PER_TASK + 1, "w").select("w", F.explode(tokens).alias(name))
            .groupBy("w", name).agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name, "count"))


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over 5-second windows sliding every second of arrival time."""
    return windowed_counts(_lines(spark, base_dir), word_runs("line"), "word", "5 seconds", "1 second")


def windowed_char_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character counts over 5-second windows sliding every second of arrival time.

    The streaming form is :func:`eventide.streaming.text.windowed_char_count_stream`.
    """
    return windowed_counts(_lines(spark, base_dir), char_tokens_expr("line"), "token", "5 seconds", "1 second")


def text_file_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count of the ``file-words`` text (64-bit counts).

    :func:`eventide.sinks.files.write_word_counts` writes it as ``(word,count)`` lines.
    """
    occ = token_rows(_lines(spark, base_dir, "file-words"), word_tokens_expr("line"), "word")
    return (occ.filter(F.col("word") != "").groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_first_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows of the file word count in code-point order of the word.

    Spark plans this as a per-partition top-``n`` merged once, not a full sort.
    """
    return text_file_word_count(spark, base_dir).orderBy("word").limit(n)


def token_tuple_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word token of the file becomes ``(token, 1, 2)``; positions 1 and 2 are kept."""
    occ = token_rows(_lines(spark, base_dir, "file-words"), word_tokens_expr("line"))
    record = occ.select("line_id", "pos", F.col("token").alias("f0"), F.lit(1).alias("f1"),
                        F.lit(2).alias("f2"))
    return project_positions(record, [0, 1, 3, 4])


def unkeyed_sliding_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines of each 2-minute window sliding every minute, folded after the seed
    ``a`` in arrival order.  The output row of a window holds all of its text."""
    lines = _lines(spark, base_dir)
    ordered = F.struct("arrival_ts", "line_id", "line")
    w = (lines.groupBy(F.window("arrival_ts", "2 minutes", "1 minute").alias("w"))
         .agg(F.array_sort(F.collect_list(ordered)).alias("_l"), F.count(F.lit(1)).alias("lines")))
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.concat(F.lit("a"), F.array_join(F.transform("_l", lambda x: x["line"]), ""))
                    .alias("folded"), "lines")


def _sides(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir).filter(F.col("source").isin("socket-a", "socket-b"))
    sided = lines.withColumn("side", F.when(F.col("source") == "socket-a", 1).otherwise(2))
    return token_rows(sided, word_tokens_expr("line"), extra=("side",))


def session_window_line_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal tokens of the two sockets paired inside arrival-time sessions of 5 s gap
    formed over both sockets together.

    Rows further apart than the gap still pair when other rows bridge them.
    """
    occ = with_sessions(_sides(spark, base_dir), ["token"], "arrival_ts", "5 seconds")
    left = occ.filter(F.col("side") == 1).select("token", "session_start", F.col("line_id").alias("left_id"))
    right = occ.filter(F.col("side") == 2).select("token", "session_start", F.col("line_id").alias("right_id"))
    t = F.col("token")
    joined = F.concat(t, F.lit("9001"), t, F.lit("|"), t, F.lit("9001"), t)
    return left.join(right, ["token", "session_start"]).select("token", "left_id", "right_id", joined.alias("joined"))


def tumbling_window_line_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal tokens of the two sockets paired inside the same 10-second window."""
    occ = _sides(spark, base_dir).withColumn("window_start", F.window("arrival_ts", "10 seconds").start)
    left = occ.filter(F.col("side") == 1).select("token", "window_start", F.col("line_id").alias("left_id"))
    right = occ.filter(F.col("side") == 2).select("token", "window_start", F.col("line_id").alias("right_id"))
    return left.join(right, ["token", "window_start"]).select("window_start", "token", "left_id", "right_id")


def connected_streams_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two socket streams under one key column (text before the first space),
    each row tagged with its side (1 or 2)."""
    a = _lines(spark, base_dir, "socket-a").withColumn("side", F.lit(1))
    b = _lines(spark, base_dir, "socket-b").withColumn("side", F.lit(2))
    both = a.unionByName(b)
    return both.select("side", F.substring_index("line", " ", 1).alias("key"), "line_id", "line")
