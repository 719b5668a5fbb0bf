"""Text, order and clock jobs against their reference SQL."""

import os

import pytest

from eventide.plans import orders as O
from eventide.plans import orders_sql as OS
from eventide.plans import text as T
from eventide.plans import text_sql as TS
from eventide.plans import ticks as K
from eventide.plans import ticks_sql as KS
from tests.oracle import assert_same

CASES = [
    (T.word_tokens, TS.WORD_TOKENS_BY_POSITION),
    (T.char_tokens, TS.CHAR_TOKENS_BY_POSITION),
    (T.running_word_count, TS.RUNNING_WORD_COUNTS),
    (T.windowed_word_count, TS.SLIDING_WORD_COUNTS),
    (T.windowed_char_count, TS.SLIDING_CHAR_COUNTS),
    (T.text_file_word_count, TS.FILE_WORD_COUNTS),
    (T.word_count_first_n, TS.FIRST_THREE_FILE_WORDS),
    (T.token_tuple_projection, TS.FILE_TOKEN_TUPLE_FIELDS),
    (T.unkeyed_sliding_fold, TS.SLIDING_LINE_FOLDS),
    (T.session_window_line_join, TS.SESSION_TOKEN_PAIRS),
    (T.tumbling_window_line_join, TS.TUMBLING_TOKEN_PAIRS),
    (T.connected_streams_union, TS.SIDE_KEYED_LINES),
    (O.order_session_join, OS.SESSION_ORDER_PAIRS),
    (O.order_stream_sql_union, OS.ORDER_UNION),
    (O.category_totals_history, OS.PRODUCT_TOTALS_AFTER_EACH_ORDER),
    (O.category_totals_latest, OS.PRODUCT_TOTALS),
    (K.late_row_report, KS.WATERMARK_STAMPED_TICKS),
    (K.tick_window_counts, KS.TICK_WINDOW_COUNTS),
    (K.tumbling_window_reorder, KS.REORDERED_TICKS),
    (K.event_time_sliding_type_count, KS.SLIDING_TYPE_COUNTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)


def test_product_totals_carry_over_block_borders(spark, sf_small, monkeypatch):
    monkeypatch.setattr(O, "BLOCK", 7)
    assert_same(O.category_totals_history(spark, sf_small), sf_small, OS.PRODUCT_TOTALS_AFTER_EACH_ORDER)


def test_product_totals_of_no_orders(spark):
    none = spark.createDataFrame([], "order_seq long, arrival_ts timestamp, product string, amount int")
    out = O.running_category_totals(none, O.ORDER, O.time_bucket("arrival_ts", "1 hour"), "product", "amount")
    assert out.columns == [*none.columns, "totals", "grand_total"] and out.collect() == []


def test_windowed_counts_use_more_tasks_for_more_text(spark, sf_small, monkeypatch):
    from eventide.plans import text

    whole = text.windowed_word_count(spark, sf_small)
    monkeypatch.setattr(text, "CHARS_PER_TASK", 3_000, raising=False)
    parts = text.windowed_word_count(spark, sf_small)
    assert parts.rdd.getNumPartitions() > 4  # the session shuffles into 4 partitions
    assert sorted(parts.collect()) == sorted(whole.collect())
