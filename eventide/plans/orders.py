"""Jobs over the two order streams of ``order_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import fitting_width, ordered_scan, time_bucket
from eventide.operators.sessions import with_sessions
from eventide.sources.tables import read_table

ORDER = ["arrival_ts", "order_seq"]
BLOCK = 4096  # rows of the order sequence over which running totals are spread together


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_feed")


def order_session_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's stream-A and stream-B orders paired inside arrival-time sessions of
    5 s gap formed over both streams together."""
    orders = with_sessions(_orders(spark, base_dir).filter(F.col("user_id").isNotNull()), ["user_id"], "arrival_ts", "5 seconds")
    a, b = (orders.filter(F.col("stream") == s).select("user_id", "session_start", F.col("order_seq").alias(f"{s}_seq"),
                                                       F.col("amount").alias(f"{s}_amount")) for s in ("A", "B"))
    return a.join(b, ["user_id", "session_start"]).select(
        "user_id", F.col("A_seq").alias("a_seq"), F.col("B_seq").alias("b_seq"),
        F.col("A_amount").alias("a_amount"), F.col("B_amount").alias("b_amount"))


# Stream A orders above 2 together with stream B orders below 2, duplicates kept.
ORDER_UNION_SQL = """
SELECT user_id, product, amount, order_seq, stream FROM {orders} WHERE stream = 'A' AND amount > 2
UNION ALL
SELECT user_id, product, amount, order_seq, stream FROM {orders} WHERE stream = 'B' AND amount < 2
"""


def order_union(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Run :data:`ORDER_UNION_SQL` over a batch or streaming order DataFrame."""
    return spark.sql(ORDER_UNION_SQL, orders=orders)


def order_stream_sql_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only SQL over both order streams: A with amount > 2, B with amount < 2."""
    return order_union(spark, _orders(spark, base_dir))


def running_category_totals(df: DataFrame, order: list[str], bucket, category: str,
                            amount: str) -> DataFrame:
    """After each row of one ordered sequence, the map of category to total so far.

    Rows are numbered, and each category's running total holds from its row up
    to the category's next row.  These stretches are cut at blocks of
    ``BLOCK`` rows, so they are shuffled once by block and spread over their
    rows there: the work grows with the rows times the categories, which is the
    size of the result.  Categories and amounts must not be null.  Adds
    ``totals`` (``map<string,bigint>``) and ``grand_total``.
    """
    end = df.count() + 1
    numbered = ordered_scan(df, [], order, bucket).running("_n", "count", F.lit(1)).apply()
    steps = (ordered_scan(numbered, [category], ["_n"], F.floor(F.col("_n") / BLOCK))
             .running("_total", "sum", F.col(amount).cast("bigint")).lead("_next", F.col("_n")).apply()
             .withColumn("_last", F.coalesce("_next", F.lit(end)) - 1))
    blocks = steps.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_n") / BLOCK), F.floor(F.col("_last") / BLOCK))))
    start = F.col("_block") * BLOCK
    held = blocks.repartition("_block").withColumn(
        "_at", F.explode(F.sequence(F.greatest("_n", start), F.least("_last", start + BLOCK - 1))))
    return held.groupBy("_block", "_at").agg(
        F.first(F.when(F.col("_at") == F.col("_n"), F.struct(*df.columns)), ignorenulls=True).alias("_row"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(category, "_total")))).alias("totals"),
        F.sum("_total").alias("grand_total")).select("_row.*", "totals", "grand_total")


def _priced_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders(spark, base_dir).filter(F.col("product").isNotNull() & F.col("amount").isNotNull())


def category_totals_history(spark: SparkSession, base_dir: str, bucket: str = "10 minutes") -> DataFrame:
    """After each order, the map of product to total amount so far and the grand total.

    All orders form one sequence (arrival time, then order number); products
    compare exactly and resent orders count again.
    """
    o = _priced_orders(spark, base_dir).select("order_seq", "arrival_ts", "product", "amount")
    width = fitting_width(o, "arrival_ts", bucket)
    out = running_category_totals(o, ORDER, time_bucket("arrival_ts", width), "product", "amount")
    return out.select("order_seq", "totals", "grand_total")


def totals_row(per_product: DataFrame) -> DataFrame:
    """One row of ``product, total`` rows: the map of product to total and the grand total."""
    return per_product.agg(F.map_from_entries(F.collect_list(F.struct("product", "total"))).alias("totals"),
                           F.sum("total").alias("grand_total"))


def category_totals(orders: DataFrame) -> DataFrame:
    """One row: the map of product to total amount and the grand total."""
    return totals_row(orders.groupBy("product").agg(F.sum(F.col("amount").cast("bigint")).alias("total")))


def category_totals_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current map of product to total amount and the grand total over all orders.

    Partial sums per product are combined map-side; only one row per product
    reaches the final single-row step.
    """
    return category_totals(_priced_orders(spark, base_dir))
