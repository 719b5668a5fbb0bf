"""Continuous jobs over the two order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.orders import order_union, totals_row
from eventide.session import job_dir
from eventide.sources.tables import stream_table
from eventide.streaming.runner import merge_batch, read_merged, run_to_end


def order_union_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """Insert-only SQL over both order streams: A with amount > 2, B with amount < 2.

    The SQL runs on streaming views and appends each order once; a ``job`` named
    again goes on with the orders that have come since.
    """
    root = job_dir(spark, "order_union", job)
    chosen = order_union(spark, stream_table(spark, base_dir, "order_feed"))
    query = (chosen.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(chosen.schema).parquet(f"{root}/out")


def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("product").agg(F.sum("total").alias("total"))


def category_totals_stream(spark: SparkSession, base_dir: str, job: str | None = None) -> DataFrame:
    """The current map of product to total amount and the grand total, brought up to date by every micro-batch.

    A batch adds its own totals, one row per product, to the stored ones; orders
    without a product or an amount do not count.
    """
    root = job_dir(spark, "category_totals", job)
    amounts = (stream_table(spark, base_dir, "order_feed").filter("product IS NOT NULL AND amount IS NOT NULL")
               .select("product", F.col("amount").cast("bigint").alias("total")))
    query = (amounts.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, f"{root}/totals", batch_id, _add_up))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    return totals_row(read_merged(spark, f"{root}/totals", "product string, total bigint", _add_up))
