"""Daily sales totals while orders and their lines both stream in, in any relative order.

Lines are matched to orders by a stream-stream join whose state keeps both
sides, so a line counts as soon as its order has arrived, whatever the delay.
A second branch joins only the first line of each order (streaming dedup), so
each order is counted once for its purchase day.  Micro-batch N adds its
per-day contributions to version N-1 of the daily totals and writes version
N (``daily_versions/batch_id=N``), then the current table (``daily``) from it:
the work per batch is bounded by the number of days, not by the lines or the
batches so far.  A replayed batch rebuilds the same version N from version
N-1, so a restart neither loses nor double-counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.common import MONEY_TOTAL
from vitrine.streaming.common import BATCH_COLUMN, read_landing, run_available, write_batch

CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("purchase_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue", T.DecimalType(20, 2)),
    T.StructField("freight", T.DecimalType(20, 2)),
])


def matched_contributions(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per matched line (and per first matched line of an order) its contribution."""
    days = orders.select("order_id",
                         F.to_date("order_purchase_timestamp").alias("purchase_date"))
    line_part = (lines.select("order_id", "price", "freight_value").join(days, "order_id")
                 .select("purchase_date", F.lit(1).cast("long").alias("lines"),
                         F.lit(0).cast("long").alias("orders"),
                         F.col("price").alias("revenue"), F.col("freight_value").alias("freight")))
    order_part = (lines.select("order_id").dropDuplicates(["order_id"]).join(days, "order_id")
                  .select("purchase_date", F.lit(0).cast("long").alias("lines"),
                          F.lit(1).cast("long").alias("orders"),
                          F.lit(None).cast("decimal(10,2)").alias("revenue"),
                          F.lit(None).cast("decimal(10,2)").alias("freight")))
    return line_part.unionByName(order_part)


def sum_contributions(df: DataFrame) -> DataFrame:
    return (df.groupBy("purchase_date")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum("orders").cast("long").alias("orders"),
                 F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
                 F.sum("freight").cast(MONEY_TOTAL).alias("freight")))


def run_daily_revenue_stream(spark: SparkSession, orders_landing: str, lines_landing: str,
                             out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Matches everything landed so far and refreshes the daily table, then stops."""
    versions, daily_path = f"{out_dir}/daily_versions", f"{out_dir}/daily"
    orders = read_landing(spark, orders_landing, "shop_orders", max_files_per_trigger)
    lines = read_landing(spark, lines_landing, "order_lines", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        totals = sum_contributions(batch)
        if batch_id > 0:
            previous = spark.read.schema(CONTRIBUTION_SCHEMA).parquet(
                f"{versions}/{BATCH_COLUMN}={batch_id - 1}")
            totals = sum_contributions(previous.unionByName(totals))
        write_batch(totals.where(F.col("lines") > 0), versions, batch_id)
        (spark.read.schema(CONTRIBUTION_SCHEMA).parquet(f"{versions}/{BATCH_COLUMN}={batch_id}")
         .write.mode("overwrite").parquet(daily_path))

    run_available(matched_contributions(lines, orders), checkpoint_dir, foreach_batch=apply,
                  name="daily_revenue")


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/daily")
