"""Per-order paid totals kept current as payment rows stream in.

A streaming aggregation per order keeps the running totals in Spark's state
store; each micro-batch upserts the orders it changed into a change log
partitioned by batch; after each run the table ``payment_totals`` is written anew from
the newest logged row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.common import MONEY_TOTAL
from vitrine.streaming.common import (
    fold_batches, read_landing, run_available, write_batch,
)

TOTALS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payments", T.LongType()),
    T.StructField("paid_total", T.DecimalType(20, 2)),
    T.StructField("max_sequential", T.IntegerType()),
    T.StructField("voucher_value", T.DecimalType(20, 2)),
])


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Running totals per order (works on streams and tables)."""
    voucher = F.when(F.col("payment_type") == "voucher", F.col("payment_value"))
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast(MONEY_TOTAL).alias("paid_total"),
        F.max("payment_sequential").alias("max_sequential"),
        F.coalesce(F.sum(voucher), F.lit(0)).cast(MONEY_TOTAL).alias("voucher_value"))


def run_payment_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    log_path = f"{out_dir}/order_totals"
    stream = order_payment_totals(read_landing(spark, landing_dir, "order_payments",
                                               max_files_per_trigger))
    run_available(stream, checkpoint_dir, output_mode="update",
                  foreach_batch=lambda df, batch_id: write_batch(df, log_path, batch_id),
                  name="payment_totals")
    (fold_batches(spark, log_path, TOTALS_SCHEMA, ["order_id"])
     .write.mode("overwrite").parquet(f"{out_dir}/payment_totals"))


def read_payment_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals, one row per order."""
    return spark.read.parquet(f"{out_dir}/payment_totals")
