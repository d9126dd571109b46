"""Late-delivery alerts as order rows stream in.

The alert is a stateless filter of each order row, written through Spark's
exactly-once Parquet file sink: a restart resumes from the checkpoint and the
sink's commit log ignores files of unfinished batches, so each late order
alerts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.durations import delay_days, is_late
from vitrine.plans.facts import DELIVERED
from vitrine.streaming.common import read_landing, run_available


def late_alerts(orders: DataFrame) -> DataFrame:
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return (orders.where((F.col("order_status") == DELIVERED) & is_late(delivered, estimated))
            .select("order_id", "customer_id", delivered.alias("delivered"),
                    estimated.alias("estimated"), delay_days(delivered, estimated)
                    .alias("delay_days")))


def run_late_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    run_available(late_alerts(read_landing(spark, landing_dir, "shop_orders",
                                           max_files_per_trigger)),
                  checkpoint_dir, sink_path=f"{out_dir}/alerts", name="late_alerts")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts")
