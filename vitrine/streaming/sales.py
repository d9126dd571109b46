"""Order lines streamed into the sales fact.

Each arriving line becomes one sales row built exactly as in the batch fact,
against dimension keys built once, when the job starts, from the static tables
(published to ``<out>/static`` so micro-batches read them from storage).
Micro-batches are written to their own ``batch_id`` partition by overwrite, so
a stop and restart at any point neither loses nor repeats a row.  The sales
key is the batch id times 2**40 plus a gap-free number within the batch:
distinct across batches, with gaps between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.keys import add_surrogate_key
from vitrine.plans.facts import sale_order_context, sale_rows
from vitrine.plans.star import StarSchema
from vitrine.sources.tables import SourceTables, publish
from vitrine.streaming.common import read_batches, read_landing, run_available, write_batch

BATCH_KEY_SPACE = 1 << 40


def publish_static_sides(static: SourceTables, out_dir: str) -> dict[str, DataFrame]:
    """Publishes the seller and product keys and the order context once."""
    star = StarSchema(static)
    return {
        "seller_keys": publish(star.key_map("dim_seller"), f"{out_dir}/static/seller_keys"),
        "product_keys": publish(star.key_map("dim_product"), f"{out_dir}/static/product_keys"),
        "order_context": publish(sale_order_context(static.shop_orders,
                                                    star.key_map("dim_order")),
                                 f"{out_dir}/static/order_context"),
    }


def run_sales_stream(spark: SparkSession, landing_dir: str, static: SourceTables, out_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Turns every order line landed so far into sales rows, then stops."""
    sides = publish_static_sides(static, out_dir)
    sales_path = f"{out_dir}/sales"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sale_rows(batch, sides["order_context"], sides["seller_keys"],
                         sides["product_keys"])
        keyed = add_surrogate_key(rows, "sale_sk", ["order_id", "order_item_id"]).withColumn(
            "sale_sk", F.col("sale_sk") + F.lit(batch_id * BATCH_KEY_SPACE))
        write_batch(keyed, sales_path, batch_id)

    run_available(read_landing(spark, landing_dir, "order_lines", max_files_per_trigger),
                  checkpoint_dir, foreach_batch=write, name="order_lines_to_sales")


def read_sales(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The streamed sales table (``schema`` is that of the batch sales fact)."""
    return read_batches(spark, f"{out_dir}/sales", schema).drop("batch_id")
