"""Adding deliveries of new orders to a published warehouse.

A delivery holds new orders with their lines and payments.  Its rows are appended to the
order dimension and the sales, payment and delivery facts, each table as a ``batch_id=N``
partition of its own; nothing that is already there is read again but the keys it needs.
Statuses and payment types seen for the first time join their dimensions.

The last step of a load is a line in the log with the rows added to each table.  Only logged
deliveries are visible to readers, so a delivery appears in all tables at once.  One that is
loaded again is found in the log and adds nothing; one that stopped midway replaces its own
partitions.  Surrogate keys start at the delivery's number times 2**40 and follow the natural
keys, so they never change and a load that is repeated gives the same ones.

Customers, sellers, products and places are loaded once, before the first delivery.  A seller's
first order date stays empty there, since its orders are yet to come; a full refresh fills it.
A line or payment whose order is not in its own delivery keeps NULL keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.star import KEY_COLUMNS, StarSchema
from vitrine.plans.warehouse import write_all
from vitrine.sources.tables import SourceTables, write_table
from vitrine.streaming.common import BATCH_COLUMN, read_batches, write_batch
from vitrine.streaming.sales import BATCH_KEY_SPACE

LASTING = ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_geolocation")
GROWING = ("dim_orderstatus", "dim_paymenttype")     # by new natural keys only
APPENDED = ("dim_order", "fact_sale", "fact_payment", "fact_delivery")
OWN_KEYS = {"fact_sale": "sale_sk", "fact_payment": "payment_sk", "fact_delivery": "delivery_sk"}
LOG_SCHEMA = T.StructType([T.StructField(f"{table}_rows", T.LongType()) for table in APPENDED])
FIRST_LOAD = 0     # the log's entry for the lasting dimensions


def _own_key(table: str) -> str:
    return OWN_KEYS.get(table) or KEY_COLUMNS[table][1]


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """(batch_id, rows added to each appended table) of the deliveries loaded so far."""
    write_batch(spark.createDataFrame([], LOG_SCHEMA), f"{target}/log", -1)     # so that it can be read before the first
    return read_batches(spark, f"{target}/log", LOG_SCHEMA)


def loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Table ``table`` of the warehouse below ``target``, without deliveries that are not complete."""
    if table in LASTING:
        return spark.read.parquet(f"{target}/{table}")
    done = load_log(spark, target).where(F.col(BATCH_COLUMN) > FIRST_LOAD).select(BATCH_COLUMN)
    return spark.read.parquet(f"{target}/{table}").join(F.broadcast(done), BATCH_COLUMN, "left_semi").drop(BATCH_COLUMN)


def load_lasting_dimensions(static: SourceTables, target: str) -> None:
    """Publishes the dimensions that deliveries refer to, unless that was done before."""
    spark = static.spark
    if not load_log(spark, target).where(F.col(BATCH_COLUMN) == FIRST_LOAD).isEmpty():
        return
    none = {name: static.table(name).limit(0) for name in ("shop_orders", "order_lines", "order_payments")}
    star = StarSchema(SourceTables(spark, static.source_dir, {**static.overrides, **none}))
    write_all({table: (star.table(table), f"{target}/{table}") for table in LASTING})
    write_batch(spark.createDataFrame([(0, 0, 0, 0)], LOG_SCHEMA), f"{target}/log", FIRST_LOAD)


def load_delivery(static: SourceTables, orders: DataFrame, lines: DataFrame, payments: DataFrame, target: str,
                  number: int, after_table: Callable[[str], None] = lambda table: None) -> dict[str, int]:
    """Appends delivery ``number`` (1 or more) and returns the rows it has added to each table, now or before.

    ``static`` holds the tables that stay.  ``after_table`` is called with each table's name once it is written.
    """
    spark = static.spark
    load_lasting_dimensions(static, target)
    before = load_log(spark, target).where(F.col(BATCH_COLUMN) == number).drop(BATCH_COLUMN).first()
    if before:
        return {table: before[f"{table}_rows"] for table in APPENDED}

    star = StarSchema(SourceTables(spark, static.source_dir, {
        **static.overrides, "shop_orders": orders, "order_lines": lines, "order_payments": payments}))

    def append(table: str, rows: DataFrame) -> int:
        key = _own_key(table)
        path = f"{target}/{table}/{BATCH_COLUMN}={number}"
        count = write_table(rows.withColumn(key, F.col(key) + F.lit(number * BATCH_KEY_SPACE)), path, name=table)
        star.replace(table, spark.read.parquet(path))
        after_table(table)
        return count

    for table in LASTING:
        star.replace(table, spark.read.parquet(f"{target}/{table}"))
    is_first = load_log(spark, target).where(F.col(BATCH_COLUMN) > FIRST_LOAD).isEmpty()
    for table in GROWING:
        natural, _ = KEY_COLUMNS[table]
        rows = star.table(table)
        if is_first:
            append(table, rows)
            continue
        known = loaded(spark, target, table)
        append(table, rows.join(known.select(natural), natural, "left_anti").select(rows.columns))
        star.replace(table, known.unionByName(star.table(table)))
    counts = {table: append(table, star.table(table)) for table in APPENDED}
    write_batch(spark.createDataFrame([tuple(counts[table] for table in APPENDED)], LOG_SCHEMA), f"{target}/log", number)
    return counts
