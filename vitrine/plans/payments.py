"""Payment reports: mix, instalments, reconciliation against lines, lost orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import to_month_key
from vitrine.plans.common import (
    MONEY_TOTAL, line_value, money_total, month_sql, order_line_totals, order_paid_totals, zero_money,
)
from vitrine.sources.tables import SourceTables

LOST_STATUSES = ("canceled", "unavailable")


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders and value by type and purchase month, with the type's share of the month."""
    src = SourceTables(spark, source_dir)
    months = src.shop_orders.select("order_id",
                                    to_month_key("order_purchase_timestamp").alias("month"))
    agg = (src.order_payments.join(months, "order_id", "left")
           .groupBy("month", "payment_type")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.countDistinct("order_id").alias("orders"),
                money_total("payment_value").alias("value")))
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return agg.withColumn("value_share_pct", F.try_divide(
        F.col("value").cast("double") * 100.0, month_total.cast("double")))


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, total and mean value per payment type and number of instalments."""
    src = SourceTables(spark, source_dir)
    return (src.order_payments.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.countDistinct("order_id").alias("orders"),
                 money_total("payment_value").alias("total_value"),
                 F.avg(F.col("payment_value").cast("double")).alias("avg_value")))


def order_totals(order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id found in lines or payments: line total and paid total (0.00 if none)."""
    items = order_line_totals(order_lines).select("order_id", "items_total")
    paid = order_paid_totals(payments).select("order_id", "paid_total")
    return (items.join(paid, "order_id", "full")
            .select("order_id",
                    F.coalesce("items_total", zero_money()).alias("items_total"),
                    F.coalesce("paid_total", zero_money()).alias("paid_total")))


def payment_reconciliation_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose paid total differs from the price plus freight of their lines."""
    src = SourceTables(spark, source_dir)
    diff = (order_totals(src.order_lines, src.order_payments)
            .where(F.col("items_total") != F.col("paid_total"))
            .withColumn("difference",
                        (F.col("paid_total") - F.col("items_total")).cast("decimal(21,2)")))
    return (diff.join(src.shop_orders.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "items_total", "paid_total", "difference", "order_status"))


def cancelled_order_value(spark: SparkSession, source_dir: str,
                          statuses: tuple[str, ...] = LOST_STATUSES) -> DataFrame:
    """Canceled and unavailable orders per purchase month, with paid and line value."""
    src = SourceTables(spark, source_dir)
    lost = (src.shop_orders.where(F.col("order_status").isin(list(statuses)))
            .select("order_id", "order_status",
                    to_month_key("order_purchase_timestamp").alias("month")))
    items = order_line_totals(src.order_lines).select("order_id", "items_total")
    paid = order_paid_totals(src.order_payments).select("order_id", "paid_total")
    rows = lost.join(items, "order_id", "left").join(paid, "order_id", "left")
    return (rows.groupBy("month", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(money_total("paid_total"), zero_money()).alias("paid_total"),
                 F.coalesce(money_total("items_total"), zero_money()).alias("items_total"),
                 F.count(F.when(F.col("items_total").isNull(), 1)).alias("orders_without_lines")))


def allocate_payments(order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid for each order, split over its lines by price plus freight, exact to the cent.

    Shares are rounded down; the cents left over go one each to the lines with
    the largest fractions cut off, then to the lowest item number.  Orders whose
    lines are worth nothing are split equally.  Payments without lines keep a
    row of their own, so the total always equals what was paid.
    """
    def cents(amount):
        return (amount * 100).cast("decimal(18,0)")

    order = Window.partitionBy("order_id", "has_line")
    lines = order_lines.select("order_id", "order_item_id", "product_id", "seller_id",
                               cents(line_value()).alias("value"), F.lit(True).alias("has_line"))
    rows = (lines.join(order_paid_totals(payments), "order_id", "full")
            .withColumn("paid", cents(F.coalesce("paid_total", zero_money())))
            .withColumn("all_values", F.coalesce(F.sum("value").over(order), F.lit(0)))
            .withColumn("part", F.when(F.col("all_values") == 0, 1)
                        .otherwise(F.col("value") * F.signum("all_values").cast("int")).cast("decimal(18,0)"))
            .withColumn("whole", F.sum("part").over(order).cast("decimal(18,0)"))
            .withColumn("product", F.col("paid") * F.col("part"))
            .withColumn("cut_off", F.pmod("product", "whole"))
            .withColumn("share", F.expr("(product - cut_off) div whole")))
    left_over = F.col("paid") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("cut_off"), "order_item_id", "product_id", "seller_id"))
    paid = F.col("share") + F.when(place <= left_over, 1).otherwise(0)
    return rows.select("order_id", "order_item_id", "product_id", "seller_id",
                       (paid.cast("decimal(20,0)") / 100).cast(MONEY_TOTAL).alias("paid_value"))


def payment_allocation_to_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments by order line, for reports by product and seller without double counting."""
    src = SourceTables(spark, source_dir)
    return allocate_payments(src.order_lines, src.order_payments)


# Reference SQL (DuckDB) of the reports above.
PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH g AS (
    SELECT {month_sql('o.order_purchase_timestamp')} AS month, p.payment_type,
           count(*) AS payments, count(DISTINCT p.order_id) AS orders,
           sum(p.payment_value) AS value
    FROM order_payments p LEFT JOIN shop_orders o ON o.order_id = p.order_id
    GROUP BY 1, 2)
SELECT month, payment_type, payments::BIGINT AS payments, orders::BIGINT AS orders,
       value::DECIMAL(20,2) AS value,
       CASE WHEN sum(value) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE 100.0 * CAST(value AS DOUBLE)
                 / CAST(sum(value) OVER (PARTITION BY month) AS DOUBLE) END AS value_share_pct
FROM g
"""

INSTALLMENT_PROFILE_SQL = """
SELECT payment_type, payment_installments, count(*)::BIGINT AS payments,
       count(DISTINCT order_id)::BIGINT AS orders, sum(payment_value)::DECIMAL(20,2) AS total_value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value
FROM order_payments GROUP BY 1, 2
"""

_ORDER_TOTALS_SQL = """
    items AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v
              FROM order_lines GROUP BY 1),
    paid AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1)"""

PAYMENT_RECONCILIATION_BY_ORDER_SQL = f"""
WITH {_ORDER_TOTALS_SQL},
a AS (SELECT coalesce(items.order_id, paid.order_id) AS order_id,
             coalesce(items.v, 0) AS items_total, coalesce(paid.v, 0) AS paid_total
      FROM items FULL JOIN paid ON items.order_id = paid.order_id)
SELECT a.order_id, items_total::DECIMAL(20,2) AS items_total, paid_total::DECIMAL(20,2) AS paid_total,
       (paid_total - items_total)::DECIMAL(21,2) AS difference, o.order_status
FROM a LEFT JOIN shop_orders o ON o.order_id = a.order_id
WHERE items_total <> paid_total
"""

CANCELLED_ORDER_VALUE_SQL = f"""
WITH {_ORDER_TOTALS_SQL},
lost AS (SELECT order_id, order_status, {month_sql('order_purchase_timestamp')} AS month
         FROM shop_orders WHERE order_status IN ('canceled', 'unavailable'))
SELECT lost.month, lost.order_status, count(*)::BIGINT AS orders,
       coalesce(sum(paid.v), 0)::DECIMAL(20,2) AS paid_total,
       coalesce(sum(items.v), 0)::DECIMAL(20,2) AS items_total,
       count(*) FILTER (WHERE items.order_id IS NULL)::BIGINT AS orders_without_lines
FROM lost LEFT JOIN items ON items.order_id = lost.order_id
LEFT JOIN paid ON paid.order_id = lost.order_id
GROUP BY 1, 2
"""

PAYMENT_ALLOCATION_TO_LINES_SQL = """
WITH p AS (SELECT order_id, CAST(coalesce(sum(payment_value), 0) * 100 AS HUGEINT) AS paid
           FROM order_payments GROUP BY 1),
l AS (SELECT *, CAST((coalesce(price, 0) + coalesce(freight_value, 0)) * 100 AS HUGEINT) AS v FROM order_lines),
t AS (SELECT l.*, coalesce(p.paid, 0) AS paid, sum(v) OVER o AS total, count(*) OVER o AS n
      FROM l LEFT JOIN p ON p.order_id = l.order_id WINDOW o AS (PARTITION BY l.order_id)),
x AS (SELECT *, CAST(CASE WHEN total = 0 THEN paid ELSE paid * v END AS HUGEINT) AS product,
             CAST(CASE WHEN total = 0 THEN n ELSE total END AS HUGEINT) AS whole FROM t),
y AS (SELECT *, product // whole AS share, product % whole AS cut_off FROM x),
z AS (SELECT *, paid - sum(share) OVER (PARTITION BY order_id) AS left_over,
             row_number() OVER (PARTITION BY order_id
                                ORDER BY cut_off DESC, order_item_id, product_id, seller_id) AS place
      FROM y)
SELECT order_id, order_item_id, product_id, seller_id,
       CAST((share + CASE WHEN place <= left_over THEN 1 ELSE 0 END)::DECIMAL(20,2) / 100 AS DECIMAL(20,2)) AS paid_value
FROM z
UNION ALL
SELECT order_id, NULL, NULL, NULL, CAST(paid::DECIMAL(20,2) / 100 AS DECIMAL(20,2))
FROM p WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = p.order_id)
"""
