"""Shared roll-ups for the reports: per-order totals and per-account attributes.

Reports aggregate each child table to the order (or account) grain before
joining it to anything else, so one order's payments are never repeated per
line, and a hot seller or product is collapsed by map-side partial
aggregation before any shuffle on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.geography import state_to_region
from vitrine.operators.dedup import dedup_by_key

MONEY_TOTAL = "decimal(20,2)"


def zero_money() -> F.Column:
    return F.lit(0).cast(MONEY_TOTAL)


def money_total(c: F.Column | str) -> F.Column:
    """A sum of money as ``decimal(20,2)``."""
    return F.sum(c).cast(MONEY_TOTAL)


def line_value(price: str = "price", freight: str = "freight_value") -> F.Column:
    """price + freight of a line, a NULL term counting as 0."""
    return F.coalesce(F.col(price), F.lit(0)) + F.coalesce(F.col(freight), F.lit(0))


def buyer_accounts(buyers: DataFrame) -> DataFrame:
    """One row per customer_id: person, zip, state upper-cased and region."""
    b = dedup_by_key(buyers, ["customer_id"])
    return b.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("customer_zip"),
        F.upper("customer_state").alias("customer_state"),
        state_to_region(F.col("customer_state")).alias("customer_region"),
    )


def seller_accounts(merchants: DataFrame) -> DataFrame:
    """One row per seller_id: zip, state as given and region."""
    m = dedup_by_key(merchants, ["seller_id"])
    return m.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("seller_zip"),
        F.col("seller_state").alias("seller_state"),
        state_to_region(F.col("seller_state")).alias("seller_region"),
    )


def order_line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order id of the lines: line count, price + freight total, price and freight sums,
    distinct products and distinct sellers."""
    return order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_total(line_value()).alias("items_total"),
        money_total("price").alias("price_total"),
        money_total("freight_value").alias("freight_total"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.countDistinct("seller_id").alias("sellers"),
    )


def order_paid_totals(payments: DataFrame) -> DataFrame:
    """Per order id of the payments: payment rows and paid total."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        money_total("payment_value").alias("paid_total"),
    )


def order_review_totals(reviews: DataFrame) -> DataFrame:
    """Per order id of the reviews: review count and score sum."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_sum"),
    )


# DuckDB SQL views shared by the reference SQL of the reports: one row per
# account or product (repeated source rows collapse) and the English category.
BUYERS_SQL = "(SELECT DISTINCT ON (customer_id) * FROM buyers)"
MERCHANTS_SQL = "(SELECT DISTINCT ON (seller_id) * FROM merchants)"
PRODUCT_CATEGORY_SQL = """(
    SELECT p.product_id,
           coalesce(c.product_category_name_english, p.product_category_name) AS category_name_en
    FROM (SELECT DISTINCT ON (product_id) * FROM catalog_products) p
    LEFT JOIN category_names c ON c.product_category_name = p.product_category_name)"""


def month_sql(ts: str) -> str:
    return f"CAST(year({ts}) * 100 + month({ts}) AS INTEGER)"
