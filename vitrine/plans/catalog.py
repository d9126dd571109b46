"""Catalogue reports: price quantiles, freight share by size, untranslated
categories, and seller onboarding cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.calendar import to_month_key
from vitrine.functions.geography import region_case_sql
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.skew import hot_keys, salted_lookup
from vitrine.plans.common import (
    MERCHANTS_SQL, PRODUCT_CATEGORY_SQL, money_total, month_sql, zero_money,
)
from vitrine.plans.dimensions import product_attributes, seller_attributes
from vitrine.sources.tables import SourceTables

QUANTILE_ACCURACY = 10_000


def approx_price_quantiles_by_category(spark: SparkSession, source_dir: str,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate price quartiles per English category."""
    src = SourceTables(spark, source_dir)
    cats = product_attributes(src.catalog_products, src.category_names).select(
        "product_id", "category_name_en")
    lines = src.order_lines.where(F.col("price").isNotNull()).select("product_id", "price")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = (lines.join(cats, "product_id", "left").groupBy("category_name_en")
           .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q")))
    return agg.select("category_name_en", "lines",
                      *[F.col("__q")[i].cast("decimal(10,2)").alias(n)
                        for i, n in enumerate(("p25", "p50", "p75"))])


def freight_share_by_size_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price and mean product weight per product size bucket."""
    src = SourceTables(spark, source_dir)
    products = product_attributes(src.catalog_products, src.category_names).select(
        "product_id", "size_bucket", "weight_g")
    lines = (src.order_lines.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
             .select("product_id", "price", "freight_value"))
    agg = (lines.join(products, "product_id", "left").groupBy("size_bucket")
           .agg(F.count(F.lit(1)).alias("lines"),
                money_total("price").alias("price_total"),
                money_total("freight_value").alias("freight_total"),
                F.avg("weight_g").alias("avg_weight_g")))
    return agg.select("size_bucket", "lines", "price_total", "freight_total",
                      F.try_divide(F.col("freight_total").cast("double") * 100.0,
                                   F.col("price_total").cast("double")).alias("freight_pct"),
                      "avg_weight_g")


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names the translation lookup leaves untranslated, with products and lines."""
    src = SourceTables(spark, source_dir)
    names = src.category_names.select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("english"),
        F.lit(True).alias("__listed")).dropDuplicates(["category_name"])
    products = (dedup_by_key(src.catalog_products.select(
                    "product_id", F.col("product_category_name").alias("category_name")),
                    ["product_id"])
                .where(F.col("category_name").isNotNull())
                .join(names, "category_name", "left")
                .where(F.col("__listed").isNull() | F.col("english").isNull())
                .withColumn("reason", F.when(F.col("__listed").isNull(), F.lit("missing"))
                            .otherwise(F.lit("null_english"))))
    lines = src.order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("__lines"))
    return (products.join(lines, "product_id", "left")
            .groupBy("category_name", "reason")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.coalesce(F.sum("__lines"), F.lit(0)).cast("bigint").alias("lines")))


def seller_onboarding_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers by first-sale month and region, with orders and revenue of that first month."""
    src = SourceTables(spark, source_dir)
    sellers = (seller_attributes(src.merchants, src.order_lines, src.shop_orders)
               .select("seller_id", "region",
                       to_month_key("first_order_date").alias("first_month")))
    months = src.shop_orders.select("order_id",
                                    to_month_key("order_purchase_timestamp").alias("month"))
    lines = src.order_lines.select("order_id", "order_item_id", "seller_id", "price")
    hot = hot_keys(lines, "seller_id")
    first_month_sales = (salted_lookup(lines.join(months, "order_id", "inner"), sellers,
                                       "seller_id", ["order_id", "order_item_id"], hot,
                                       how="inner")
                         .where(F.col("month") == F.col("first_month"))
                         .groupBy("first_month", "region")
                         .agg(F.countDistinct("seller_id", "order_id").alias("first_month_orders"),
                              money_total("price").alias("first_month_revenue")))
    counts = sellers.groupBy("first_month", "region").agg(F.count(F.lit(1)).alias("sellers"))
    return (counts.join(first_month_sales, ["first_month", "region"], "left")
            .select("first_month", "region", "sellers",
                    F.coalesce("first_month_orders", F.lit(0)).cast("bigint")
                    .alias("first_month_orders"),
                    F.coalesce("first_month_revenue", zero_money())
                    .alias("first_month_revenue")))


# Reference SQL (DuckDB) of the reports above.
FREIGHT_SHARE_BY_SIZE_BUCKET_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) product_id, product_weight_g AS w,
                  product_length_cm * product_height_cm * product_width_cm AS v
           FROM catalog_products),
pb AS (SELECT product_id, w,
              CASE WHEN v IS NULL OR isnan(v) THEN 'Unknown' WHEN v < 1000 THEN 'Small'
                   WHEN v < 10000 THEN 'Medium' WHEN v < 50000 THEN 'Large' ELSE 'XLarge' END AS b
       FROM p)
SELECT pb.b AS size_bucket, count(*)::BIGINT AS lines, sum(l.price)::DECIMAL(20,2) AS price_total,
       sum(l.freight_value)::DECIMAL(20,2) AS freight_total,
       CASE WHEN sum(l.price) = 0 THEN NULL
            ELSE 100.0 * CAST(sum(l.freight_value) AS DOUBLE) / CAST(sum(l.price) AS DOUBLE)
       END AS freight_pct,
       avg(pb.w) AS avg_weight_g
FROM order_lines l LEFT JOIN pb ON pb.product_id = l.product_id
WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL
GROUP BY 1
"""

UNTRANSLATED_CATEGORIES_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) product_id, product_category_name FROM catalog_products),
u AS (SELECT p.product_id, p.product_category_name AS category_name,
             CASE WHEN c.product_category_name IS NULL THEN 'missing' ELSE 'null_english' END
                 AS reason
      FROM p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
      WHERE p.product_category_name IS NOT NULL
        AND (c.product_category_name IS NULL OR c.product_category_name_english IS NULL)),
l AS (SELECT product_id, count(*) AS n FROM order_lines GROUP BY 1)
SELECT category_name, reason, count(DISTINCT u.product_id)::BIGINT AS products,
       coalesce(sum(l.n), 0)::BIGINT AS lines
FROM u LEFT JOIN l ON l.product_id = u.product_id
GROUP BY 1, 2
"""

SELLER_ONBOARDING_COHORTS_SQL = f"""
WITH first AS (SELECT l.seller_id, CAST(min(o.order_purchase_timestamp) AS DATE) AS fd
               FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id GROUP BY 1),
sel AS (SELECT s.seller_id, {region_case_sql('s.seller_state')} AS region,
               {month_sql('f.fd')} AS first_month
        FROM {MERCHANTS_SQL} s LEFT JOIN first f ON f.seller_id = s.seller_id),
sales AS (SELECT sel.first_month, sel.region,
                 count(DISTINCT (l.seller_id, l.order_id)) AS orders, sum(l.price) AS rev
          FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
          JOIN sel ON sel.seller_id = l.seller_id
          WHERE {month_sql('o.order_purchase_timestamp')} = sel.first_month
          GROUP BY 1, 2),
cnt AS (SELECT first_month, region, count(*) AS sellers FROM sel GROUP BY 1, 2)
SELECT cnt.first_month, cnt.region, sellers::BIGINT AS sellers,
       coalesce(orders, 0)::BIGINT AS first_month_orders,
       coalesce(rev, 0)::DECIMAL(20,2) AS first_month_revenue
FROM cnt LEFT JOIN sales ON sales.first_month = cnt.first_month AND sales.region = cnt.region
"""

# Exact price lists per category; the report's quartiles are approximate.
APPROX_PRICE_QUANTILES_EXACT_SQL = f"""
SELECT pc.category_name_en, l.price
FROM order_lines l LEFT JOIN {PRODUCT_CATEGORY_SQL} pc ON pc.product_id = l.product_id
WHERE l.price IS NOT NULL
"""
