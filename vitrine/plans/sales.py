"""Sales reports over order lines: categories, sellers, baskets and purchase patterns.

Each report takes ``(spark, source_dir)`` and returns a DataFrame.  Lines are
rolled up to the order or seller grain before joins wherever the output
allows it; distinct counts are planned by Spark as a grouping on
(group, value) first, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import (
    BRAZIL_FIXED_HOLIDAYS, is_fixed_holiday, is_weekend, iso_day_of_week, to_month_key,
)
from vitrine.functions.geography import region_case_sql
from vitrine.plans.common import (
    MERCHANTS_SQL, PRODUCT_CATEGORY_SQL, money_total, month_sql, seller_accounts,
)
from vitrine.plans.dimensions import product_attributes
from vitrine.sources.tables import SourceTables


def _products(src: SourceTables) -> DataFrame:
    return product_attributes(src.catalog_products, src.category_names)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, revenue and freight per English product category (NULL included)."""
    src = SourceTables(spark, source_dir)
    cats = _products(src).select("product_id", "category_name_en")
    lines = src.order_lines.select("order_id", "product_id", "price", "freight_value")
    return (lines.join(cats, "product_id", "left")
            .groupBy("category_name_en")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 money_total("price").alias("revenue"),
                 money_total("freight_value").alias("freight")))


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, freight, lines and orders per seller and purchase month (NULL month included)."""
    src = SourceTables(spark, source_dir)
    months = src.shop_orders.select(
        "order_id", to_month_key("order_purchase_timestamp").alias("month"))
    return (src.order_lines.select("order_id", "seller_id", "price", "freight_value")
            .join(months, "order_id", "left")
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 money_total("price").alias("revenue"),
                 money_total("freight_value").alias("freight")))


def revenue_by_month_seller_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and freight by the order's approval month and the seller's region.

    Lines are first summed per (month, seller), so the region lookup joins one
    row per seller and month instead of one per line.
    """
    src = SourceTables(spark, source_dir)
    months = src.shop_orders.select("order_id",
                                    to_month_key("order_approved_at").alias("month"))
    per_seller = (src.order_lines.select("order_id", "seller_id", "price", "freight_value")
                  .join(months, "order_id", "left")
                  .groupBy("month", "seller_id")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum("price").alias("revenue"),
                       F.sum("freight_value").alias("freight")))
    regions = seller_accounts(src.merchants).select("seller_id", "seller_region")
    return (per_seller.join(regions, "seller_id", "left")
            .groupBy("month", "seller_region")
            .agg(F.sum("lines").alias("lines"),
                 money_total("revenue").alias("revenue"),
                 money_total("freight").alias("freight")))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the largest price total, ranked (ties by seller id)."""
    src = SourceTables(spark, source_dir)
    per_seller = (src.order_lines.where(F.col("seller_id").isNotNull())
                  .groupBy("seller_id")
                  .agg(money_total("price").alias("revenue"),
                       F.count(F.lit(1)).alias("lines"),
                       F.countDistinct("order_id").alias("orders"))
                  .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").desc(), F.col("seller_id").asc()]
    top = per_seller.orderBy(*order).limit(k)
    states = seller_accounts(src.merchants).select("seller_id", "seller_state")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(states, "seller_id", "left")
            .select("rank", "seller_id", "revenue", "lines", "orders", "seller_state"))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling catalogue products of each category by units, then revenue, then id."""
    src = SourceTables(spark, source_dir)
    per_product = (src.order_lines.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("units"), money_total("price").alias("revenue")))
    cats = _products(src).select("product_id", "category_name_en")
    ranked = per_product.join(cats, "product_id", "inner").withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("category_name_en").orderBy(
                F.col("units").desc(), F.col("revenue").desc_nulls_last(),
                F.col("product_id").asc())).cast("int"))
    return (ranked.where(F.col("rank") <= k)
            .select("category_name_en", "rank", "product_id", "units", "revenue"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of lines, with mean order value and mean distinct products."""
    src = SourceTables(spark, source_dir)
    per_order = src.order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))
        .alias("value"),
        F.countDistinct("product_id").alias("products"))
    orders = src.shop_orders.select("order_id").join(per_order, "order_id", "left")
    return (orders.groupBy(F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("value").cast("double")).alias("avg_order_value"),
                 F.avg(F.coalesce("products", F.lit(0))).cast("double")
                 .alias("distinct_products_avg")))


def multi_seller_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines come from two or more sellers, with the sorted seller ids."""
    src = SourceTables(spark, source_dir)
    return (src.order_lines.groupBy("order_id")
            .agg(F.countDistinct("seller_id").alias("sellers"),
                 F.array_sort(F.collect_set("seller_id")).alias("seller_ids"),
                 F.count(F.lit(1)).alias("lines"),
                 money_total("price").alias("price_total"))
            .where(F.col("sellers") >= 2))


def _lines_with_purchase(src: SourceTables) -> DataFrame:
    orders = src.shop_orders.select("order_id", "order_purchase_timestamp")
    return src.order_lines.select("order_id", "price").join(orders, "order_id", "inner")


def holiday_weekend_revenue(spark: SparkSession, source_dir: str,
                            holidays: tuple[str, ...] = BRAZIL_FIXED_HOLIDAYS) -> DataFrame:
    """Days, orders and revenue on fixed holidays, weekends and other days, per purchase year."""
    src = SourceTables(spark, source_dir)
    ts = F.col("order_purchase_timestamp")
    day_type = (F.when(is_fixed_holiday(ts, holidays), F.lit("holiday"))
                .when(is_weekend(ts), F.lit("weekend")).otherwise(F.lit("weekday")))
    return (_lines_with_purchase(src)
            .groupBy(F.year(ts).alias("year"), day_type.alias("day_type"))
            .agg(F.countDistinct(F.to_date(ts)).alias("days"),
                 F.countDistinct("order_id").alias("orders"),
                 money_total("price").alias("revenue")))


def purchase_hour_weekday_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and revenue by ISO day of week and hour of purchase."""
    src = SourceTables(spark, source_dir)
    ts = F.col("order_purchase_timestamp")
    return (_lines_with_purchase(src)
            .groupBy(iso_day_of_week(ts).alias("day_of_week"),
                     F.hour(ts).alias("purchase_hour"))
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 money_total("price").alias("revenue")))


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered pairs of different products bought in the same order, with their order count.

    The pair set is the output itself: each order contributes the pairs of its
    own distinct products, so the work is bounded by the products per order.
    Products are made distinct per order before the self-join on ``order_id``;
    an order with very many products is one skewed join partition, which
    adaptive execution splits so its pairs are generated by several tasks.
    """
    src = SourceTables(spark, source_dir)
    items = (src.order_lines.where(F.col("product_id").isNotNull())
             .select("order_id", "product_id").distinct())
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))



# Reference SQL (DuckDB) of the reports above.
CATEGORY_REVENUE_SQL = f"""
SELECT pc.category_name_en, count(*)::BIGINT AS lines, count(DISTINCT l.order_id)::BIGINT AS orders,
       sum(l.price)::DECIMAL(20,2) AS revenue, sum(l.freight_value)::DECIMAL(20,2) AS freight
FROM order_lines l LEFT JOIN {PRODUCT_CATEGORY_SQL} pc ON pc.product_id = l.product_id
GROUP BY pc.category_name_en
"""

SELLER_MONTHLY_REVENUE_SQL = f"""
SELECT l.seller_id, {month_sql('o.order_purchase_timestamp')} AS month, count(*)::BIGINT AS lines,
       count(DISTINCT l.order_id)::BIGINT AS orders, sum(l.price)::DECIMAL(20,2) AS revenue,
       sum(l.freight_value)::DECIMAL(20,2) AS freight
FROM order_lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
"""

REVENUE_BY_MONTH_SELLER_REGION_SQL = f"""
SELECT {month_sql('o.order_approved_at')} AS month,
       CASE WHEN s.seller_id IS NULL THEN NULL ELSE {region_case_sql('s.seller_state')} END
           AS seller_region,
       count(*)::BIGINT AS lines, sum(l.price)::DECIMAL(20,2) AS revenue,
       sum(l.freight_value)::DECIMAL(20,2) AS freight
FROM order_lines l
LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN {MERCHANTS_SQL} s ON s.seller_id = l.seller_id
GROUP BY 1, 2
"""

TOP_SELLERS_BY_REVENUE_SQL = f"""
WITH agg AS (
    SELECT seller_id, sum(price)::DECIMAL(20,2) AS revenue, count(*)::BIGINT AS lines,
           count(DISTINCT order_id)::BIGINT AS orders
    FROM order_lines WHERE seller_id IS NOT NULL
    GROUP BY seller_id HAVING sum(price) IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank FROM agg)
SELECT rank::INTEGER AS rank, r.seller_id, revenue, lines, orders, s.seller_state
FROM ranked r LEFT JOIN {MERCHANTS_SQL} s ON s.seller_id = r.seller_id
WHERE rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH agg AS (
    SELECT product_id, count(*)::BIGINT AS units, sum(price)::DECIMAL(20,2) AS revenue
    FROM order_lines GROUP BY product_id),
ranked AS (
    SELECT pc.category_name_en, agg.*,
           row_number() OVER (PARTITION BY pc.category_name_en
                              ORDER BY units DESC, revenue DESC NULLS LAST, agg.product_id) AS rank
    FROM agg JOIN {PRODUCT_CATEGORY_SQL} pc ON pc.product_id = agg.product_id)
SELECT category_name_en, rank::INTEGER AS rank, product_id, units, revenue
FROM ranked WHERE rank <= 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per AS (
    SELECT o.order_id, count(l.order_id) AS item_count,
           CASE WHEN count(l.order_id) > 0
                THEN sum(coalesce(l.price, 0) + coalesce(l.freight_value, 0)) END AS value,
           count(DISTINCT l.product_id) AS products
    FROM shop_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
    GROUP BY o.order_id)
SELECT item_count::BIGINT AS item_count, count(*)::BIGINT AS orders,
       avg(value)::DOUBLE AS avg_order_value, avg(products)::DOUBLE AS distinct_products_avg
FROM per GROUP BY item_count
"""

MULTI_SELLER_ORDERS_SQL = """
SELECT order_id, count(DISTINCT seller_id)::BIGINT AS sellers,
       list_sort(list_distinct(list(seller_id))) AS seller_ids, count(*)::BIGINT AS lines,
       sum(price)::DECIMAL(20,2) AS price_total
FROM order_lines GROUP BY order_id HAVING count(DISTINCT seller_id) >= 2
"""

_HOLIDAY_LIST = ", ".join(f"'{h}'" for h in BRAZIL_FIXED_HOLIDAYS)

HOLIDAY_WEEKEND_REVENUE_SQL = f"""
SELECT year(o.order_purchase_timestamp)::INTEGER AS year,
       CASE WHEN strftime(o.order_purchase_timestamp, '%m-%d') IN ({_HOLIDAY_LIST}) THEN 'holiday'
            WHEN isodow(o.order_purchase_timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END
           AS day_type,
       count(DISTINCT CAST(o.order_purchase_timestamp AS DATE))::BIGINT AS days,
       count(DISTINCT l.order_id)::BIGINT AS orders, sum(l.price)::DECIMAL(20,2) AS revenue
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
"""

PURCHASE_HOUR_WEEKDAY_PATTERN_SQL = """
SELECT isodow(o.order_purchase_timestamp)::INTEGER AS day_of_week,
       hour(o.order_purchase_timestamp)::INTEGER AS purchase_hour,
       count(DISTINCT l.order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       sum(l.price)::DECIMAL(20,2) AS revenue
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
"""

PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH s AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders
FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""
