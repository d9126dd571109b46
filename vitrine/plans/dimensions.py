"""Dimension builders: calendar, customer, seller, product, geolocation,
payment type, order status and the order bridge.

Each builder takes DataFrames and returns a DataFrame; none does I/O.  Keys are
gap-free 1..N numbered in natural-key order (see ``operators.keys``), so two
builds over equal input give equal keys and facts built in the same run can
look keys up by natural key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.calendar import (
    BRAZIL_FIXED_HOLIDAYS, CALENDAR_END, CALENDAR_START, is_fixed_holiday, is_weekend,
    iso_day_of_week, to_date_key,
)
from vitrine.functions.codes import (
    ORDER_STATUS_DESCRIPTIONS, PAYMENT_TYPE_DESCRIPTIONS, describe_code, is_success_status,
    is_terminal_status, product_volume, size_bucket,
)
from vitrine.functions.geography import region_case_sql, state_to_region
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.keys import add_surrogate_key
from vitrine.operators.lookups import attach_aggregate, lookup_key

# First day of the single open version of every seller.
SELLER_VERSION_START = dt.date(2016, 1, 1)


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                   holidays: tuple[str, ...] = BRAZIL_FIXED_HOLIDAYS) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        d,
        to_date_key(d).alias("date_key"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        is_weekend(d).alias("is_weekend"),
        is_fixed_holiday(d, holidays).alias("is_holiday_brazil"),
    )


def build_dim_customer(buyers: DataFrame) -> DataFrame:
    """One row per customer account id, with a lower-cased city; no region or geo key."""
    d = dedup_by_key(buyers, ["customer_id"]).select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.lower("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )
    return add_surrogate_key(d, "customer_key", ["customer_id"])


def seller_first_order_dates(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Date of each seller's earliest purchase among the orders of its lines, any status."""
    return (order_lines.select("order_id", "seller_id")
            .join(shop_orders.select("order_id", "order_purchase_timestamp"), "order_id")
            .groupBy("seller_id")
            .agg(F.min("order_purchase_timestamp").cast("date").alias("first_order_date")))


def seller_attributes(merchants: DataFrame, order_lines: DataFrame,
                      shop_orders: DataFrame,
                      version_start: dt.date = SELLER_VERSION_START) -> DataFrame:
    """One row per seller with region, first order date and one open version (no key)."""
    d = dedup_by_key(merchants, ["seller_id"]).select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.lower("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
        state_to_region(F.col("seller_state")).alias("region"),
    )
    d = d.join(seller_first_order_dates(order_lines, shop_orders), "seller_id", "left")
    d = d.select(
        "seller_id", "zip_code_prefix", "city", "state", "region", "first_order_date",
        F.lit(version_start).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return d


def build_dim_seller(merchants: DataFrame, order_lines: DataFrame,
                     shop_orders: DataFrame,
                     version_start: dt.date = SELLER_VERSION_START) -> DataFrame:
    """The seller dimension: ``seller_attributes`` with a surrogate key."""
    d = seller_attributes(merchants, order_lines, shop_orders, version_start)
    return add_surrogate_key(d, "seller_key", ["seller_id"])


def product_attributes(products: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """One row per product with both category names, measures, volume and size bucket.

    ``categories`` is the translation lookup; without it the English name
    falls back to the Portuguese one for every product.
    """
    p = dedup_by_key(products, ["product_id"]).select(
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )
    if categories is not None:
        names = dedup_by_key(categories.select(
            F.col("product_category_name").alias("category_name_pt"),
            F.col("product_category_name_english").alias("__english")), ["category_name_pt"])
        p = p.join(names, "category_name_pt", "left")
        english = F.coalesce(F.col("__english"), F.col("category_name_pt"))
    else:
        english = F.col("category_name_pt")
    volume = product_volume(F.col("length_cm"), F.col("height_cm"), F.col("width_cm"))
    return p.select(
        "product_id", "category_name_pt", "name_length", "description_length", "photos_qty",
        "weight_g", "length_cm", "height_cm", "width_cm",
        english.alias("category_name_en"),
        volume.alias("product_volume_cm3"),
        size_bucket(volume).alias("size_bucket"),
    )


def build_dim_product(products: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """The product dimension: ``product_attributes`` with a surrogate key."""
    return add_surrogate_key(product_attributes(products, categories), "product_key",
                             ["product_id"])


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude per non-NULL zip prefix, every point counting."""
    return (geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").alias("avg_lat"),
                 F.avg("geolocation_lng").alias("avg_lng")))


def build_dim_geolocation(geo: DataFrame) -> DataFrame:
    """Per zip prefix: mean coordinates, most frequent city (lower-cased), greatest state, region."""
    g = (geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
         .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
         .agg(F.avg("geolocation_lat").alias("avg_lat"),
              F.avg("geolocation_lng").alias("avg_lng"),
              F.mode("geolocation_city", deterministic=True).alias("__city"),
              F.max("geolocation_state").alias("state")))
    g = g.select("zip_code_prefix", "avg_lat", "avg_lng", F.lower("__city").alias("city"),
                 "state", state_to_region(F.col("state")).alias("region"))
    return add_surrogate_key(g, "geo_key", ["zip_code_prefix"])


def build_dim_paymenttype(payments: DataFrame,
                          descriptions: dict[str, str] = PAYMENT_TYPE_DESCRIPTIONS) -> DataFrame:
    """One row per observed non-NULL payment type, with its description ('' if unknown)."""
    t = (payments.select("payment_type").where(F.col("payment_type").isNotNull()).distinct()
         .withColumn("description_vn", describe_code(F.col("payment_type"), descriptions)))
    return add_surrogate_key(t, "payment_type_key", ["payment_type"])


def build_dim_orderstatus(orders: DataFrame,
                          descriptions: dict[str, str] = ORDER_STATUS_DESCRIPTIONS) -> DataFrame:
    """One row per observed non-NULL status (exact text) with lifecycle flags."""
    s = F.col("order_status")
    t = (orders.select("order_status").where(s.isNotNull()).distinct()
         .select("order_status",
                 is_terminal_status(s).alias("is_terminal"),
                 is_success_status(s).alias("is_success"),
                 describe_code(s, descriptions).alias("description_vn")))
    return add_surrogate_key(t, "status_key", ["order_status"])


def build_dim_order(orders: DataFrame, customer_keys: DataFrame, status_keys: DataFrame,
                    order_lines: DataFrame) -> DataFrame:
    """Every order row with customer and status keys, three date keys and its line count.

    ``customer_keys`` and ``status_keys`` map natural keys to the keys of the
    customer and status dimensions (the dimensions themselves will do).
    ``item_count`` is NULL, not 0, for an order without lines.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_approved_at", "order_estimated_delivery_date")
    o = lookup_key(o, customer_keys, "customer_id", "customer_key")
    o = lookup_key(o, status_keys.withColumnRenamed("status_key", "order_status_key"),
                   "order_status", "order_status_key")
    o = attach_aggregate(o, order_lines, "order_id", [F.count(F.lit(1)).alias("item_count")])
    o = o.select(
        "order_id", "customer_key", "order_status_key",
        to_date_key("order_purchase_timestamp").alias("purchase_date_key"),
        to_date_key("order_approved_at").alias("approved_date_key"),
        to_date_key("order_estimated_delivery_date").alias("estimated_delivery_key"),
        "item_count",
    )
    return add_surrogate_key(o, "order_key", ["order_id"])


# Reference SQL (DuckDB) of the dimensions without their surrogate keys (the
# assignment of keys is free; tests check them separately).
def _describe_sql(col: str, descriptions: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in descriptions.items())
    return f"CASE {whens} ELSE '' END"


def _date_key_sql(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


DIM_CUSTOMER_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       lower(customer_city) AS city, customer_state AS state
FROM (SELECT DISTINCT ON (customer_id) * FROM buyers)
"""

DIM_SELLER_SQL = f"""
WITH first AS (SELECT l.seller_id, CAST(min(o.order_purchase_timestamp) AS DATE) AS first_order_date
               FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id GROUP BY 1)
SELECT s.seller_id, s.seller_zip_code_prefix AS zip_code_prefix, lower(s.seller_city) AS city,
       s.seller_state AS state, {region_case_sql('s.seller_state')} AS region,
       f.first_order_date, DATE '2016-01-01' AS start_date, CAST(NULL AS DATE) AS end_date,
       true AS is_current
FROM (SELECT DISTINCT ON (seller_id) * FROM merchants) s
LEFT JOIN first f ON f.seller_id = s.seller_id
"""

DIM_PRODUCT_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) * FROM catalog_products),
v AS (SELECT p.*, c.product_category_name_english AS en,
             product_length_cm * product_height_cm * product_width_cm AS vol
      FROM p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name)
SELECT product_id, product_category_name AS category_name_pt, product_name_lenght AS name_length,
       product_description_lenght AS description_length, product_photos_qty AS photos_qty,
       product_weight_g AS weight_g, product_length_cm AS length_cm,
       product_height_cm AS height_cm, product_width_cm AS width_cm,
       coalesce(en, product_category_name) AS category_name_en, vol AS product_volume_cm3,
       CASE WHEN vol IS NULL OR isnan(vol) THEN 'Unknown' WHEN vol < 1000 THEN 'Small'
            WHEN vol < 10000 THEN 'Medium' WHEN vol < 50000 THEN 'Large' ELSE 'XLarge' END
           AS size_bucket
FROM v
"""

DIM_GEOLOCATION_SQL = f"""
WITH g AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS avg_lat,
           avg(geolocation_lng) AS avg_lng,
           mode() WITHIN GROUP (ORDER BY geolocation_city) AS city,
           max(geolocation_state) AS state
    FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)
SELECT zip_code_prefix, avg_lat, avg_lng, lower(city) AS city, state,
       {region_case_sql('state')} AS region
FROM g
"""

DIM_PAYMENTTYPE_SQL = f"""
SELECT payment_type, {_describe_sql('payment_type', PAYMENT_TYPE_DESCRIPTIONS)} AS description_vn
FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type IS NOT NULL)
"""

DIM_ORDERSTATUS_SQL = f"""
SELECT order_status,
       order_status IN ('delivered', 'unavailable', 'canceled') AS is_terminal,
       order_status = 'delivered' AS is_success,
       {_describe_sql('order_status', ORDER_STATUS_DESCRIPTIONS)} AS description_vn
FROM (SELECT DISTINCT order_status FROM shop_orders WHERE order_status IS NOT NULL)
"""

# Keys replaced by whether a member exists.
DIM_ORDER_SQL = f"""
WITH n AS (SELECT order_id, count(*) AS item_count FROM order_lines GROUP BY 1)
SELECT o.order_id,
       coalesce(o.customer_id IN (SELECT customer_id FROM buyers), false) AS has_customer_key,
       o.order_status IS NOT NULL AS has_order_status_key,
       {_date_key_sql('o.order_purchase_timestamp')} AS purchase_date_key,
       {_date_key_sql('o.order_approved_at')} AS approved_date_key,
       {_date_key_sql('o.order_estimated_delivery_date')} AS estimated_delivery_key,
       n.item_count::BIGINT AS item_count
FROM shop_orders o LEFT JOIN n ON n.order_id = o.order_id
"""
