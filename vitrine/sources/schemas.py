"""Declared schemas of the nine source tables and their keys.

Schemas are declared, never inferred: every reader passes them explicitly so
a file that drifts fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "merchants": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "review_lines": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
}

# Schema of the typed (cleansed) reviews.
REVIEW_SCHEMA = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS))

# Declared primary keys and further required (NOT NULL) columns per source table.
PRIMARY_KEYS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "buyers": (("customer_id",), ("customer_unique_id",)),
    "merchants": (("seller_id",), ()),
    "catalog_products": (("product_id",), ()),
    "category_names": (("product_category_name",), ()),
    "shop_orders": (("order_id",), ("customer_id",)),
    "order_lines": (("order_id", "order_item_id"), ()),
    "order_payments": (("order_id", "payment_sequential"), ()),
}

# Declared (unenforced) foreign keys: child table, column, parent table, column.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("catalog_products", "product_category_name", "category_names", "product_category_name"),
    ("buyers", "customer_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    ("merchants", "seller_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
)

# Staging names of the source tables.
STAGING_NAMES = {
    "shop_orders": "stg_orders",
    "order_lines": "stg_items",
    "buyers": "stg_customers",
    "merchants": "stg_sellers",
    "catalog_products": "stg_products",
    "order_payments": "stg_payments",
    "review_lines": "stg_reviews",
    "geo_points": "stg_geo",
    "category_names": "stg_categories",
}
