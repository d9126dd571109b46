"""Fact builders: sales, payments, deliveries and reviews.

Facts keep every row of their grain and resolve dimension keys with left
joins, so a missing member gives a NULL key rather than a lost row.  Order
level attributes (approval and purchase times, the customer) come from one
order context, joined once on ``order_id``.  Payments stay a separate fact:
joining them to order lines would repeat each payment once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import to_date_key
from vitrine.functions.codes import (
    has_comment, is_negative_review, review_score_label,
)
from vitrine.functions.durations import delay_days, elapsed_days, elapsed_hours, is_late
from vitrine.operators.keys import add_surrogate_key
from vitrine.plans.cleansing import REVIEW_CLEANSE_LATEST_SQL
from vitrine.operators.lookups import lookup, lookup_key
from vitrine.operators.skew import hot_keys, salted_lookup

DELIVERED = "delivered"


def current_rows(dim: DataFrame) -> DataFrame:
    """Current versions of a versioned dimension."""
    return dim.where(F.col("is_current"))


def order_context(orders: DataFrame, order_keys: DataFrame, columns: list[str]) -> DataFrame:
    """Order columns plus ``order_key`` and ``customer_key`` (from ``order_keys``, e.g. the
    order dimension)."""
    return lookup(orders.select("order_id", *columns), order_keys, "order_id",
                  ["order_key", "customer_key"])


def sale_order_context(orders: DataFrame, order_keys: DataFrame) -> DataFrame:
    """The order-level columns of a sales row, one row per order."""
    return order_context(orders, order_keys,
                         ["customer_id", "order_approved_at", "order_purchase_timestamp"])


def sale_rows(order_lines: DataFrame, ctx: DataFrame, seller_keys: DataFrame,
              product_keys: DataFrame, hot_sellers: list | None = None) -> DataFrame:
    """Sales rows of ``order_lines``, with the surrogate key if they have one (see ``build_fact_sale``).

    Sellers in ``hot_sellers`` (e.g. from ``operators.skew.hot_keys``) are
    spread over several tasks in the seller lookup.
    """
    numbered = [c for c in ("sale_sk",) if c in order_lines.columns]
    f = order_lines.join(ctx, "order_id", "left")
    if hot_sellers:
        f = salted_lookup(f, seller_keys.select("seller_id", "seller_key"), "seller_id",
                          ["order_id", "order_item_id"], hot=hot_sellers)
    else:
        f = lookup_key(f, seller_keys, "seller_id", "seller_key")
    f = lookup_key(f, product_keys, "product_id", "product_key")
    f = f.select(
        *numbered, to_date_key("order_approved_at").alias("sale_date_key"),
        "customer_key", "seller_key", "product_key", "order_key", "order_id", "order_item_id",
        "price", "freight_value",
        F.hour("order_purchase_timestamp").alias("purchase_hour"),
        "seller_id", "product_id", "customer_id",
    )
    return f


def build_fact_sale(order_lines: DataFrame, orders: DataFrame, seller_keys: DataFrame,
                    product_keys: DataFrame, order_keys: DataFrame,
                    hot_sellers: list | None = None) -> DataFrame:
    """One row per order line, whatever the order status.

    The date key comes from the order's approval time, the hour from its
    purchase time.  ``*_keys`` map natural keys to surrogate keys (current
    seller versions only); customer and order keys come per order, as in the
    order dimension, whose customer key is that of the customer dimension.
    Sellers holding a large share of the lines are split over several tasks.
    """
    # Numbered before the joins, so that counting the lines doesn't run them.
    numbered = add_surrogate_key(order_lines, "sale_sk", ["order_id", "order_item_id"])
    return sale_rows(numbered, sale_order_context(orders, order_keys), seller_keys, product_keys,
                     hot_keys(order_lines, "seller_id") if hot_sellers is None else hot_sellers)


def build_fact_payment(payments: DataFrame, orders: DataFrame, payment_type_keys: DataFrame,
                       order_keys: DataFrame) -> DataFrame:
    """One row per payment line, with the order's approval date key."""
    ctx = order_context(orders, order_keys, ["order_approved_at"])
    f = add_surrogate_key(payments, "payment_sk", ["order_id", "payment_sequential"])
    f = lookup_key(f.join(ctx, "order_id", "left"), payment_type_keys, "payment_type", "payment_type_key")
    return f.select(
        "payment_sk",
        to_date_key("order_approved_at").alias("payment_date_key"),
        "payment_type_key", "order_key", "order_id", "payment_sequential",
        "payment_installments", "payment_value", "payment_type",
    )


def delivery_measures(orders: DataFrame) -> DataFrame:
    """Lead-time measures of orders (all of them; callers filter the status)."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return orders.withColumns({
        "delivery_days": elapsed_days(purchase, delivered),
        "processing_days": elapsed_days(approved, carrier),
        "transit_days": elapsed_days(carrier, delivered),
        "estimated_delivery_days": elapsed_days(purchase, estimated),
        "is_late": is_late(delivered, estimated),
        "delay_days": delay_days(delivered, estimated),
    })


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered', with their lead-time measures."""
    return delivery_measures(orders.where(F.col("order_status") == DELIVERED))


def order_line_rollup(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: one seller, freight total and mean product weight over its lines.

    The mean weight runs over every (line, product row) pair, so repeated lines
    and repeated product rows count again; products are first reduced to
    per-product weight sums and counts, which keeps the join one-to-one.
    """
    weights = products.groupBy("product_id").agg(
        F.sum("product_weight_g").alias("__w_sum"),
        F.count("product_weight_g").alias("__w_n"))
    lines = order_lines.select("order_id", "order_item_id", "product_id", "seller_id",
                               "freight_value")
    return (lines.join(weights, "product_id", "left")
            .groupBy("order_id")
            .agg(F.min_by("seller_id", F.when(F.col("seller_id").isNotNull(),
                                              F.col("order_item_id"))).alias("seller_id"),
                 F.sum("freight_value").alias("freight_value"),
                 F.try_divide(F.sum("__w_sum"), F.sum("__w_n").cast("double"))
                  .alias("avg_weight_g")))


def build_fact_delivery(orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                        buyers: DataFrame, merchants: DataFrame, seller_keys: DataFrame,
                        order_keys: DataFrame, geo_keys: DataFrame,
                        hot_sellers: list | None = None) -> DataFrame:
    """Delivered orders with lead-time measures, lateness, keys, freight and mean weight.

    Zip prefixes come from the raw buyer and seller rows, so a repeated buyer
    or seller row repeats the delivery row (the warehouse checks catch it).
    """
    base = delivered_orders(orders)
    f = base.join(order_line_rollup(order_lines, products), "order_id", "left")
    f = lookup(f, order_keys, "order_id", ["order_key", "customer_key"])

    geo = geo_keys.select("zip_code_prefix", "geo_key")
    customer_side = (buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip"))
                     .join(geo.withColumnRenamed("zip_code_prefix", "zip")
                           .withColumnRenamed("geo_key", "geo_customer_key"), "zip", "left")
                     .select("customer_id", "geo_customer_key"))
    seller_side = (merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("zip"))
                   .join(geo.withColumnRenamed("zip_code_prefix", "zip")
                         .withColumnRenamed("geo_key", "geo_seller_key"), "zip", "left")
                   .select("seller_id", "geo_seller_key"))
    seller_side = lookup_key(seller_side, seller_keys, "seller_id", "seller_key")

    f = f.join(customer_side, "customer_id", "left")
    hot = hot_keys(order_lines, "seller_id") if hot_sellers is None else hot_sellers
    f = salted_lookup(f, seller_side, "seller_id", ["order_id"], hot)
    f = f.select(
        to_date_key("order_delivered_customer_date").alias("delivered_date_key"),
        to_date_key("order_approved_at").alias("approved_date_key"),
        "seller_key", "customer_key", "order_key", "geo_customer_key", "geo_seller_key",
        "order_id", "delivery_days", "processing_days", "transit_days",
        "estimated_delivery_days", "is_late", "delay_days",
        F.col("freight_value").cast("decimal(20,2)").alias("freight_value"),
        "avg_weight_g", "seller_id",
    )
    return add_surrogate_key(f, "delivery_sk", ["order_id"])


def build_fact_reviews(reviews: DataFrame, orders: DataFrame, order_keys: DataFrame) -> DataFrame:
    """One row per cleansed, scored review; reviews of unknown orders keep NULL keys."""
    r = reviews.where(F.col("review_score").isNotNull())
    r = r.join(order_context(orders, order_keys, ["customer_id"]), "order_id", "left")
    score = F.col("review_score")
    r = r.select(
        to_date_key("review_answer_timestamp").alias("review_date_key"),
        to_date_key("review_creation_date").alias("creation_date_key"),
        "customer_key", "order_key", "order_id", "review_id", "review_score",
        review_score_label(score).alias("review_score_label"),
        is_negative_review(score).alias("is_negative"),
        has_comment(F.col("review_comment_message")).alias("has_comment"),
        elapsed_hours(F.col("review_creation_date"), F.col("review_answer_timestamp"))
        .alias("answer_time_hours"),
        "customer_id",
    )
    return add_surrogate_key(r, "review_sk", ["review_id", "order_id", "review_date_key",
                                              "review_score"])


def _days_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS INTEGER)"


# Reference SQL (DuckDB) of delivered orders with their lead-time measures.
DELIVERED_ORDERS_SQL = f"""
SELECT *,
       {_days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_days,
       {_days_sql('order_approved_at', 'order_delivered_carrier_date')} AS processing_days,
       {_days_sql('order_delivered_carrier_date', 'order_delivered_customer_date')} AS transit_days,
       {_days_sql('order_purchase_timestamp', 'order_estimated_delivery_date')}
           AS estimated_delivery_days,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late,
       CASE WHEN {_days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} < 0
            THEN 0
            ELSE {_days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')}
       END AS delay_days
FROM shop_orders
WHERE order_status = 'delivered'
"""


def _date_key_sql(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


# Reference SQL (DuckDB) of the facts without surrogate keys; dimension keys
# are replaced by whether the member exists (tests check the key values).
FACT_SALE_SQL = f"""
SELECT {_date_key_sql('o.order_approved_at')} AS sale_date_key,
       coalesce(o.customer_id IN (SELECT customer_id FROM buyers), false) AS has_customer_key,
       coalesce(l.seller_id IN (SELECT seller_id FROM merchants), false) AS has_seller_key,
       coalesce(l.product_id IN (SELECT product_id FROM catalog_products), false) AS has_product_key,
       o.order_id IS NOT NULL AS has_order_key,
       l.order_id, l.order_item_id, l.price, l.freight_value,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       l.seller_id, l.product_id, o.customer_id
FROM order_lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id
"""

FACT_PAYMENT_SQL = f"""
SELECT {_date_key_sql('o.order_approved_at')} AS payment_date_key,
       p.payment_type IS NOT NULL AS has_payment_type_key, o.order_id IS NOT NULL AS has_order_key,
       p.order_id, p.payment_sequential, p.payment_installments, p.payment_value, p.payment_type
FROM order_payments p LEFT JOIN shop_orders o ON o.order_id = p.order_id
"""

FACT_DELIVERY_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
w AS (SELECT product_id, sum(product_weight_g) AS ws, count(product_weight_g) AS wn
      FROM catalog_products GROUP BY 1),
r AS (SELECT l.order_id,
             arg_min(l.seller_id, l.order_item_id) FILTER (WHERE l.seller_id IS NOT NULL)
                 AS seller_id,
             sum(l.freight_value) AS freight_value,
             sum(w.ws) / CAST(sum(w.wn) AS DOUBLE) AS avg_weight_g
      FROM order_lines l LEFT JOIN w ON w.product_id = l.product_id GROUP BY 1),
geo AS (SELECT DISTINCT geolocation_zip_code_prefix AS zip FROM geo_points
        WHERE geolocation_zip_code_prefix IS NOT NULL)
SELECT {_date_key_sql('d.order_delivered_customer_date')} AS delivered_date_key,
       {_date_key_sql('d.order_approved_at')} AS approved_date_key,
       coalesce(r.seller_id IN (SELECT seller_id FROM merchants), false) AS has_seller_key,
       coalesce(d.customer_id IN (SELECT customer_id FROM buyers), false) AS has_customer_key,
       true AS has_order_key,
       coalesce(b.customer_zip_code_prefix IN (SELECT zip FROM geo), false) AS has_geo_customer_key,
       coalesce(m.seller_zip_code_prefix IN (SELECT zip FROM geo), false) AS has_geo_seller_key,
       d.order_id, d.delivery_days, d.processing_days, d.transit_days, d.estimated_delivery_days,
       d.is_late, d.delay_days, r.freight_value::DECIMAL(20,2) AS freight_value, r.avg_weight_g,
       r.seller_id
FROM d LEFT JOIN r ON r.order_id = d.order_id
LEFT JOIN buyers b ON b.customer_id = d.customer_id
LEFT JOIN merchants m ON m.seller_id = r.seller_id
"""

FACT_REVIEWS_SQL = f"""
WITH rl AS ({REVIEW_CLEANSE_LATEST_SQL})
SELECT {_date_key_sql('rl.review_answer_timestamp')} AS review_date_key,
       {_date_key_sql('rl.review_creation_date')} AS creation_date_key,
       coalesce(o.customer_id IN (SELECT customer_id FROM buyers), false) AS has_customer_key,
       o.order_id IS NOT NULL AS has_order_key,
       rl.order_id, rl.review_id, rl.review_score,
       CASE WHEN rl.review_score IN (1, 2) THEN 'Poor' WHEN rl.review_score = 3 THEN 'Average'
            WHEN rl.review_score = 4 THEN 'Good' WHEN rl.review_score = 5 THEN 'Excellent' END
           AS review_score_label,
       rl.review_score <= 2 AS is_negative, rl.review_comment_message IS NOT NULL AS has_comment,
       (epoch_us(rl.review_answer_timestamp) - epoch_us(rl.review_creation_date)) / 3600000000.0
           AS answer_time_hours,
       o.customer_id
FROM rl LEFT JOIN shop_orders o ON o.order_id = rl.order_id
"""
