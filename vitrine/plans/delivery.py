"""Delivery reports: lead times, lateness and distances of delivered orders.

Measures are those of the delivery fact (``facts.delivery_measures``): whole
24-hour periods rounded down, lateness by full timestamp.  Orders count as
delivered when their status is exactly 'delivered'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import CALENDAR_END, CALENDAR_START, to_month_key
from vitrine.functions.durations import elapsed_hours
from vitrine.functions.geography import haversine_km, region_case_sql
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.skew import hot_keys, salted_lookup
from vitrine.plans.cleansing import REVIEW_CLEANSE_LATEST_SQL, clean_reviews_latest
from vitrine.plans.common import (
    BUYERS_SQL, MERCHANTS_SQL, buyer_accounts, month_sql, order_review_totals, seller_accounts,
)
from vitrine.plans.dimensions import build_dim_date, zip_centroids
from vitrine.plans.facts import DELIVERED, DELIVERED_ORDERS_SQL, delivered_orders
from vitrine.sources.tables import SourceTables

# Relative error of the approximate percentiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DISTANCE_BAND_KM = 100


def _delivered_with_state(src: SourceTables) -> DataFrame:
    states = buyer_accounts(src.buyers).select("customer_id", "customer_state")
    return delivered_orders(src.shop_orders).join(states, "customer_id", "left")


def _pct(flag: F.Column) -> F.Column:
    return F.avg(flag.cast("double")) * 100.0


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per customer state."""
    src = SourceTables(spark, source_dir)
    rows = _delivered_with_state(src).where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return agg.select("customer_state", "orders",
                      *[F.col("__q")[i].cast("int").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, late share, mean delivery days and mean delay per customer state."""
    src = SourceTables(spark, source_dir)
    rows = (_delivered_with_state(src)
            .where(F.col("order_delivered_customer_date").isNotNull()))
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(F.col("is_late"), 1)).alias("late_orders"),
                 _pct(F.col("is_late")).alias("late_pct"),
                 F.avg("delivery_days").alias("avg_delivery_days"),
                 F.avg("delay_days").alias("avg_delay_days")))


def estimate_accuracy_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean promised and actual days, their margin and the late share per purchase month."""
    src = SourceTables(spark, source_dir)
    rows = (delivered_orders(src.shop_orders)
            .where(F.col("order_delivered_customer_date").isNotNull()))
    return (rows.groupBy(to_month_key("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("estimated_delivery_days").alias("avg_estimated_days"),
                 F.avg("delivery_days").alias("avg_delivery_days"),
                 F.avg(F.col("estimated_delivery_days") - F.col("delivery_days"))
                 .alias("avg_margin_days"),
                 _pct(F.col("is_late")).alias("late_pct")))


def late_delivery_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered order that arrived after its estimate, with delay and seller count."""
    src = SourceTables(spark, source_dir)
    sellers = src.order_lines.groupBy("order_id").agg(
        F.countDistinct("seller_id").alias("sellers"))
    states = dedup_by_key(src.buyers.select("customer_id", "customer_state"), ["customer_id"])
    late = (delivered_orders(src.shop_orders).where(F.col("is_late"))
            .join(states, "customer_id", "left"))
    return (late.join(sellers, "order_id", "left")
            .select("order_id", "customer_id", "customer_state",
                    F.col("order_purchase_timestamp").alias("purchased"),
                    F.col("order_delivered_customer_date").alias("delivered"),
                    F.col("order_estimated_delivery_date").alias("estimated"),
                    "delay_days",
                    F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers")))


def daily_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase day and exact status, with how many reached each lifecycle step."""
    src = SourceTables(spark, source_dir)
    return (src.shop_orders
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"),
                     "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_approved_at").alias("approved"),
                 F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
                 F.count("order_delivered_customer_date").alias("delivered_to_customer")))


def seller_delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered orders, late orders, mean processing days and review score.

    An order counts for every distinct seller of its lines.  Reviews are summed
    per order first, so each review counts once per seller of its order.
    """
    src = SourceTables(spark, source_dir)
    pairs = (src.order_lines.where(F.col("seller_id").isNotNull())
             .select("order_id", "seller_id").distinct())
    orders = delivered_orders(src.shop_orders).select("order_id", "is_late", "processing_days")
    reviews = order_review_totals(clean_reviews_latest(src.review_lines))
    rows = pairs.join(orders, "order_id", "inner").join(reviews, "order_id", "left")
    return (rows.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(F.col("is_late"), 1)).alias("late_orders"),
                 F.avg("processing_days").alias("avg_processing_days"),
                 F.count("reviews").alias("reviewed_orders"),
                 F.try_divide(F.sum("score_sum").cast("double"),
                              F.sum("reviews").cast("double")).alias("avg_review_score")))


def seller_customer_distance(spark: SparkSession, source_dir: str,
                             band_km: int = DISTANCE_BAND_KM) -> DataFrame:
    """Great-circle distance bands between seller and customer zip centroids of
    delivered single-seller orders, against delivery days and lateness."""
    src = SourceTables(spark, source_dir)
    single = (src.order_lines.groupBy("order_id")
              .agg(F.countDistinct("seller_id").alias("__n"), F.min("seller_id").alias("seller_id"))
              .where(F.col("__n") == 1).drop("__n"))
    geo = zip_centroids(src.geo_points)
    cgeo = geo.select(F.col("zip_code_prefix").alias("customer_zip"),
                      F.col("avg_lat").alias("c_lat"), F.col("avg_lng").alias("c_lng"))
    sgeo = geo.select(F.col("zip_code_prefix").alias("seller_zip"),
                      F.col("avg_lat").alias("s_lat"), F.col("avg_lng").alias("s_lng"))
    customers = buyer_accounts(src.buyers).select("customer_id", "customer_zip").join(
        cgeo, "customer_zip", "inner")
    sellers = seller_accounts(src.merchants).select("seller_id", "seller_zip").join(
        sgeo, "seller_zip", "inner")
    rows = (delivered_orders(src.shop_orders)
            .select("order_id", "customer_id", "delivery_days", "is_late")
            .join(single, "order_id", "inner")
            .join(customers, "customer_id", "inner"))
    hot = hot_keys(src.order_lines, "seller_id")
    rows = (salted_lookup(rows, sellers, "seller_id", ["order_id"], hot, how="inner")
            .where(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()
                   & F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull())
            .withColumn("distance_km", haversine_km(F.col("s_lat"), F.col("s_lng"),
                                                    F.col("c_lat"), F.col("c_lng"))))
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    return (rows.groupBy(band.alias("distance_band_km"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.avg("distance_km").alias("avg_distance_km"),
                 F.avg("delivery_days").alias("avg_delivery_days"),
                 _pct(F.col("is_late")).alias("late_pct")))


def region_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines, orders, freight and mean transit days from seller to customer region.

    Lines are summed per (order, seller region) first, so each order counts
    once per group in the transit-day mean.
    """
    src = SourceTables(spark, source_dir)
    regions = seller_accounts(src.merchants).select("seller_id", "seller_region")
    orders = (delivered_orders(src.shop_orders).select("order_id", "customer_id", "transit_days")
              .join(buyer_accounts(src.buyers).select("customer_id", "customer_region"),
                    "customer_id", "left"))
    per_seller = (src.order_lines.groupBy("order_id", "seller_id")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum("freight_value").alias("freight")))
    hot = hot_keys(src.order_lines, "seller_id")
    per_order = (salted_lookup(per_seller, regions, "seller_id", ["order_id"], hot)
                 .withColumn("seller_region", F.coalesce("seller_region", F.lit("Unknown")))
                 .groupBy("order_id", "seller_region")
                 .agg(F.sum("lines").alias("lines"), F.sum("freight").alias("freight")))
    rows = (per_order.join(orders, "order_id", "inner")
            .withColumn("customer_region", F.coalesce("customer_region", F.lit("Unknown"))))
    return (rows.groupBy("seller_region", "customer_region")
            .agg(F.sum("lines").alias("lines"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("freight").cast("decimal(20,2)").alias("freight_total"),
                 F.avg("transit_days").alias("avg_transit_days")))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month reaching approval, carrier hand-over and customer delivery,
    with the mean hours between consecutive steps (over orders having both times)."""
    src = SourceTables(spark, source_dir)
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    return (src.shop_orders
            .groupBy(to_month_key(purchase).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(approved).alias("approved"),
                 F.count(carrier).alias("handed_to_carrier"),
                 F.count(delivered).alias("delivered"),
                 F.avg(elapsed_hours(purchase, approved)).alias("avg_hours_to_approval"),
                 F.avg(elapsed_hours(approved, carrier)).alias("avg_hours_to_carrier"),
                 F.avg(elapsed_hours(carrier, delivered)).alias("avg_hours_to_customer")))

def count_backlog(orders: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Orders still open at the end of each day, by the step they wait for, and how many are overdue.

    Each order adds one to a count on the day it enters that state and takes it
    off on its delivery day; running sums over the days give the counts, so no
    order is repeated for every day it was open.  Orders without a purchase time
    or with an unknown closing time are left out.
    """
    status, delivered = F.col("order_status"), F.to_date("order_delivered_customer_date")
    lost = status.isin("canceled", "unavailable") | ((status == DELIVERED) & delivered.isNull())
    purchased, carrier, estimated = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_delivered_carrier_date", "order_estimated_delivery_date"))
    approved = F.least(F.to_date("order_approved_at"), carrier)
    since = {"open_orders": purchased, "approved": approved, "in_transit": carrier, "overdue": estimated}

    def change(state: str, entered: F.Column) -> F.Column:
        first = F.when(entered.isNotNull(), F.greatest(entered, purchased))
        lasts = first.isNotNull() & (delivered.isNull() | (first < delivered))
        return F.array(*[F.when(lasts & day.isNotNull(), F.struct(F.greatest(day, F.lit(start).cast("date")).alias("day"),
                                                F.lit(state).alias("state"), F.lit(by).alias("by")))
                         for day, by in ((first, 1), (delivered, -1))])

    changes = (orders.where(purchased.isNotNull() & ~F.coalesce(lost, F.lit(False)))
               .select(F.explode(F.concat(*[change(*s) for s in since.items()])).alias("c"))
               .where("c is not null").select("c.*")
               .groupBy("day").agg(*[F.sum(F.when(F.col("state") == s, F.col("by"))).alias(s) for s in since]))
    so_far = Window.orderBy("day")
    counts = (build_dim_date(orders.sparkSession, start, end).select(F.col("full_date").alias("day"))
              .join(changes, "day", "left")
              .select("day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in since]))
    return counts.select("day", "open_orders", (F.col("open_orders") - F.col("approved")).alias("awaiting_approval"),
                         (F.col("approved") - F.col("in_transit")).alias("awaiting_carrier"), "in_transit", "overdue")


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backlog of open orders on every day of the calendar."""
    return count_backlog(SourceTables(spark, source_dir).shop_orders)


# Reference SQL (DuckDB) of the reports above.
ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}',
                                                INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT order_purchase_timestamp::DATE AS p, order_approved_at::DATE AS a,
             order_delivered_carrier_date::DATE AS c, order_delivered_customer_date::DATE AS d,
             order_estimated_delivery_date::DATE AS e
      FROM shop_orders
      WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT day, count(p)::BIGINT AS open_orders,
       count(p) FILTER (WHERE NOT coalesce(c <= day, false) AND NOT coalesce(a <= day, false))::BIGINT
           AS awaiting_approval,
       count(p) FILTER (WHERE NOT coalesce(c <= day, false) AND a <= day)::BIGINT AS awaiting_carrier,
       count(p) FILTER (WHERE c <= day)::BIGINT AS in_transit,
       count(p) FILTER (WHERE e <= day)::BIGINT AS overdue
FROM days LEFT JOIN o ON p <= day AND (d IS NULL OR d > day)
GROUP BY 1
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL})
SELECT upper(b.customer_state) AS customer_state, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE is_late)::BIGINT AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_pct,
       avg(delivery_days) AS avg_delivery_days, avg(delay_days) AS avg_delay_days
FROM d LEFT JOIN {BUYERS_SQL} b ON b.customer_id = d.customer_id
WHERE d.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

# Exact per-state figures; the report's percentiles are approximate.
APPROX_DELIVERY_DAYS_EXACT_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL})
SELECT upper(b.customer_state) AS customer_state, d.delivery_days
FROM d LEFT JOIN {BUYERS_SQL} b ON b.customer_id = d.customer_id
WHERE d.delivery_days IS NOT NULL
"""

ESTIMATE_ACCURACY_BY_MONTH_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL})
SELECT {month_sql('order_purchase_timestamp')} AS month, count(*)::BIGINT AS orders,
       avg(estimated_delivery_days) AS avg_estimated_days, avg(delivery_days) AS avg_delivery_days,
       avg(estimated_delivery_days - delivery_days) AS avg_margin_days,
       100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_pct
FROM d WHERE order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

LATE_DELIVERY_LIST_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
s AS (SELECT order_id, count(DISTINCT seller_id) AS n FROM order_lines GROUP BY 1)
SELECT d.order_id, d.customer_id, b.customer_state, d.order_purchase_timestamp AS purchased,
       d.order_delivered_customer_date AS delivered, d.order_estimated_delivery_date AS estimated,
       d.delay_days, coalesce(s.n, 0)::BIGINT AS sellers
FROM d LEFT JOIN {BUYERS_SQL} b ON b.customer_id = d.customer_id
LEFT JOIN s ON s.order_id = d.order_id
WHERE d.is_late
"""

DAILY_ORDER_STATUS_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status,
       count(*)::BIGINT AS orders, count(order_approved_at)::BIGINT AS approved,
       count(order_delivered_carrier_date)::BIGINT AS handed_to_carrier,
       count(order_delivered_customer_date)::BIGINT AS delivered_to_customer
FROM shop_orders GROUP BY 1, 2
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
p AS (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL),
rv AS (SELECT order_id, count(*) AS n, sum(review_score) AS s
       FROM ({REVIEW_CLEANSE_LATEST_SQL}) GROUP BY 1)
SELECT p.seller_id, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE d.is_late)::BIGINT AS late_orders,
       avg(d.processing_days) AS avg_processing_days, count(rv.n)::BIGINT AS reviewed_orders,
       sum(rv.s)::DOUBLE / sum(rv.n) AS avg_review_score
FROM p JOIN d ON d.order_id = p.order_id LEFT JOIN rv ON rv.order_id = p.order_id
GROUP BY 1
"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
one AS (SELECT order_id, min(seller_id) AS seller_id FROM order_lines GROUP BY 1
        HAVING count(DISTINCT seller_id) = 1),
geo AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
               avg(geolocation_lng) AS lng
        FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
x AS (SELECT d.delivery_days, d.is_late,
             2 * 6371 * asin(sqrt(pow(sin(radians(cg.lat - sg.lat) / 2), 2)
                 + cos(radians(sg.lat)) * cos(radians(cg.lat))
                   * pow(sin(radians(cg.lng - sg.lng) / 2), 2))) AS dist
      FROM d JOIN one ON one.order_id = d.order_id
      JOIN {BUYERS_SQL} b ON b.customer_id = d.customer_id
      JOIN geo cg ON cg.zip = b.customer_zip_code_prefix
      JOIN {MERCHANTS_SQL} s ON s.seller_id = one.seller_id
      JOIN geo sg ON sg.zip = s.seller_zip_code_prefix
      WHERE cg.lat IS NOT NULL AND cg.lng IS NOT NULL AND sg.lat IS NOT NULL
        AND sg.lng IS NOT NULL)
SELECT CAST(floor(dist / 100) * 100 AS INTEGER) AS distance_band_km, count(*)::BIGINT AS deliveries,
       avg(dist) AS avg_distance_km, avg(delivery_days) AS avg_delivery_days,
       100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_pct
FROM x GROUP BY 1
"""

REGION_FLOW_MATRIX_SQL = f"""
WITH d AS ({DELIVERED_ORDERS_SQL}),
x AS (SELECT l.order_id, l.freight_value, d.transit_days,
             {region_case_sql('s.seller_state')} AS seller_region,
             {region_case_sql('b.customer_state')} AS customer_region
      FROM order_lines l JOIN d ON d.order_id = l.order_id
      LEFT JOIN {MERCHANTS_SQL} s ON s.seller_id = l.seller_id
      LEFT JOIN {BUYERS_SQL} b ON b.customer_id = d.customer_id),
per_group AS (SELECT seller_region, customer_region, count(*) AS lines,
                     count(DISTINCT order_id) AS orders, sum(freight_value) AS freight
              FROM x GROUP BY 1, 2),
per_order AS (SELECT DISTINCT seller_region, customer_region, order_id, transit_days FROM x),
transit AS (SELECT seller_region, customer_region, avg(transit_days) AS t FROM per_order
            GROUP BY 1, 2)
SELECT g.seller_region, g.customer_region, g.lines::BIGINT AS lines, g.orders::BIGINT AS orders,
       g.freight::DECIMAL(20,2) AS freight_total, t.t AS avg_transit_days
FROM per_group g JOIN transit t
  ON t.seller_region = g.seller_region AND t.customer_region = g.customer_region
"""

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT {month_sql('order_purchase_timestamp')} AS month, count(*)::BIGINT AS orders,
       count(order_approved_at)::BIGINT AS approved,
       count(order_delivered_carrier_date)::BIGINT AS handed_to_carrier,
       count(order_delivered_customer_date)::BIGINT AS delivered,
       avg((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0)
           AS avg_hours_to_approval,
       avg((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600000000.0)
           AS avg_hours_to_carrier,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date))
           / 3600000000.0) AS avg_hours_to_customer
FROM shop_orders GROUP BY 1
"""
