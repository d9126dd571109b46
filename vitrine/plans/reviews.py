"""Review reports over the cleansed latest reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import to_month_key
from vitrine.functions.codes import has_comment, is_negative_review
from vitrine.functions.durations import elapsed_hours
from vitrine.plans.cleansing import REVIEW_CLEANSE_LATEST_SQL, clean_reviews_latest
from vitrine.plans.common import PRODUCT_CATEGORY_SQL, month_sql, order_review_totals
from vitrine.plans.dimensions import product_attributes
from vitrine.plans.facts import DELIVERED, DELIVERED_ORDERS_SQL, delivered_orders
from vitrine.sources.tables import SourceTables


def _negative_pct(score: F.Column) -> F.Column:
    return F.avg(is_negative_review(score).cast("double")) * 100.0


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score and negative share of reviews of delivered orders, by days of delay."""
    src = SourceTables(spark, source_dir)
    orders = delivered_orders(src.shop_orders).select("order_id", "delay_days")
    reviews = clean_reviews_latest(src.review_lines).select("order_id", "review_score")
    return (reviews.join(orders, "order_id", "inner")
            .groupBy("delay_days")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_score").alias("avg_score"),
                 _negative_pct(F.col("review_score")).alias("negative_pct")))


def negative_review_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of negative reviews per English category; a review counts once per
    distinct category among its order's lines."""
    src = SourceTables(spark, source_dir)
    cats = product_attributes(src.catalog_products, src.category_names).select(
        "product_id", "category_name_en")
    order_cats = (src.order_lines.select("order_id", "product_id")
                  .join(cats, "product_id", "left")
                  .select("order_id", "category_name_en").distinct())
    reviews = clean_reviews_latest(src.review_lines).select("order_id", "review_score")
    score = F.col("review_score")
    return (reviews.join(order_cats, "order_id", "inner")
            .groupBy("category_name_en")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(is_negative_review(score), 1)).alias("negative"),
                 _negative_pct(score).alias("negative_pct"),
                 F.avg(score).alias("avg_score")))


def review_answer_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer-time statistics in hours per review creation month.

    Review-fact rows map one-to-one to the cleansed scored reviews (the order
    lookups add columns, never rows), so the reviews are read directly.
    """
    src = SourceTables(spark, source_dir)
    r = clean_reviews_latest(src.review_lines)
    hours = elapsed_hours(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    rows = (r.select(to_month_key("review_creation_date").alias("month"),
                     hours.alias("hours"),
                     has_comment(F.col("review_comment_message")).alias("commented"))
            .where(F.col("hours").isNotNull()))
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("hours").alias("avg_hours"),
                 F.min("hours").alias("min_hours"),
                 F.max("hours").alias("max_hours"),
                 F.count(F.when(F.col("hours") < 0, 1)).alias("answered_before_creation"),
                 (F.avg(F.col("commented").cast("double")) * 100.0).alias("comment_pct")))


def rank_sellers(order_lines: DataFrame, orders: DataFrame, reviews: DataFrame,
                 min_reviews: int = 10) -> DataFrame:
    """Sellers with at least ``min_reviews`` reviews of delivered orders, best mean score first.

    Ranks are counted within bands of nearly equal means, after the sellers of
    better bands, so no task has to sort all sellers.
    """
    delivered = orders.where(F.col("order_status") == DELIVERED).select("order_id")
    sellers = (order_lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct())
    rated = (sellers.join(order_review_totals(reviews).join(delivered, "order_id", "left_semi"), "order_id")
             .groupBy("seller_id")
             .agg(F.sum("reviews").alias("reviews"),
                  (F.sum("score_sum") / F.sum("reviews")).alias("avg_review_score"))
             .where(F.col("reviews") >= min_reviews)
             .withColumn("band", F.floor(F.col("avg_review_score") * 1000)))
    better = F.sum("sellers").over(Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1))
    bands = (rated.groupBy("band").agg(F.count(F.lit(1)).alias("sellers"))
             .select("band", F.coalesce(better, F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("band").orderBy(
        F.desc("avg_review_score"), F.desc("reviews"), "seller_id"))
    return (rated.withColumn("place", place).join(bands, "band")
            .select((F.col("before") + F.col("place")).cast("int").alias("rank"), "seller_id", "reviews",
                    "avg_review_score"))


def seller_review_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by the mean review score of their delivered orders."""
    src = SourceTables(spark, source_dir)
    return rank_sellers(src.order_lines, src.shop_orders, clean_reviews_latest(src.review_lines))


def rate_words(reviews: DataFrame) -> DataFrame:
    """Per word of the review messages: how many reviews contain it, and how many of those are negative.

    A word is a run of letters and combining marks, lower-cased.
    """
    letters = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    negative = is_negative_review(F.col("review_score"))
    return (reviews.select(F.explode(F.array_distinct(letters)).alias("word"), negative.alias("is_negative"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("is_negative").alias("negative"))
            .withColumn("negative_pct", 100.0 * F.col("negative") / F.col("reviews")))


def review_words_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of review messages with the share of negative reviews among those that use them."""
    return rate_words(clean_reviews_latest(SourceTables(spark, source_dir).review_lines))


# Reference SQL (DuckDB) of the reports above.
SELLER_REVIEW_RANKING_SQL = f"""
WITH rl AS ({REVIEW_CLEANSE_LATEST_SQL}),
s AS (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL),
r AS (SELECT s.seller_id, count(*)::BIGINT AS reviews, avg(rl.review_score) AS avg_review_score
      FROM rl JOIN s ON s.order_id = rl.order_id
      WHERE rl.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
      GROUP BY 1 HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY avg_review_score DESC, reviews DESC, seller_id) AS INTEGER) AS rank,
       seller_id, reviews, avg_review_score
FROM r
"""

REVIEW_WORDS_BY_RATING_SQL = rf"""
WITH rl AS ({REVIEW_CLEANSE_LATEST_SQL}),
w AS (SELECT unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{{L}}\p{{M}}]+'))) AS word,
             review_score <= 2 AS bad
      FROM rl)
SELECT word, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE bad)::BIGINT AS negative,
       100.0 * count(*) FILTER (WHERE bad) / count(*) AS negative_pct
FROM w GROUP BY 1
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH rl AS ({REVIEW_CLEANSE_LATEST_SQL}), d AS ({DELIVERED_ORDERS_SQL})
SELECT d.delay_days, count(*)::BIGINT AS reviews, avg(rl.review_score) AS avg_score,
       100.0 * count(*) FILTER (WHERE rl.review_score <= 2) / count(*) AS negative_pct
FROM rl JOIN d ON d.order_id = rl.order_id
GROUP BY 1
"""

NEGATIVE_REVIEW_RATE_BY_CATEGORY_SQL = f"""
WITH rl AS ({REVIEW_CLEANSE_LATEST_SQL}),
oc AS (SELECT DISTINCT l.order_id, pc.category_name_en
       FROM order_lines l LEFT JOIN {PRODUCT_CATEGORY_SQL} pc ON pc.product_id = l.product_id)
SELECT oc.category_name_en, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE rl.review_score <= 2)::BIGINT AS negative,
       100.0 * count(*) FILTER (WHERE rl.review_score <= 2) / count(*) AS negative_pct,
       avg(rl.review_score) AS avg_score
FROM rl JOIN oc ON oc.order_id = rl.order_id
GROUP BY 1
"""

REVIEW_ANSWER_TIME_BY_MONTH_SQL = f"""
WITH rl AS ({REVIEW_CLEANSE_LATEST_SQL}),
f AS (SELECT {month_sql('review_creation_date')} AS month,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0
                 AS h,
             review_comment_message IS NOT NULL AS c
      FROM rl)
SELECT month, count(*)::BIGINT AS reviews, avg(h) AS avg_hours, min(h) AS min_hours,
       max(h) AS max_hours, count(*) FILTER (WHERE h < 0)::BIGINT AS answered_before_creation,
       100.0 * count(*) FILTER (WHERE c) / count(*) AS comment_pct
FROM f WHERE h IS NOT NULL GROUP BY 1
"""
