"""Reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitrine.plans.delivery import count_backlog
from vitrine.plans.history import apply_snapshot, empty_history
from vitrine.plans.payments import allocate_payments
from vitrine.plans.reviews import rank_sellers, rate_words

LINES = ("order_id string, order_item_id int, product_id string, seller_id string, "
         "price decimal(10,2), freight_value decimal(10,2)")
PAYMENTS = "order_id string, payment_value decimal(10,2)"


def test_payments_are_split_to_the_cent(spark):
    one = Decimal(1)
    lines = spark.createDataFrame([
        ("thirds", 1, "p", "s", one, None), ("thirds", 2, "p", "s", one, None), ("thirds", 3, "p", "s", None, one),
        ("worthless", 1, "p", "s", None, None), ("worthless", 2, "p", "s", None, None),
        ("unpaid", 1, "p", "s", one, one), (None, 1, "p", "s", one, one)], LINES)
    payments = spark.createDataFrame([
        ("thirds", Decimal("0.50")), ("thirds", Decimal("0.50")), ("worthless", Decimal("0.03")),
        ("no lines", Decimal(7)), (None, Decimal(5)), ("thirds", None)], PAYMENTS)
    found = {(r.order_id, r.order_item_id): str(r.paid_value) for r in allocate_payments(lines, payments).collect()}
    assert found == {
        ("thirds", 1): "0.34", ("thirds", 2): "0.33", ("thirds", 3): "0.33",
        ("worthless", 1): "0.02", ("worthless", 2): "0.01", ("unpaid", 1): "0.00",
        (None, 1): "0.00", ("no lines", None): "7.00", (None, None): "5.00"}


def test_backlog_moves_through_the_steps(spark):
    def day(n):
        return dt.datetime(2018, 1, n, 12)

    orders = spark.createDataFrame([
        ("delivered", day(1), day(2), day(3), day(5), day(4)),
        ("created", day(2), None, None, None, None),
        ("shipped", dt.datetime(2017, 12, 1), None, day(2), None, None),     # handed over without an approval
        ("delivered", day(1), day(1), day(1), None, day(2)),                 # closing time unknown
        ("canceled", day(1), None, None, None, None),
        (None, None, None, None, None, None),
    ], "order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
       "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
       "order_estimated_delivery_date timestamp_ntz")
    found = count_backlog(orders, "2018-01-01", "2018-01-05").orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [
        (2, 2, 0, 0, 0), (3, 1, 1, 1, 0), (3, 1, 0, 2, 0), (3, 1, 0, 2, 1), (2, 1, 0, 1, 0)]


def test_sellers_are_ranked_without_gaps(spark):
    lines = spark.createDataFrame(
        [("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "b"), ("o3", "c"), ("o4", "d"), ("o1", None)],
        "order_id string, seller_id string")
    orders = spark.createDataFrame([("o1", "delivered"), ("o2", "delivered"), ("o3", "delivered"), ("o4", "shipped")],
                                   "order_id string, order_status string")
    reviews = spark.createDataFrame([("o1", 4), ("o2", 4), ("o3", 5), ("o4", 5)], "order_id string, review_score int")
    found = rank_sellers(lines, orders, reviews, min_reviews=1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, "c", 1, 5.0), (2, "b", 2, 4.0), (3, "a", 1, 4.0)]


def test_words_count_once_per_review(spark):
    reviews = spark.createDataFrame([("Ótimo, ótimo!", 5), ("otimo2ruim", 1), ("RUIM", 3), (None, 1), ("123", 1)],
                                    "review_comment_message string, review_score int")
    found = {tuple(r) for r in rate_words(reviews).collect()}
    assert found == {("ótimo", 1, 0, 0.0), ("otimo", 1, 1, 100.0), ("ruim", 2, 1, 50.0)}


def test_second_snapshot_of_a_day_corrects_the_first(spark):
    def snapshot(city):
        return spark.createDataFrame([("s", "01000", city, "SP")],
                                     "seller_id string, zip_code_prefix string, city string, state string")

    first, second = dt.date(2018, 9, 1), dt.date(2018, 9, 2)
    history = apply_snapshot(empty_history(spark), snapshot("campinas"), first)
    history = apply_snapshot(history, snapshot("santos"), second)
    history = apply_snapshot(history, snapshot("sao paulo"), second)
    assert [(r.seller_key, r.city, r.start_date, r.end_date) for r in history.orderBy("start_date").collect()] == [
        (1, "campinas", first, first), (2, "sao paulo", second, None)]
