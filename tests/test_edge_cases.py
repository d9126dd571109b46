"""Hand-built rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions.codes import review_score_label, size_bucket
from vitrine.functions.geography import state_to_region
from vitrine.plans import dimensions as dims
from vitrine.plans import facts
from vitrine.plans.cleansing import clean_geolocation, clean_reviews_latest, clean_reviews_typed
from vitrine.sources.schemas import SOURCE_SCHEMAS


def ts(day: int, hm: str) -> dt.datetime:
    h, m = (int(x) for x in hm.split(":"))
    return dt.datetime(2018, 1, day, h, m)


# purchase, approved, carrier, delivered, estimated ->
# delivery, processing, transit, estimated days, is_late, delay
DELIVERY_CASES = [
    ("on time", ts(1, "10:00"), ts(1, "11:00"), ts(3, "09:00"), ts(8, "12:00"), ts(15, "00:00"),
     (7, 1, 5, 13, False, 0)),
    ("exactly due", ts(1, "10:00"), ts(1, "11:00"), ts(2, "11:00"), ts(10, "00:00"),
     ts(10, "00:00"), (8, 1, 7, 8, False, 0)),
    ("hours late", ts(1, "10:00"), ts(1, "11:00"), ts(2, "11:00"), ts(10, "18:00"),
     ts(10, "00:00"), (9, 1, 8, 8, True, 0)),
    ("days late", ts(1, "10:00"), ts(1, "11:00"), ts(5, "10:00"), ts(13, "06:00"),
     ts(10, "00:00"), (11, 3, 7, 8, True, 3)),
    ("shipped before approval", ts(1, "10:00"), ts(2, "01:00"), ts(2, "00:00"), ts(4, "10:00"),
     ts(10, "00:00"), (3, -1, 2, 8, False, 0)),
    ("overnight", ts(1, "23:00"), ts(1, "23:10"), ts(1, "23:30"), ts(2, "01:00"),
     ts(10, "00:00"), (0, 0, 0, 8, False, 0)),
    ("missing times", ts(1, "10:00"), None, ts(3, "09:00"), None, ts(10, "00:00"),
     (None, None, None, 8, False, None)),
]


def test_delivery_measures(spark):
    rows = [(f"o{i}", "c", "delivered", p, a, c, d, e)
            for i, (_, p, a, c, d, e, _) in enumerate(DELIVERY_CASES)]
    orders = spark.createDataFrame(rows, SOURCE_SCHEMAS["shop_orders"])
    got = {r["order_id"]: (r["delivery_days"], r["processing_days"], r["transit_days"],
                           r["estimated_delivery_days"], r["is_late"], r["delay_days"])
           for r in facts.delivered_orders(orders).collect()}
    for i, case in enumerate(DELIVERY_CASES):
        assert got[f"o{i}"] == case[-1], case[0]


def test_calendar_defaults(spark):
    cal = dims.build_dim_date(spark)
    row = cal.agg(F.count(F.lit(1)).alias("n"),
                  F.count(F.when(F.col("is_weekend"), 1)).alias("weekend"),
                  F.count(F.when(F.col("is_holiday_brazil"), 1)).alias("holidays")).first()
    assert (row["n"], row["weekend"], row["holidays"]) == (1096, 314, 24)
    day = cal.where(F.col("full_date") == dt.date(2016, 1, 3)).first()
    assert (day["day_of_week"], day["date_key"]) == (7, 20160103)


def test_state_to_region(spark):
    df = spark.createDataFrame([("SP",), ("sp",), ("XX",), (None,)], "s string")
    got = [r[0] for r in df.select(state_to_region(F.col("s"))).collect()]
    assert got == ["Southeast", "Southeast", "Unknown", "Unknown"]


def test_size_bucket(spark):
    df = spark.createDataFrame([(None,), (0.0,), (999.9,), (1000.0,), (10000.0,), (50000.0,),
                                (float("nan"),)], "v double")
    got = [r[0] for r in df.select(size_bucket(F.col("v"))).collect()]
    assert got == ["Unknown", "Small", "Small", "Medium", "Large", "XLarge", "Unknown"]


def test_review_labels(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (5,), (6,)], "s int")
    got = [r[0] for r in df.select(review_score_label(F.col("s"))).collect()]
    assert got == [None, "Poor", "Average", "Excellent", None]


def _raw_reviews(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["review_lines"])


def test_review_typing(spark):
    long_id = "a" * 40
    raw = _raw_reviews(spark, [
        ("r1", "o1", " 5", None, "", "2018-01-01 00:00:00", "2018-01-01 01:30:00"),
        ("r2", "o2", "4.0", None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("r3", "o3", "x", None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("r4", "o4", "", None, None, "", "2018-02-30"),
        (long_id, "o5", "3", None, None, "2018-01-01", "2018-01-01 00:00:00.1234567"),
        ("r6", "o6", None, None, None, None, None),
    ])
    got = {r["review_id"]: r for r in clean_reviews_typed(raw).collect()}
    assert set(got) == {"r1", "r4", "a" * 32}
    assert got["r1"]["review_score"] == 5 and got["r1"]["review_comment_message"] == ""
    assert got["r4"]["review_score"] == 0
    assert got["r4"]["review_creation_date"] == dt.datetime(1900, 1, 1)
    assert got["r4"]["review_answer_timestamp"] is None
    assert got["a" * 32]["review_answer_timestamp"] == dt.datetime(2018, 1, 1, 0, 0, 0, 123456)


def test_review_latest_version(spark):
    raw = _raw_reviews(spark, [
        ("r1", "o1", "3", None, None, "2018-01-01", "2018-01-02 00:00:00"),
        ("r1", "o1", "4", None, None, "2018-01-01", "2018-01-03 00:00:00"),
        ("r2", "o2", "5", None, None, "2018-01-01", "2018-01-02 00:00:00"),
        ("r2", "o2", "x", None, None, "2018-01-01", "2018-01-05 00:00:00"),
        ("r3", "o3", "2", None, None, "2018-01-01", None),
        ("r3", "o3", "1", None, None, "2018-01-01", "2018-01-01 10:00:00"),
        (None, "o4", "5", None, None, "2018-01-01", "2018-01-01 10:00:00"),
    ])
    got = {r["review_id"]: r["review_score"] for r in clean_reviews_latest(raw).collect()}
    # r2's latest version does not parse, so the review disappears.
    assert got == {"r1": 4, "r3": 1}
    typed = {(r["review_id"], r["review_score"]) for r in clean_reviews_typed(raw).collect()}
    assert ("r2", 5) in typed


def test_geolocation_cleanse_keeps_whole_rows(spark):
    geo = spark.createDataFrame([
        ("01037", -23.5, -46.6, "sao paulo", "SP"),
        ("01037", -23.6, -46.7, "São Paulo", "SP"),
        ("01037", -23.7, -46.8, "sp", "SP"),
        (None, -10.0, -40.0, "x", "BA"),
        ("1037", -1.0, -1.0, "y", "SP"),
    ], SOURCE_SCHEMAS["geo_points"])
    out = clean_geolocation(geo).collect()
    assert sorted(r[0] for r in out) == ["01037", "1037"]
    inputs = {tuple(r) for r in geo.collect()}
    assert all(tuple(r) in inputs for r in out)


def test_geolocation_dimension_mode_and_state(spark):
    geo = spark.createDataFrame([
        ("00001", 1.0, 2.0, c, s) for c, s in
        [("b", "SP"), ("a", "RJ"), ("b", "SP"), ("a", "SP"), (None, None), (None, None), (None, "ba")]
    ], SOURCE_SCHEMAS["geo_points"])
    row = dims.build_dim_geolocation(geo).first()
    assert (row["city"], row["state"], row["region"]) == ("a", "ba", "Northeast")


def test_translation_falls_back(spark):
    products = spark.createDataFrame([
        ("p1", "cama", 1, 1, 1, 1.0, 10.0, 10.0, 10.0),
        ("p2", "mesa", 1, 1, 1, 1.0, None, 10.0, 10.0),
        ("p3", None, None, None, None, 1.0, 10.0, 10.0, 10.0),
        ("p1", "cama", 1, 1, 1, 1.0, 10.0, 10.0, 10.0),
    ], SOURCE_SCHEMAS["catalog_products"])
    cats = spark.createDataFrame([("cama", "bed"), ("vazio", None)],
                                 SOURCE_SCHEMAS["category_names"])
    got = {r["product_id"]: (r["category_name_en"], r["size_bucket"])
           for r in dims.build_dim_product(products, cats).collect()}
    assert got == {"p1": ("bed", "Medium"), "p2": ("mesa", "Unknown"), "p3": (None, "Medium")}
    untranslated = {r["product_id"]: r["category_name_en"]
                    for r in dims.build_dim_product(products).collect()}
    assert untranslated["p1"] == "cama"


def test_order_rollup_weight_and_seller(spark):
    lines = spark.createDataFrame([
        ("o1", 1, "pa", "s9", None, Decimal("10.00"), Decimal("1.00")),
        ("o1", 2, "pa", "s1", None, Decimal("10.00"), Decimal("2.00")),
        ("o1", 3, "pb", "s1", None, Decimal("10.00"), None),
        ("o1", 4, "pc", "s1", None, Decimal("10.00"), Decimal("3.00")),
    ], SOURCE_SCHEMAS["order_lines"])
    products = spark.createDataFrame([
        ("pa", "x", 1, 1, 1, 100.0, 1.0, 1.0, 1.0),
        ("pb", "x", 1, 1, 1, 400.0, 1.0, 1.0, 1.0),
        ("pc", "x", 1, 1, 1, None, 1.0, 1.0, 1.0),
    ], SOURCE_SCHEMAS["catalog_products"])
    row = facts.order_line_rollup(lines, products).first()
    assert row["seller_id"] == "s9"
    assert row["avg_weight_g"] == pytest.approx(200.0)
    assert row["freight_value"] == Decimal("6.00")


def test_salted_lookup_keeps_every_row(spark):
    from vitrine.operators.skew import hot_keys, salted_lookup
    # One made-up seller holds most of the lines; two others are rare; one line has no seller.
    lines = spark.createDataFrame(
        [(f"o{i}", i, "hot" if i % 10 else f"s{i % 3}") for i in range(1, 400)]
        + [("o0", 0, None)], "order_id string, order_item_id int, seller_id string")
    keys = spark.createDataFrame([("hot", 1), ("s0", 2), ("s1", 3)],
                                 "seller_id string, seller_key long")
    hot = hot_keys(lines, "seller_id", min_share=0.2, fraction=1.0)
    assert hot == ["hot"]
    got = salted_lookup(lines, keys, "seller_id", ["order_id", "order_item_id"], hot=hot)
    plain = lines.join(keys, "seller_id", "left")
    assert got.count() == lines.count()
    assert got.exceptAll(plain.select(*got.columns)).count() == 0
