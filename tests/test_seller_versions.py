"""Seller versions from all extracts at once, and revenue credited to where a seller was when it sold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck, sample_dirs
from vitrine.plans import history
from vitrine.sources.tables import read_source

DAY = dt.date(2018, 1, 1)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def versions(spark):
    # made-up sellers: a moves and returns, b leaves, c joins late, d only changes the case of its city
    rows = [(_day(0), "a", "1", "X", "SP"), (_day(0), "a", "1", "X", "SP"), (_day(5), "a", "2", "Y", "RS"), (_day(6), "a", "2", "Y", "RS"),
            (_day(9), "a", "1", "X", "SP"), (_day(0), "b", "3", "Z", None), (_day(6), "c", "4", "W", "AM"),
            (_day(0), "d", "5", "V", "BA"), (_day(9), "d", "5", "v", "BA")]
    return history.seller_versions(spark.createDataFrame(
        rows, "snapshot_date date, seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"))


def test_versions_open_only_where_something_changes(versions):
    found = {(r.seller_id, r.region, r.start_date, r.end_date, r.is_current) for r in versions.collect()}
    assert found == {("a", "Southeast", _day(0), _day(4), False), ("a", "South", _day(5), _day(8), False),
                     ("a", "Southeast", _day(9), None, True), ("b", "Unknown", _day(0), None, True),
                     ("c", "North", _day(6), None, True), ("d", "Northeast", _day(0), None, True)}


def test_sales_count_where_the_seller_was(spark, versions):
    sold = [("a", 4), ("a", 5), ("a", 8), ("a", 9), ("b", 20), ("c", 5), ("c", 6), ("unknown", 1), (None, 1), ("a", None)]
    orders = spark.createDataFrame([(f"o{i}", dt.datetime.combine(_day(day), dt.time(23, 59)) if day is not None else None)
                                    for i, (_, day) in enumerate(sold)], "order_id string, order_purchase_timestamp timestamp")
    lines = spark.createDataFrame([(f"o{i}", seller, Decimal(i + 1), None) for i, (seller, _) in enumerate(sold)] + [("lost", "a", None, None)],
                                  "order_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)")
    found = {(r.region_at_sale, r.region_now): (r.lines, r.sellers, r.revenue, r.freight)
             for r in history.revenue_shift(lines, orders, versions).collect()}
    assert found == {("Southeast", "Southeast"): (2, 1, 5, None), ("South", "Southeast"): (2, 1, 5, None), ("Unknown", "Unknown"): (1, 1, 5, None),
                     (None, "North"): (1, 1, 6, None), ("North", "North"): (1, 1, 7, None), (None, None): (2, 1, 17, None),
                     (None, "Southeast"): (2, 1, 10, None)}


@pytest.mark.parametrize("source_dir", sample_dirs())
def test_one_pass_equals_applying_the_extracts_day_by_day(spark, source_dir, scratch_dir):
    extracts = read_source(spark, source_dir, "merchant_snapshots")
    days = [r[0] for r in extracts.select("snapshot_date").distinct().orderBy("snapshot_date").limit(6).collect()]
    stepwise = history.empty_history(spark)
    for day in days:
        stepwise = history.apply_snapshot(stepwise, history.seller_snapshot(extracts.where(extracts.snapshot_date == day)), day)
        stepwise.write.parquet(f"{scratch_dir}/{day}")
        stepwise = spark.read.parquet(f"{scratch_dir}/{day}")
    at_once = history.seller_versions(extracts.where(extracts.snapshot_date.isin(days)))
    assert_same_rows(at_once.collect(), stepwise.select(at_once.columns).collect())


@pytest.mark.parametrize("source_dir", sample_dirs())
def test_revenue_shift_matches_sql(spark, source_dir):
    con = duck(source_dir)
    con.execute(f"CREATE VIEW merchant_snapshots AS SELECT * FROM read_parquet('{source_dir}/merchant_snapshots.parquet')")
    found = history.seller_move_revenue_shift(spark, source_dir)
    assert_same_rows(found.collect(), con.execute(history.SELLER_MOVE_REVENUE_SHIFT_SQL).fetchall())
