"""Appending deliveries gives the same warehouse as a full build, whatever is repeated or stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine.plans.incremental import APPENDED, GROWING, load_delivery, load_log, loaded
from vitrine.plans.star import StarSchema
from vitrine.sources.tables import SourceTables

HALF = "2017-12-01"
KEYS = {"dim_order": {"order_key"}, "fact_sale": {"sale_sk"}, "fact_payment": {"payment_sk"}, "fact_delivery": {"delivery_sk"},
        "dim_orderstatus": {"status_key"}, "dim_paymenttype": {"payment_type_key"}}


def _deliveries(source: SourceTables) -> list[tuple]:
    orders = source.shop_orders
    first = orders.where(F.col("order_purchase_timestamp") < HALF)
    later = orders.join(first.select("order_id"), "order_id", "left_anti").select(orders.columns)
    parts = []
    for own, how in ((first, "left_semi"), (later, "left_anti")):
        by = first if how == "left_anti" else own
        parts.append((own, *(t.join(by.select("order_id"), "order_id", how).select(t.columns)
                             for t in (source.order_lines, source.order_payments))))
    return parts


class Stopped(Exception):
    pass


@pytest.fixture(scope="module", params=["odd"])
def run(spark, request, tmp_path_factory):
    source, target = SourceTables(spark, f"{data_root()}/{request.param}"), str(tmp_path_factory.mktemp("warehouse"))
    first, second = _deliveries(source)
    counts = [load_delivery(source, *first, target, 1)]
    keys = {table: loaded(spark, target, table).collect() for table in ("dim_order", "fact_sale")}

    def stop(table: str) -> None:
        if table == "fact_sale":
            raise Stopped

    with pytest.raises(Stopped):
        load_delivery(source, *second, target, 2, stop)
    seen = loaded(spark, target, "dim_order").count()
    counts += [load_delivery(source, *second, target, 2), load_delivery(source, *first, target, 1), load_delivery(source, *second, target, 2)]
    return source, target, counts, keys, seen


def test_repeated_deliveries_add_nothing_and_report_the_same(spark, run):
    _, target, counts, _, seen = run
    assert counts[0] == counts[2] and counts[1] == counts[3]
    assert seen == counts[0]["dim_order"]      # the stopped delivery was not visible
    for table in APPENDED:
        assert loaded(spark, target, table).count() == counts[0][table] + counts[1][table]
    assert load_log(spark, target).where("batch_id > 0").count() == 2


@pytest.mark.parametrize("table", [*APPENDED, *GROWING])
def test_tables_equal_their_full_build(spark, run, table):
    source, target, *_ = run
    whole, mine = StarSchema(source).table(table), loaded(spark, target, table)
    other_keys = {c for c in whole.columns if c.endswith("_key") and "date" not in c and "delivery" not in c} | KEYS[table]
    own = [F.col(c).isNotNull().alias(c) if c in other_keys else c for c in whole.columns]
    whole, mine = (t.select(*own) for t in (whole, mine))
    if table == "fact_delivery":
        whole, mine = (t.withColumn("avg_weight_g", F.round("avg_weight_g", 6)) for t in (whole, mine))
    assert whole.exceptAll(mine).count() == 0 and mine.exceptAll(whole).count() == 0


def test_keys_are_distinct_lasting_and_agree(spark, run):
    _, target, _, before, _ = run
    tables = {table: loaded(spark, target, table) for table in (*APPENDED, *GROWING)}
    for table, (key,) in KEYS.items():
        assert tables[table].select(key).distinct().count() == tables[table].count()
    for table, rows in before.items():
        assert {tuple(r) for r in rows} <= {tuple(r) for r in tables[table].select(rows[0].__fields__).collect()}
    orders = tables["dim_order"].select("order_id", F.col("order_key").alias("own"))
    for table in APPENDED[1:]:
        assert tables[table].join(orders, "order_id", "left").where("not order_key <=> own").count() == 0
    status = tables["dim_orderstatus"].select(F.col("status_key").alias("order_status_key"), "order_status")
    assert tables["dim_order"].where("order_status_key is not null").join(status, "order_status_key", "left_anti").count() == 0
