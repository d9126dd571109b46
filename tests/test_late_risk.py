"""The estimated risk of a late delivery: its order, its level, and that it looks at no outcome."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrine.plans.common import buyer_accounts, seller_accounts
from vitrine.plans.risk import SCORED_FROM, estimate_late_risk, handover_features, late_delivery_risk
from vitrine.sources.tables import SourceTables, write_table


def _risks(source: SourceTables, orders) -> dict[str, float]:
    known = handover_features(orders, source.order_lines, buyer_accounts(source.buyers), seller_accounts(source.merchants))
    return {r.order_id: r.late_risk for r in estimate_late_risk(*known).collect()}


@pytest.fixture(scope="module")
def source(spark):
    return SourceTables(spark, os.path.join(data_root(), "sf0.1"))


@pytest.fixture(scope="module")
def risks(source, tmp_path_factory):
    write_table(source.category_names, str(tmp_path_factory.mktemp("written")))     # scoring must work after other jobs
    return {r.order_id: r.late_risk for r in late_delivery_risk(source.spark, source.source_dir).collect()}


def test_late_orders_rank_higher_and_the_level_is_right(source, risks):
    outcome = source.shop_orders.where("order_status = 'delivered' and order_delivered_customer_date is not null").select(
        "order_id", F.coalesce(F.expr("order_delivered_customer_date > order_estimated_delivery_date"), F.lit(False)).alias("late"))
    pairs = sorted((risks[r.order_id], r.late) for r in outcome.collect() if r.order_id in risks)
    late = sum(is_late for _, is_late in pairs)
    below, wins = {}, 0.0
    for rank, (risk, _) in enumerate(pairs):
        below.setdefault(risk, []).append(rank)
    wins = sum(sum(below[risk]) / len(below[risk]) for risk, is_late in pairs if is_late)
    assert (wins - late * (late - 1) / 2) / (late * (len(pairs) - late)) >= 0.87
    assert abs(sum(risk for risk, _ in pairs) / len(pairs) - late / len(pairs)) < 0.02


def test_every_order_handed_over_since_is_scored_and_its_outcome_does_not_matter(source, risks):
    orders = source.shop_orders
    scored = F.col("order_delivered_carrier_date") >= F.lit(SCORED_FROM).cast("timestamp_ntz")
    assert set(risks) == {r[0] for r in orders.where(scored).select("order_id").collect()}
    assert all(0 <= risk <= 1 for risk in risks.values())
    other = orders.withColumns({
        "order_status": F.when(scored, F.lit("canceled")).otherwise(F.col("order_status")),
        "order_delivered_customer_date": F.when(~F.coalesce(scored, F.lit(False)), F.col("order_delivered_customer_date"))})
    changed = _risks(source, other)
    assert changed.keys() == risks.keys() and max(abs(changed[i] - risks[i]) for i in risks) < 1e-6


@pytest.mark.parametrize("kept, wanted", [("false", 0.5), ("order_delivered_customer_date <= order_estimated_delivery_date", 0.0)])
def test_without_examples_of_both_kinds_the_risk_is_what_is_known(source, kept, wanted):
    past = F.col("order_delivered_carrier_date") < F.lit(dt.date(2018, 7, 1)).cast("timestamp_ntz")
    assert set(_risks(source, source.shop_orders.where(~past | F.expr(kept))).values()) == {wanted}
