"""Sketch-based reports against exact figures, within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.conftest import duck, sample_dirs
from vitrine.plans import catalog, delivery


def _rank_ok(values: list, estimate, q: float) -> bool:
    """``estimate`` is a value whose rank range meets ceil(q*n) within ceil(0.01*n)."""
    values = sorted(values)
    n = len(values)
    target, slack = math.ceil(q * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and ranks[0] - slack <= target <= ranks[-1] + slack


@pytest.mark.parametrize("source_dir", sample_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
def test_delivery_day_quantiles_within_rank_error(spark, source_dir):
    values = defaultdict(list)
    for state, days in duck(source_dir).execute(delivery.APPROX_DELIVERY_DAYS_EXACT_SQL).fetchall():
        values[state].append(days)
    rows = delivery.approx_delivery_days_quantiles(spark, source_dir).collect()
    assert {r["customer_state"] for r in rows} == set(values)
    for r in rows:
        vs = values[r["customer_state"]]
        assert r["orders"] == len(vs)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vs, r[col], q), (r["customer_state"], col)


@pytest.mark.parametrize("source_dir", sample_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
def test_price_quartiles_within_rank_error(spark, source_dir):
    values = defaultdict(list)
    for cat, price in duck(source_dir).execute(catalog.APPROX_PRICE_QUANTILES_EXACT_SQL).fetchall():
        values[cat].append(price)
    rows = catalog.approx_price_quantiles_by_category(spark, source_dir).collect()
    assert {r["category_name_en"] for r in rows} == set(values)
    for r in rows:
        vs = values[r["category_name_en"]]
        assert r["lines"] == len(vs)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(vs, r[col], q), (r["category_name_en"], col)
