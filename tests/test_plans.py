"""Physical plans of the reports: JVM-side only, with pruned and filtered scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from vitrine.plans import delivery, reviews

PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_scan(spark):
    plan = _plan(delivery.estimate_accuracy_by_month(spark, f"{data_root()}/sf0.01"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


@pytest.mark.parametrize("table", ["dim_customer", "dim_seller", "dim_product", "dim_geolocation",
                                   "dim_order", "fact_sale", "fact_payment", "fact_delivery",
                                   "fact_reviews"])
def test_warehouse_plans_have_only_equi_joins(spark, table):
    from vitrine.plans.star import StarSchema
    from vitrine.sources.tables import SourceTables
    star = StarSchema(SourceTables(spark, f"{data_root()}/sf0.01"))
    plan = _plan(star.table(table))
    assert not any(node in plan for node in PAIRWISE_NODES + PYTHON_NODES)
