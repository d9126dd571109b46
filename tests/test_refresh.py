"""Properties of the full refresh: repeatable, keys independent of partitioning, conserving."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from vitrine.plans.dimensions import build_dim_customer
from vitrine.sources.tables import read_source


def test_keys_do_not_depend_on_input_partitioning(spark):
    buyers = read_source(spark, f"{data_root()}/sf0.001", "buyers")
    a = build_dim_customer(buyers)
    b = build_dim_customer(buyers.repartition(3, "customer_state"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
