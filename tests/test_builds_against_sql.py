"""Dimension and fact builds against DuckDB SQL, and the properties of their keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck, sample_dirs
from vitrine.plans import dimensions as dims
from vitrine.plans import facts
from vitrine.plans.star import StarSchema
from vitrine.sources.tables import SourceTables

# build name -> (reference SQL, surrogate key, {dimension key: presence flag in the SQL})
CASES = {
    "dim_customer": (dims.DIM_CUSTOMER_SQL, "customer_key", {}),
    "dim_seller": (dims.DIM_SELLER_SQL, "seller_key", {}),
    "dim_product": (dims.DIM_PRODUCT_SQL, "product_key", {}),
    "dim_geolocation": (dims.DIM_GEOLOCATION_SQL, "geo_key", {}),
    "dim_paymenttype": (dims.DIM_PAYMENTTYPE_SQL, "payment_type_key", {}),
    "dim_orderstatus": (dims.DIM_ORDERSTATUS_SQL, "status_key", {}),
    "dim_order": (dims.DIM_ORDER_SQL, "order_key",
                  {"customer_key": "has_customer_key", "order_status_key": "has_order_status_key"}),
    "fact_sale": (facts.FACT_SALE_SQL, "sale_sk",
                  {"customer_key": "has_customer_key", "seller_key": "has_seller_key",
                   "product_key": "has_product_key", "order_key": "has_order_key"}),
    "fact_payment": (facts.FACT_PAYMENT_SQL, "payment_sk",
                     {"payment_type_key": "has_payment_type_key", "order_key": "has_order_key"}),
    "fact_delivery": (facts.FACT_DELIVERY_SQL, "delivery_sk",
                      {"seller_key": "has_seller_key", "customer_key": "has_customer_key",
                       "order_key": "has_order_key", "geo_customer_key": "has_geo_customer_key",
                       "geo_seller_key": "has_geo_seller_key"}),
    "fact_reviews": (facts.FACT_REVIEWS_SQL, "review_sk",
                     {"customer_key": "has_customer_key", "order_key": "has_order_key"}),
}


@pytest.fixture(scope="module", params=sample_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
def built(request, spark):
    star = StarSchema(SourceTables(spark, request.param))
    for name in CASES:
        star.replace(name, star.table(name).cache())
    return request.param, star


@pytest.mark.parametrize("name", list(CASES))
def test_build_matches_sql(built, name):
    source_dir, star = built
    sql, key, flags = CASES[name]
    df = star.table(name)
    cols = [F.col(c).isNotNull().alias(flags[c]) if c in flags else F.col(c)
            for c in df.columns if c != key]
    expected = duck(source_dir).execute(sql)
    got = df.select(*cols)
    assert sorted(d[0] for d in expected.description) == sorted(got.columns)
    order = [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in got.select(*order).collect()], expected.fetchall())


@pytest.mark.parametrize("name", list(CASES))
def test_surrogate_keys_are_one_to_n(built, name):
    _, star = built
    _, key, _ = CASES[name]
    row = star.table(name).agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"),
                               F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    assert row["n"] == row["d"]
    if row["n"]:
        assert (row["lo"], row["hi"]) == (1, row["n"])


# (table, key column, natural-key column in the table, dimension, dimension natural key)
KEY_LINKS = [
    ("fact_sale", "seller_key", "seller_id", "dim_seller", "seller_id"),
    ("fact_sale", "product_key", "product_id", "dim_product", "product_id"),
    ("fact_sale", "customer_key", "customer_id", "dim_customer", "customer_id"),
    ("fact_sale", "order_key", "order_id", "dim_order", "order_id"),
    ("fact_payment", "order_key", "order_id", "dim_order", "order_id"),
    ("fact_payment", "payment_type_key", "payment_type", "dim_paymenttype", "payment_type"),
    ("fact_delivery", "seller_key", "seller_id", "dim_seller", "seller_id"),
    ("fact_delivery", "order_key", "order_id", "dim_order", "order_id"),
    ("fact_reviews", "customer_key", "customer_id", "dim_customer", "customer_id"),
    ("fact_reviews", "order_key", "order_id", "dim_order", "order_id"),
]


@pytest.mark.parametrize("link", KEY_LINKS, ids=lambda x: f"{x[0]}.{x[1]}")
def test_fact_keys_agree_with_dimensions(built, link):
    _, star = built
    table, key, natural, dim, dim_natural = link
    dkey = {"dim_seller": "seller_key", "dim_product": "product_key",
            "dim_customer": "customer_key", "dim_order": "order_key",
            "dim_paymenttype": "payment_type_key"}[dim]
    members = star.table(dim).select(F.col(dim_natural).alias("__nk"), F.col(dkey).alias("__k"))
    joined = star.table(table).join(members, F.col(natural) == F.col("__nk"), "left")
    bad = joined.where(~F.col(key).eqNullSafe(F.col("__k"))).count()
    assert bad == 0, f"{bad} rows of {table}.{key} disagree with {dim}"


def test_order_dimension_customer_key_matches_customer_dimension(built):
    _, star = built
    o = star.table("dim_order").alias("o")
    orders = star.sources.shop_orders.select("order_id", "customer_id")
    c = star.table("dim_customer").select("customer_id", F.col("customer_key").alias("ck"))
    joined = o.join(orders, "order_id").join(c, "customer_id", "left")
    assert joined.where(~F.col("customer_key").eqNullSafe(F.col("ck"))).count() == 0

