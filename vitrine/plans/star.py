"""The star schema of one input: every dimension and fact, built lazily once.

``StarSchema`` wires the builders of ``dimensions`` and ``facts`` together
over one set of source tables.  Each table is a lazily built DataFrame; a job
that publishes a table can swap in the written copy with ``replace`` so later
builders read it from storage instead of recomputing its lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.keys import add_surrogate_key
from vitrine.operators.lookups import lookup
from vitrine.operators.skew import hot_keys
from vitrine.plans import dimensions as dims
from vitrine.plans import facts
from vitrine.plans.cleansing import clean_geolocation, clean_reviews_latest
from vitrine.sources.tables import SourceTables

# Natural key and surrogate key column of each keyed dimension.
KEY_COLUMNS = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_seller": ("seller_id", "seller_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_geolocation": ("zip_code_prefix", "geo_key"),
    "dim_paymenttype": ("payment_type", "payment_type_key"),
    "dim_orderstatus": ("order_status", "status_key"),
    "dim_order": ("order_id", "order_key"),
}

DIMENSIONS = ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_geolocation",
              "dim_paymenttype", "dim_orderstatus", "dim_order")
FACTS = ("fact_sale", "fact_payment", "fact_delivery", "fact_reviews")


class StarSchema:
    """Dimensions and facts over ``sources``.

    ``translate`` joins the category translation lookup (otherwise English
    names fall back to Portuguese); ``dedupe_geo`` reduces geolocation to one
    point per zip prefix before aggregating.
    """

    def __init__(self, sources: SourceTables, translate: bool = True, dedupe_geo: bool = False,
                 calendar: tuple[str, str] | None = None):
        self.sources = sources
        self.translate = translate
        self.dedupe_geo = dedupe_geo
        self.calendar = calendar

    def replace(self, name: str, df: DataFrame) -> None:
        """Uses ``df`` as table ``name`` from now on (e.g. its published copy)."""
        self.__dict__[name] = df
        if name in KEY_COLUMNS:
            natural, key = KEY_COLUMNS[name]
            if name == "dim_seller":
                df = facts.current_rows(df)
            extra = ["customer_key"] if name == "dim_order" else []
            self.__dict__[f"keys_{name}"] = df.select(natural, key, *extra)

    def key_map(self, dim: str) -> DataFrame:
        """(natural key, surrogate key) of dimension ``dim``.

        Until the dimension itself is built or published, the keys are
        numbered over the distinct natural keys alone: the numbering depends
        only on that set, so it equals the dimension's keys without computing
        its other columns.
        """
        name = f"keys_{dim}"
        if name not in self.__dict__:
            natural, key = KEY_COLUMNS[dim]
            if dim == "dim_order":
                # Order keys also carry the order's customer key, as the order dimension does.
                orders = self.sources.shop_orders.select("order_id", "customer_id")
                keyed = lookup(add_surrogate_key(orders, key, [natural]),
                               self.key_map("dim_customer"), "customer_id", ["customer_key"])
                self.__dict__[name] = keyed.select("order_id", key, "customer_key")
            else:
                self.__dict__[name] = add_surrogate_key(self._natural_keys(dim), key, [natural])
        return self.__dict__[name]

    def _natural_keys(self, dim: str) -> DataFrame:
        s = self.sources
        if dim == "dim_customer":
            return s.buyers.select("customer_id").distinct()
        if dim == "dim_seller":
            return s.merchants.select("seller_id").distinct()
        if dim == "dim_product":
            return s.catalog_products.select("product_id").distinct()
        if dim == "dim_geolocation":
            return (self.geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
                    .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
                    .distinct())
        if dim == "dim_paymenttype":
            return (s.order_payments.where(F.col("payment_type").isNotNull())
                    .select("payment_type").distinct())
        if dim == "dim_orderstatus":
            return (s.shop_orders.where(F.col("order_status").isNotNull())
                    .select("order_status").distinct())
        raise KeyError(dim)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def hot_sellers(self) -> list:
        """Sellers holding a large share of the order lines (split in seller lookups)."""
        return hot_keys(self.sources.order_lines, "seller_id")

    @cached_property
    def reviews(self) -> DataFrame:
        return clean_reviews_latest(self.sources.review_lines)

    @cached_property
    def geo(self) -> DataFrame:
        g = self.sources.geo_points
        return clean_geolocation(g) if self.dedupe_geo else g

    @cached_property
    def dim_date(self) -> DataFrame:
        if self.calendar:
            return dims.build_dim_date(self.sources.spark, *self.calendar)
        return dims.build_dim_date(self.sources.spark)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.build_dim_customer(self.sources.buyers)

    @cached_property
    def dim_seller(self) -> DataFrame:
        s = self.sources
        return dims.build_dim_seller(s.merchants, s.order_lines, s.shop_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        s = self.sources
        return dims.build_dim_product(s.catalog_products,
                                      s.category_names if self.translate else None)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return dims.build_dim_geolocation(self.geo)

    @cached_property
    def dim_paymenttype(self) -> DataFrame:
        return dims.build_dim_paymenttype(self.sources.order_payments)

    @cached_property
    def dim_orderstatus(self) -> DataFrame:
        return dims.build_dim_orderstatus(self.sources.shop_orders)

    @cached_property
    def dim_order(self) -> DataFrame:
        s = self.sources
        return dims.build_dim_order(s.shop_orders, self.key_map("dim_customer"),
                                    self.key_map("dim_orderstatus"), s.order_lines)

    @cached_property
    def fact_sale(self) -> DataFrame:
        s = self.sources
        return facts.build_fact_sale(s.order_lines, s.shop_orders, self.key_map("dim_seller"),
                                     self.key_map("dim_product"), self.key_map("dim_order"),
                                     self.hot_sellers)

    @cached_property
    def fact_payment(self) -> DataFrame:
        s = self.sources
        return facts.build_fact_payment(s.order_payments, s.shop_orders,
                                        self.key_map("dim_paymenttype"), self.key_map("dim_order"))

    @cached_property
    def fact_delivery(self) -> DataFrame:
        s = self.sources
        return facts.build_fact_delivery(s.shop_orders, s.order_lines, s.catalog_products,
                                         s.buyers, s.merchants, self.key_map("dim_seller"),
                                         self.key_map("dim_order"),
                                         self.key_map("dim_geolocation"), self.hot_sellers)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return facts.build_fact_reviews(self.reviews, self.sources.shop_orders,
                                        self.key_map("dim_order"))
