"""How likely each order is to arrive late, estimated when it is handed to the carrier.

A logistic regression learns from past deliveries what was known at hand-over: how many days
were left until the promised date, how long the order had taken so far, its lines, and where
it was going from and to.  The days left enter as a line with bends, since a day matters more
when few are left.

Past and future are split by one date.  Orders handed over from then on are scored, and nothing
of them is learned.  Of those before, only orders handed over at least ``SETTLED_DAYS`` earlier
and delivered by then teach: among younger ones the late are still on their way, which would
make lateness look rarer than it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.durations import elapsed_hours, is_late
from vitrine.functions.geography import BRAZIL_REGIONS, state_to_region
from vitrine.operators.skew import salted_lookup
from vitrine.plans.common import buyer_accounts, seller_accounts
from vitrine.sources.tables import SourceTables

SCORED_FROM = dt.date(2018, 7, 1)
SETTLED_DAYS = 45
BENDS = (3, 6, 10, 15, 22, 30)     # days left until the promised date
MOST_DAYS = 60                     # longer times count as this many days
UNKNOWN_RISK = 0.5                 # where there is nothing to learn from


def _days(start: str, end: str) -> Column:
    """Days between two times, within ``MOST_DAYS`` either way; 0 if one is missing."""
    days = elapsed_hours(F.col(start), F.col(end)) / 24
    return F.coalesce(F.greatest(F.lit(-MOST_DAYS), F.least(F.lit(MOST_DAYS), days)), F.lit(0.0)).cast("double")


def shipped_from(order_lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: lines, freight, and the first and last of its sellers' states."""
    parts = order_lines.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"))
    states = sellers.select("seller_id", F.upper("seller_state").alias("state"))
    return (salted_lookup(parts, states, "seller_id", ["order_id"]).groupBy("order_id")
            .agg(F.sum("lines").alias("lines"), F.sum("freight").alias("freight"), F.count("seller_id").alias("sellers"),
                 F.min("state").alias("first_state"), F.max("state").alias("last_state")))


def handover_features(orders: DataFrame, order_lines: DataFrame, buyers: DataFrame, sellers: DataFrame) -> tuple[DataFrame, list[str]]:
    """``orders`` with what is known of them when the carrier takes over, and the names of those columns.

    No feature reads the status or the delivery to the customer.
    """
    known = (orders.join(shipped_from(order_lines, sellers), "order_id", "left")
             .join(buyers.select("customer_id", "customer_state", "customer_region"), "customer_id", "left"))
    left = _days("order_delivered_carrier_date", "order_estimated_delivery_date")
    to, source = F.col("customer_region"), state_to_region(F.col("first_state"))
    features = {
        "days_left": left,
        **{f"days_left_over_{bend}": F.greatest(F.lit(0.0), left - bend) for bend in BENDS},
        "no_promise": F.col("order_estimated_delivery_date").isNull(),
        "approving": _days("order_purchase_timestamp", "order_approved_at"),
        "processing": _days("order_approved_at", "order_delivered_carrier_date"),
        "lines": F.coalesce("lines", F.lit(0)),
        "sellers": F.coalesce("sellers", F.lit(0)),
        "freight": F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col("freight").cast("double"), F.lit(0.0)))),
        "within_state": F.coalesce((F.col("first_state") == F.col("customer_state")) & (F.col("last_state") == F.col("customer_state")), F.lit(False)),
        **{f"to_{region}": F.coalesce(to == region, F.lit(False)) for region in BRAZIL_REGIONS},
        **{f"from_{region}": source == region for region in BRAZIL_REGIONS},
    }
    names = [f"f_{i}" for i in range(len(features))]
    return known.select(orders.columns + [f.cast("double").alias(n) for n, f in zip(names, features.values(), strict=True)]), names


def estimate_late_risk(known: DataFrame, names: list[str], scored_from: dt.date = SCORED_FROM) -> DataFrame:
    """(order_id, late_risk) of the orders handed over on ``scored_from`` or later."""
    handed, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    start = F.lit(scored_from).cast("timestamp_ntz")
    scored = known.where(handed >= start).select("order_id", *names)
    past = known.where((handed < F.lit(scored_from - dt.timedelta(days=SETTLED_DAYS)).cast("timestamp_ntz")) & (delivered < start)).select(
        is_late(delivered, F.col("order_estimated_delivery_date")).cast("double").alias("late"), *names)
    both = past.agg(F.min("late"), F.max("late")).first()
    if both[0] is None:
        return scored.select("order_id", F.lit(UNKNOWN_RISK).alias("late_risk"))
    if both[0] == both[1]:
        return scored.select("order_id", F.lit(both[0]).alias("late_risk"))
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(labelCol="late", regParam=1e-4, maxIter=100).fit(vectors.transform(past).select("late", "features"))
    # written out, as the model's own transform can't be sent to tasks once the session has observed a write;
    # rounded, as sums over many tasks differ in their last digits from run to run
    level = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray().tolist(), strict=True):
        level = level + F.lit(weight) * F.col(name)
    return scored.select("order_id", F.round(1 / (1 + F.exp(-level)), 9).alias("late_risk"))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk of a late delivery for every order handed to its carrier since July 2018."""
    s = SourceTables(spark, source_dir)
    return estimate_late_risk(*handover_features(s.shop_orders, s.order_lines, buyer_accounts(s.buyers), seller_accounts(s.merchants)))
