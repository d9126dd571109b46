"""Type-2 history of seller attributes across daily refreshes.

Each refresh compares the current versions with the day's seller snapshot:
an unchanged seller keeps its version; a seller whose zip, city or state
changed gets its current version closed (``end_date`` the day before, no
longer current) and a new current version opened on the refresh day; a new
seller gets its first version.  Sellers missing from a snapshot keep their
current version.  A version that opened on the refresh day itself is corrected in
place, so a day's snapshot can be sent again.  Versions keep their keys; new versions are numbered after
the largest existing key (one scalar read back).  The comparison is one full outer join of the
current versions with the snapshot on ``seller_id``; closed versions pass
through untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.geography import region_case_sql, state_to_region
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.keys import add_surrogate_key
from vitrine.operators.lookups import lookup_valid
from vitrine.plans.common import money_total
from vitrine.sources.tables import read_source

TRACKED = ("zip_code_prefix", "city", "state")
HISTORY_SCHEMA = T.StructType([
    T.StructField("seller_key", T.LongType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("zip_code_prefix", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])
COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


def seller_snapshot(merchants: DataFrame) -> DataFrame:
    """The day's seller attributes, one row per seller, as in the seller dimension."""
    return dedup_by_key(merchants, ["seller_id"]).select(
        "seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.lower("seller_city").alias("city"), F.col("seller_state").alias("state"))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """The history after the refresh of day ``as_of`` with ``snapshot`` (from ``seller_snapshot``)."""
    closed = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("c")
    new = snapshot.alias("n")
    joined = cur.join(new, F.col("c.seller_id") == F.col("n.seller_id"), "full")
    same = F.lit(True)
    for a in TRACKED:
        same = same & F.col(f"c.{a}").eqNullSafe(F.col(f"n.{a}"))
    in_cur, in_new = F.col("c.seller_id").isNotNull(), F.col("n.seller_id").isNotNull()
    differs = in_cur & in_new & ~same
    corrected = differs & (F.col("c.start_date") >= F.lit(as_of))
    changed = differs & (F.col("c.start_date") < F.lit(as_of))

    kept = joined.where(in_cur & ~differs).select(*[F.col(f"c.{c}") for c in COLUMNS])
    corrections = joined.where(corrected).select(
        "c.seller_key", "c.seller_id", *[F.col(f"n.{a}").alias(a) for a in TRACKED],
        state_to_region(F.col("n.state")).alias("region"), "c.start_date", "c.end_date", "c.is_current")
    ended = joined.where(changed).select(
        *[F.col(f"c.{c}") for c in COLUMNS if c not in ("end_date", "is_current")],
        F.lit(as_of - dt.timedelta(days=1)).alias("end_date"), F.lit(False).alias("is_current"))
    opened = joined.where(in_new & (changed | ~in_cur)).select(
        F.col("n.seller_id").alias("seller_id"), *[F.col(f"n.{a}").alias(a) for a in TRACKED])
    top = history.agg(F.coalesce(F.max("seller_key"), F.lit(0))).first()[0]
    opened = (add_surrogate_key(opened, "seller_key", ["seller_id"])
              .select((F.col("seller_key") + F.lit(top)).alias("seller_key"), "seller_id",
                      *TRACKED, state_to_region(F.col("state")).alias("region"),
                      F.lit(as_of).alias("start_date"), F.lit(None).cast("date").alias("end_date"),
                      F.lit(True).alias("is_current")))
    return (closed.select(*COLUMNS).unionByName(kept).unionByName(corrections)
            .unionByName(ended.select(*COLUMNS)).unionByName(opened.select(*COLUMNS)))


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def seller_versions(snapshots: DataFrame) -> DataFrame:
    """The whole history that ``snapshots`` (snapshot_date, seller_id, ...) give when applied day by day.

    Columns as in ``HISTORY_SCHEMA`` but for the key.  All days are read at once: a version opens where a
    seller's attributes differ from its last extract, so each seller's extracts are only put in order.
    """
    days = dedup_by_key(snapshots, ["snapshot_date", "seller_id"]).select(
        "seller_id", F.col("snapshot_date").alias("start_date"), F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.lower("seller_city").alias("city"), F.col("seller_state").alias("state"))
    in_order = Window.partitionBy("seller_id").orderBy("start_date")
    tracked = F.struct(*TRACKED)
    opened = (days.withColumn("__before", F.lag(tracked).over(in_order))
              .where(F.col("__before").isNull() | ~tracked.eqNullSafe(F.col("__before"))))
    following = F.lead("start_date").over(in_order)
    return opened.select("seller_id", *TRACKED, state_to_region(F.col("state")).alias("region"), "start_date",
                         F.date_sub(following, 1).alias("end_date"), following.isNull().alias("is_current"))


def revenue_shift(order_lines: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines, sellers, revenue and freight by the seller's region at the time of sale and its region now.

    Lines are added up by seller and day before they meet the versions, so a seller with a large
    share of all lines is no more than a row for each day.
    """
    bought = orders.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("sale_date"))
    days = (order_lines.select("order_id", "seller_id", "price", "freight_value").join(bought, "order_id", "left")
            .groupBy("seller_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("lines"), money_total("price").alias("revenue"), money_total("freight_value").alias("freight")))
    now = versions.where("is_current").select("seller_id", F.col("region").alias("region_now"))
    placed = lookup_valid(days, versions.withColumnRenamed("region", "region_at_sale"), "seller_id", "sale_date",
                          ["region_at_sale"]).join(now, "seller_id", "left")
    sums = [F.sum("lines").alias("lines"), money_total("revenue").alias("revenue"), money_total("freight").alias("freight")]
    sellers = placed.groupBy("region_at_sale", "region_now", "seller_id").agg(*sums)
    return sellers.groupBy("region_at_sale", "region_now").agg(
        F.sum("lines").alias("lines"), F.count("seller_id").alias("sellers"), *sums[1:])


def seller_move_revenue_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much revenue changes region when sales are credited to where the seller was when it sold."""
    lines, orders, snapshots = (read_source(spark, source_dir, t) for t in ("order_lines", "shop_orders", "merchant_snapshots"))
    return revenue_shift(lines, orders, seller_versions(snapshots))


# A version is in force from its extract until one that differs, so its region is that of the last extract before the sale.
SELLER_MOVE_REVENUE_SHIFT_SQL = f"""
WITH days AS (SELECT DISTINCT ON (seller_id, snapshot_date) seller_id, snapshot_date,
                     {region_case_sql('seller_state')} AS region FROM merchant_snapshots),
now AS (SELECT seller_id, arg_max(region, snapshot_date) AS region_now FROM days GROUP BY 1),
sold AS (SELECT l.*, CAST(o.order_purchase_timestamp AS DATE) AS sale_date
         FROM order_lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id)
SELECT d.region AS region_at_sale, n.region_now, count(*)::BIGINT AS lines,
       count(DISTINCT s.seller_id)::BIGINT AS sellers, sum(s.price)::DECIMAL(20,2) AS revenue,
       sum(s.freight_value)::DECIMAL(20,2) AS freight
FROM sold s ASOF LEFT JOIN days d ON d.seller_id = s.seller_id AND s.sale_date >= d.snapshot_date
LEFT JOIN now n ON n.seller_id = s.seller_id
GROUP BY 1, 2
"""
