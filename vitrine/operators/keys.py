"""Gap-free surrogate keys 1..N without sending all rows to one task.

A global ``row_number()`` would pull the whole table into one partition and
``monotonically_increasing_id`` leaves gaps.  Instead every row gets a bucket
from a hash of its ordering columns; a tiny aggregate counts rows per bucket,
a running sum over those counts (one row per bucket, so its size is bounded by
the bucket count and safe to broadcast) gives each bucket its offset, and rows
are numbered within their bucket.  The key is offset + row number.

The bucket is a column value, not a physical partition id, so the counting and
numbering branches agree however Spark partitions, retries or re-plans them,
and keys over unique ordering columns are a deterministic function of the
data: two builds over equal input give equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__key_bucket"
_OFFSET = "__key_offset"


BUCKETS_CONF = "vitrine.keys.buckets"


def default_key_buckets(df: DataFrame) -> int:
    """The session's ``vitrine.keys.buckets``, else one bucket per shuffle partition.

    Each bucket is numbered by one task, so on very large tables set the
    setting to keep a bucket to a few million rows.
    """
    conf = df.sparkSession.conf
    n = conf.get(BUCKETS_CONF, None) or conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(n))
    except ValueError:
        return 200


def add_surrogate_key(df: DataFrame, key_name: str, order_by: list[str | Column],
                      buckets: int | None = None) -> DataFrame:
    """Prepends ``key_name`` (bigint, distinct 1..N) numbered in ``order_by`` order per bucket.

    ``order_by`` should identify a row (the natural key); ties still get
    distinct keys, only their assignment is then arbitrary.
    """
    n = buckets or default_key_buckets(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*order_cols), F.lit(n)).cast("int"))

    offsets = (tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__rows"))
               .withColumn(_OFFSET, F.coalesce(
                   F.sum("__rows").over(Window.orderBy(_BUCKET)
                                        .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(_BUCKET, _OFFSET))

    numbered = tagged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_cols)))
    keyed = (numbered.join(F.broadcast(offsets), _BUCKET, "inner")
             .withColumn(key_name, (F.col(_OFFSET) + F.col("__rn")).cast("bigint")))
    return keyed.select(key_name, *[F.col(f"`{c}`") for c in df.columns])
