"""Lookup joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of one key to one task; a seller with a
third of all order lines would make that task a third of the job.  Hot keys
are estimated from a sample of the big side: a key holding at least
``min_share`` of the sampled rows is hot, so there are at most
``1 / min_share`` of them and the list is small.  Rows of hot keys are spread
over ``buckets`` salt values (a hash of other columns, so retries see the same
salt) and the lookup rows of those keys are copied once per salt; all other
rows join with salt 0.  The sample only chooses keys: every row is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.02
SAMPLE_FRACTION = 0.02
SALT_BUCKETS = 16
_SALT = "__salt"


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE,
             fraction: float = SAMPLE_FRACTION, seed: int = 17) -> list:
    """Non-NULL values of ``key`` holding at least ``min_share`` of a sample of ``df``.

    Two small jobs over the sampled key column: its size, then the keys over
    the threshold (at most ``1 / min_share`` of them reach the driver).
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    total = sample.count()
    if total == 0:
        return []
    rows = (sample.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= F.lit(total * min_share))
            .select(key).limit(int(1 / min_share) + 1).collect())
    return [r[0] for r in rows]


def salted_lookup(df: DataFrame, lookup: DataFrame, key: str, salt_columns: list[str],
                  hot: list | None = None, buckets: int = SALT_BUCKETS,
                  how: str = "left") -> DataFrame:
    """``df`` left-joined with ``lookup`` on ``key``, hot keys split over ``buckets``.

    The result equals the plain left join (a lookup row repeated for a key
    still matches each row once); only the work is spread differently.  Pass
    ``hot`` from a cheap source of the same keys (a one-column scan); without
    it the hot keys are sampled from ``df`` itself.
    """
    hot = hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    left = df.withColumn(_SALT, F.when(is_hot, F.pmod(F.xxhash64(*salt_columns), F.lit(buckets)))
                         .otherwise(F.lit(0)).cast("int"))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salts = salts.cast("array<int>")
    right = lookup.withColumn(_SALT, F.explode(salts))
    return left.join(right, [key, _SALT], how).drop(_SALT)
