"""Keeping one row per key.

``dedup_by_key`` keeps one whole row per key, whether or not the others are
copies of it.  Rows are aggregated per partition first, so a key repeated on a
third of all rows is collapsed before the shuffle.  Select the needed columns first.
``latest_per_key`` keeps the greatest row per key under an ordering; Spark
plans a ``row_number() = 1`` filter as a window group limit that is also
applied per partition before the shuffle, so hot keys do not pile up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole input row per distinct key; which row survives is open."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    one = df.groupBy(*keys).agg(F.any_value(F.struct(*rest)).alias("__row"))
    return one.select(*[c if c in keys else F.col("__row")[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row per key under ``order_by`` (e.g. ``desc_nulls_last`` of a time)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))
