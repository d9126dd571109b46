"""Lookup joins: attaching dimension keys and parent attributes to facts.

Facts are always the left side and keep every row.  A lookup side is
projected to the join key and the wanted columns before the join, so only
those columns travel.  No broadcast is forced: Spark broadcasts a side whose
file size is under ``spark.sql.autoBroadcastJoinThreshold`` (the category
lookup), adaptive execution does the same after measuring a shuffled side,
and splits skewed partitions of the fact side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, parent: DataFrame, on: str | list[str], columns: list[str],
           how: str = "left") -> DataFrame:
    """Adds ``columns`` of ``parent`` matched on ``on``; unmatched rows get NULL."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(parent.select(*keys, *columns), keys, how)


def lookup_key(df: DataFrame, dim: DataFrame, natural_key: str, key: str,
               df_column: str | None = None) -> DataFrame:
    """Resolves ``df_column`` (default ``natural_key``) to the dimension's surrogate ``key``.

    A miss, NULL included, gives NULL.  The dimension must be unique on its
    natural key, so no fact row multiplies.
    """
    col = df_column or natural_key
    side = dim.select(F.col(natural_key).alias(col), F.col(key))
    return df.join(side, col, "left")


def attach_aggregate(parent: DataFrame, child: DataFrame, on: str | list[str],
                     aggs: list) -> DataFrame:
    """Rolls ``child`` up to the parent's grain, then left-joins it: no rows multiply."""
    keys = [on] if isinstance(on, str) else list(on)
    return parent.join(child.groupBy(*keys).agg(*aggs), keys, "left")


def lookup_valid(df: DataFrame, versions: DataFrame, key: str, date: str, columns: list[str]) -> DataFrame:
    """Adds ``columns`` of the version of ``key`` that is in force on ``date``.

    Versions hold from ``start_date`` to ``end_date``, both included, or without end, and
    must not overlap, so no row multiplies.  Without such a version, or a date, the columns are NULL.
    """
    side = versions.select(F.col(key).alias("__key"), F.col("start_date").alias("__start"),
                           F.col("end_date").alias("__end"), *columns)
    in_force = (F.col(date) >= F.col("__start")) & (F.col("__end").isNull() | (F.col(date) <= F.col("__end")))
    return df.join(side, (F.col(key) == F.col("__key")) & in_force, "left").drop("__key", "__start", "__end")
