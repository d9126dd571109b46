"""Reading and writing tables: Parquet folders with declared schemas."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.schemas import SOURCE_SCHEMAS

log = logging.getLogger("vitrine")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Source table ``name`` stored as ``<source_dir>/<name>.parquet``, with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass
class SourceTables:
    """The nine source tables of one input, read lazily and once per instance.

    ``overrides`` replaces a table by an already built DataFrame (for staged
    copies, streams' static sides, or tests).
    """

    spark: SparkSession
    source_dir: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.overrides:
            if self.source_dir is None:
                raise KeyError(f"no source table {name!r}")
            self.overrides[name] = read_source(self.spark, self.source_dir, name)
        return self.overrides[name]

    buyers = property(lambda self: self.table("buyers"))
    merchants = property(lambda self: self.table("merchants"))
    catalog_products = property(lambda self: self.table("catalog_products"))
    category_names = property(lambda self: self.table("category_names"))
    geo_points = property(lambda self: self.table("geo_points"))
    shop_orders = property(lambda self: self.table("shop_orders"))
    order_lines = property(lambda self: self.table("order_lines"))
    order_payments = property(lambda self: self.table("order_payments"))
    review_lines = property(lambda self: self.table("review_lines"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, name: str | None = None) -> int:
    """Writes ``df`` as Parquet and returns (and logs) the number of rows written.

    The count is taken by an observation on the write itself, so the data is
    not read a second time to count it.
    """
    label = name or path.rstrip("/").rsplit("/", 1)[-1]
    obs = Observation(f"rows_written_{label}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %s: %d rows", label, rows)
    return rows


def publish(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Overwrites the table at ``path`` with ``df`` and returns the written table."""
    write_table(df, path, name=name)
    return df.sparkSession.read.parquet(path)
