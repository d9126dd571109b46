"""Reading source tables from a relational database over JDBC, in parallel ranges.

A table is read as many partitions, each a range query of its own, so the
copy is spread over the cluster instead of streaming through one connection.
Each query selects one hash bucket of the table's split column, with a predicate
in the database's SQL dialect.  A table without a split column is read over one
connection, so name one for every table that is not small.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcSource:
    """Connection settings of a source database.

    ``tables`` maps a source name to the database table; ``bucket_predicate``
    is a format string with ``{column}``, ``{buckets}`` and ``{bucket}`` that
    selects one hash bucket of a string key, e.g. for SQL Server
    ``"ABS(CHECKSUM({column}) % {buckets}) = {bucket}"``.
    """

    url: str
    tables: dict[str, str]
    properties: dict[str, str] = field(default_factory=dict)
    split_columns: dict[str, str] = field(default_factory=dict)
    buckets: int = 16
    bucket_predicate: str = "ABS(CHECKSUM({column}) % {buckets}) = {bucket}"
    fetchsize: int = 50_000

    def predicates(self, column: str) -> list[str]:
        return [self.bucket_predicate.format(column=column, buckets=self.buckets, bucket=b)
                for b in range(self.buckets)]

    def reader(self, spark: SparkSession) -> Callable[[str], DataFrame]:
        """A function reading source table ``name`` as a DataFrame."""
        props = {"fetchsize": str(self.fetchsize), **self.properties}

        def read(name: str) -> DataFrame:
            table = self.tables[name]
            column = self.split_columns.get(name)
            if column:
                return spark.read.jdbc(self.url, table, predicates=self.predicates(column),
                                       properties=props)
            return spark.read.jdbc(self.url, table, properties=props)

        return read
