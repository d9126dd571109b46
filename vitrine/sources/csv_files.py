"""Loading source tables from UTF-8 CSV files with a per-file error budget.

Files are read with the declared schema (never inferred), a header line,
RFC 4180 quoting (quoted fields may hold commas, doubled quotes and line
breaks) and an empty field as NULL.  Spark's permissive mode routes every
malformed record - a wrong number of fields, or a value that does not parse
as its column's type - to a corrupt-record column with its raw text.  The
parsed scan is written once, so good and rejected rows are split from the
same materialised result; rejected lines are kept apart with their file, and
a file with more rejects than its budget fails the load.

A file is read by many tasks unless a quoted field spans lines.  That shows in a
line with an odd number of quotes, which a first scan looks for; a table with such
a line is read with ``multiLine``, one task per file, so it should arrive as many
files of moderate size.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.schemas import SOURCE_SCHEMAS
from vitrine.sources.tables import write_table

log = logging.getLogger("vitrine")

CORRUPT = "_corrupt_record"
SOURCE_FILE = "_source_file"
DEFAULT_BUDGET = 100
# Rejected lines allowed per file; the raw review file is dirtier than the rest.
ERROR_BUDGETS = {"review_lines": 1000}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

LOAD_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


class ErrorBudgetExceeded(ValueError):
    """A source file had more malformed lines than its budget allows."""


def csv_options(multi_line: bool) -> dict[str, str]:
    return {"header": "true", "multiLine": str(multi_line).lower(), "quote": '"', "escape": '"',
            "encoding": "UTF-8", "timestampNTZFormat": TIMESTAMP_FORMAT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def has_fields_across_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may go on in the next line: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def parse_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files at ``path`` with ``schema``, their corrupt-record text and file."""
    full = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    df = spark.read.schema(full).options(**csv_options(has_fields_across_lines(spark, path))).csv(path)
    blanks = {f.name: F.when(F.col(f.name) == "", None).otherwise(F.col(f.name))
              for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(blanks).withColumn(SOURCE_FILE, F.input_file_name())


def load_csv_table(spark: SparkSession, path: str, schema: T.StructType, target: str,
                   work_dir: str, budget: int = DEFAULT_BUDGET,
                   name: str | None = None) -> tuple[int, int]:
    """Loads one table; returns (rows loaded, rows rejected).

    Rejected lines go to ``<work_dir>/rejected`` with their file name; the
    typed table is written to ``target`` unless a file exceeds ``budget``.
    """
    label = name or target.rstrip("/").rsplit("/", 1)[-1]
    write_table(parse_csv(spark, path, schema), f"{work_dir}/parsed", name=f"{label}_parsed")
    parsed = spark.read.parquet(f"{work_dir}/parsed")
    rejected = parsed.where(F.col(CORRUPT).isNotNull()).select(SOURCE_FILE, CORRUPT)
    n_rejected = write_table(rejected, f"{work_dir}/rejected", name=f"{label}_rejected")
    over = (spark.read.parquet(f"{work_dir}/rejected").groupBy(SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > budget).collect())
    if over:
        detail = ", ".join(f"{r[SOURCE_FILE]}: {r['n']}" for r in over)
        raise ErrorBudgetExceeded(f"{label}: more than {budget} malformed lines in {detail}")
    good = parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    n_loaded = write_table(good, target, name=label)
    return n_loaded, n_rejected


def load_csv_sources(spark: SparkSession, csv_dir: str, target_dir: str, work_dir: str,
                     tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS),
                     budgets: dict[str, int] | None = None) -> DataFrame:
    """Loads ``<csv_dir>/<table>.csv`` (a file or a folder of files) for each table.

    Returns one row per table: table_name, rows_loaded, rows_rejected.
    """
    budgets = {**ERROR_BUDGETS, **(budgets or {})}
    counts = []
    for table in tables:
        loaded, rejected = load_csv_table(
            spark, f"{csv_dir}/{table}.csv", SOURCE_SCHEMAS[table], f"{target_dir}/{table}",
            f"{work_dir}/{table}", budgets.get(table, DEFAULT_BUDGET), name=table)
        counts.append((table, loaded, rejected))
    return spark.createDataFrame(counts, LOAD_COUNT_SCHEMA)
