"""Shared pieces of the streaming jobs: file-stream sources and per-batch tables.

Sources are folders where Parquet files of a source table land; files are
taken in arrival (modification-time) order.  Sinks that must be replaced or
upserted write each micro-batch to its own ``batch_id=N`` partition by
overwrite: when a batch is replayed after a failure or restart, it replaces
its own earlier output, so no row is ever written twice.  An upserted table
holds the newest batch's row per key; ``fold_batches`` brings it up to date after
each run from the batches since the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.sources.schemas import SOURCE_SCHEMAS

BATCH_COLUMN = "batch_id"


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of ``table`` as its files land in ``landing_dir``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/*")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replaces the rows of micro-batch ``batch_id`` in the batch-partitioned table at ``path``."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches of a batch-partitioned table, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch per key (an upsert log read as a table)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (batches.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
            .drop("__rank", BATCH_COLUMN))


def _newest(batches: DataFrame) -> int:
    """The largest batch number with rows, or -1."""
    return batches.agg(F.coalesce(F.max(BATCH_COLUMN), F.lit(-1))).first()[0]


def fold_batches(spark: SparkSession, log_path: str, schema, keys: list[str]) -> DataFrame:
    """The newest row per key of all batches logged at ``log_path``, as a written table.

    The result of the last call is kept beside the log, numbered by the last
    batch in it, so only later batches are read again.  Call it when no batch is
    being written; calling it again changes nothing.
    """
    folded_path = f"{log_path.rstrip('/')}_folded"
    for path in (log_path, folded_path):     # both can be read before the first batch
        write_batch(spark.createDataFrame([], schema), path, -1)
    folded = read_batches(spark, folded_path, schema)
    last = _newest(folded)
    previous = folded.where(F.col(BATCH_COLUMN) == last)
    later = read_batches(spark, log_path, schema).where(F.col(BATCH_COLUMN) > last)
    newest = _newest(later)
    if newest < 0:
        return previous.drop(BATCH_COLUMN)
    write_batch(latest_rows(previous.unionByName(later), keys), folded_path, newest)
    return read_batches(spark, folded_path, schema).where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def run_available(stream: DataFrame, checkpoint: str, output_mode: str = "append",
                  foreach_batch: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, name: str | None = None) -> StreamingQuery:
    """Processes everything that has landed so far, then stops.

    Progress is kept in ``checkpoint``; a later call resumes where this one
    ended.  Pass either ``foreach_batch`` or ``sink_path`` (an exactly-once
    Parquet file sink).
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        query = writer.foreachBatch(foreach_batch).start()
    else:
        query = writer.format("parquet").option("path", sink_path).start()
    query.awaitTermination()
    return query
