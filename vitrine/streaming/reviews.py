"""A cleansed table of the latest version of each review, kept current as raw rows stream in.

The newest raw version per raw review id is kept in Spark's state store by a
streaming aggregation (``max`` over the version ordering, NULL lowest), so
late and re-landed rows are applied whenever they arrive and none is dropped
for lateness.  Each micro-batch upserts the ids it changed into a change log
partitioned by batch; after each run the table ``reviews`` is written anew from the
newest logged version per id, typed, without ids whose newest version does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.cleansing import REVIEW_COLUMNS, REVIEW_VERSION_ORDER, type_reviews
from vitrine.sources.schemas import SOURCE_SCHEMAS
from vitrine.streaming.common import (
    fold_batches, read_landing, run_available, write_batch,
)


def latest_versions(raw: DataFrame) -> DataFrame:
    """Newest raw version per raw review id (works on streams and tables)."""
    payload = [c for c in REVIEW_COLUMNS if c != "review_id"]
    ordered = F.struct(*[F.col(c) for c in REVIEW_VERSION_ORDER],
                       *[F.col(c).alias(f"__{c}") for c in payload if c not in REVIEW_VERSION_ORDER])
    newest = (raw.where(F.col("review_id").isNotNull())
              .groupBy("review_id").agg(F.max(ordered).alias("__v")))
    return newest.select("review_id", *[
        F.col(f"__v.{c}" if c in REVIEW_VERSION_ORDER else f"__v.__{c}").alias(c)
        for c in payload])


def run_review_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Applies every raw review row landed so far, then stops."""
    log_path = f"{out_dir}/review_versions"
    stream = latest_versions(read_landing(spark, landing_dir, "review_lines",
                                          max_files_per_trigger))
    run_available(stream, checkpoint_dir, output_mode="update",
                  foreach_batch=lambda df, batch_id: write_batch(df, log_path, batch_id),
                  name="review_versions")
    typed = type_reviews(fold_batches(spark, log_path, SOURCE_SCHEMAS["review_lines"], ["review_id"]))
    (typed.where(F.col("review_id").isNotNull() & F.col("review_score").isNotNull())
     .write.mode("overwrite").parquet(f"{out_dir}/reviews"))


def read_latest_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current cleansed reviews."""
    return spark.read.parquet(f"{out_dir}/reviews")
