"""Spark session settings and the locations jobs write to.

Jobs write their tables below one root folder.  The root is, in order:
the session setting ``vitrine.output.dir``; the cluster's shared
``spark.checkpoint.dir``; otherwise a folder below ``spark.sql.warehouse.dir``,
which is then also registered as the checkpoint folder so that
``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

log = logging.getLogger("vitrine")

OUTPUT_DIR_CONF = "vitrine.output.dir"

# Settings for large runs: adaptive execution re-plans joins from measured
# shuffle sizes (broadcasting small sides, splitting skewed partitions) and
# coalesces small shuffle partitions.
SCALE_CONFIGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  configs: dict[str, str] | None = None) -> SparkSession:
    """A session with the scale settings; ``configs`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SCALE_CONFIGS, "spark.ui.enabled": "false", **(configs or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """The folder below which jobs write their tables (see module docstring)."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    cp = _checkpoint_dir(spark)
    if cp:
        return cp.rstrip("/") + "/vitrine"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    root = warehouse + "/vitrine"
    spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])

