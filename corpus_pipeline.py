"""From raw documents to packed training sequences.

Each stage takes what the one before has kept and returns it as documents again;
the last returns the sequences' pieces.  ``run`` applies them in order, with a
written table between any two.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.labelled import ACCEPTED
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.quality_compression import score_quality
from vitrine.llm.repeated_passages import remove_repeated_passages
from vitrine.llm.sequence_packing import default_ranks_file, pack_examples
from vitrine.llm.source_mixing import mixed_documents
from vitrine.session import output_path


def _columns(docs: DataFrame) -> list[str]:
    return [c for c in ("doc_id", "text", "lang", "source", "n_chars") if c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the compression classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs.select(*_columns(docs)), labels).where(F.col("score") >= ACCEPTED).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    others = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.select(*_columns(docs)).join(others, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages out that an earlier document has, and documents of which nothing is left."""
    cut = (remove_repeated_passages(docs).where("n_removed > 0")
           .select("doc_id", "kept_text"))
    text = F.coalesce("kept_text", "text")
    return (docs.select(*_columns(docs)).join(cut, "doc_id", "left").withColumn("n_chars", F.length(text).cast("long"))
            .withColumn("text", text).where("kept_text is null or kept_text <> ''").select(*_columns(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source as often as its weight asks for."""
    return mixed_documents(docs.select(*_columns(docs))).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, with its sequence and place there."""
    return pack_examples(docs, default_ranks_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_path(spark, "corpus", uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
