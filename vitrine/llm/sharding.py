"""Dividing a corpus into shards that are equal in bytes, words and rows at once.

This is vector bin packing: groups are placed from the largest down, each into
the shard where the dot product of the group's needs and the room left is
greatest.  Documents with equal texts belong together.

What is placed are cells, the documents whose texts share a hash value, so that
a corpus of any size comes to at most ``2 * CELLS * PARTS`` sums, which the
driver packs.  Only a text whose copies exceed a whole shard's share is divided
by document id, as no shard could hold it.

Null texts are equal to each other and one byte long, as empty ones are.  Rows
that are repeated are placed as often as they occur.  Extra columns stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.source_mixing import word_count

CELLS = 4096
PARTS = 16     # of a cell, numbered by different tasks
SHARDS = 16


def pack_vectors(needs: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each row of ``needs``, whose columns are to be equal over the bins."""
    needs = needs / np.maximum(needs.sum(axis=0), 1) * bins
    room, placed = np.ones((bins, needs.shape[1])), np.zeros(len(needs), int)
    for i in np.argsort(-needs.max(axis=1), kind="stable"):
        placed[i] = np.argmax(room @ needs[i])
        room[placed[i]] -= needs[i]
    return placed


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with size (bytes and one), shard, and slot: the place there, from 0 without gaps."""
    spark = documents.sparkSession
    names = [c for c in documents.columns if c.lower() not in ("size", "shard", "slot")]
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    own = F.xxhash64("text")
    sums = [F.sum("size").alias("bytes"), F.sum("_words").alias("words"), F.count("*").alias("rows")]

    sized = documents.select(*names, size.alias("size"), own.alias("_text"), F.pmod(own, F.lit(CELLS)).alias("_cell"),
                             F.pmod(F.xxhash64("doc_id"), F.lit(CELLS * PARTS)).alias("_id"))
    counted = sized.withColumn("_words", word_count(F.col("text")))

    def cells(df: DataFrame) -> pd.DataFrame:
        return (df.groupBy("_cell", (F.col("_id") % PARTS).alias("_part")).agg(*sums)
                .toPandas().sort_values(["_cell", "_part"], ignore_index=True))

    found = cells(counted)
    share = found[["bytes", "rows"]].sum() / shards
    whole = found.groupby("_cell")[["bytes", "rows"]].sum()
    crowded = whole.index[(whole > share).any(axis=1)].tolist()
    if crowded:
        over = (F.col("bytes") > float(share["bytes"])) | (F.col("rows") > float(share["rows"]))
        texts = [r[0] for r in counted.where(F.col("_cell").isin(crowded)).groupBy("_text").agg(*sums).where(over).collect()]
        by_id = F.when(F.col("_text").isin(texts), F.floor(F.col("_id") / PARTS) + CELLS).otherwise(F.col("_cell"))
        sized, counted = (df.withColumn("_cell", by_id) for df in (sized, counted))
        found = cells(counted)
    whole = found.groupby("_cell")[["bytes", "words", "rows"]].sum()
    found["shard"] = found["_cell"].map(dict(zip(whole.index, pack_vectors(whole.to_numpy(float), shards), strict=True)))
    found["first"] = found.groupby("shard")["rows"].cumsum() - found["rows"]

    places = spark.createDataFrame(found[["_cell", "_part", "shard", "first"]].astype("int64"),
                                   "_cell long, _part long, _shard long, _first long")
    within = Window.partitionBy("_cell", "_part").orderBy("doc_id", "_text")
    return (sized.withColumn("_part", F.col("_id") % PARTS).withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(places), ["_cell", "_part"])
            .select(*names, "size", F.col("_shard").cast("int").alias("shard"), (F.col("_first") + F.col("_row")).alias("slot")))


def corpus_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with a checksum of its text."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(documents).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
