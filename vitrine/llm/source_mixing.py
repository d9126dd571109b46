"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words and is read in a random but repeatable
order until the budget is used up, starting again from the front if it is larger
than the source.  The order is that of a hash of the document id.  Its range is
cut into slices, so that running totals need only the slices' sums and the order
within one slice; no task sees a whole source.

Budgets share ``SHARE`` of all words by weight.  None may exceed ``EPOCHS`` times
its source; what such a source cannot use goes to the others by weight.

A null text has no words.  Null is a source of its own, the last.  Repeated ids
are ordered by their text, and copies are interchangeable.  Extra columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)    # of the sources by code point, repeating
SHARE = 1.5
EPOCHS = 2
SLICES = 4096
SEED = 11
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) of the sources (source, source_size), one row each.

    With sources in the order of how soon they are full, those from the first
    that is not full share what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everywhere = (by_need.rowsBetween(*r) for r in (
        (Window.unboundedPreceding, -1), (0, Window.unboundedFollowing), (Window.unboundedPreceding, Window.unboundedFollowing)))
    left = SHARE * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * EPOCHS)
            .withColumn("level", left / F.sum("weight").over(rest))
            .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
            .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everywhere)["level"])
            .select("source", "source_size", F.when(F.col("full"), F.col("most").cast("double"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame) -> DataFrame:
    """``documents`` with size, source_size, target and taken: how many words of each the mix takes.

    ``taken`` is at most ``EPOCHS`` times the size.  One document of a source may
    be taken in part, where the budget ends.
    """
    names = [c for c in documents.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    key = F.xxhash64("doc_id", F.lit(SEED))
    sized = documents.select(*names, word_count(F.col("text")).alias("size"), key.alias("_key"),
                             F.floor((key / 2.0**64 + 0.5) * SLICES).cast("int").alias("_slice"))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    budgets = source_budgets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")))
    slices = (slices.withColumn("_earlier", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
              .join(budgets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), F.col("_slice").alias("_of"), "_earlier", "source_size", "target"))
    within = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(slices, (F.col("_slice") == F.col("_of")) & F.col("source").eqNullSafe(F.col("_source"))))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - rounds * F.col("source_size") - F.col("_earlier") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last))
    return placed.select(*names, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the one at the end of a budget in part."""
    names = [c for c in documents.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    return (mix_sources(documents).where("taken > 0").withColumn("_copy", F.explode(copies))
            .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(part)).select(*names))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
