"""Nearest vectors by counting collisions in query-centred windows.

Every vector is projected onto ``PROJECTIONS`` random lines, one sorted array for
each.  Around a query's own projections windows open, ever wider; a vector that
lies in enough of them is probably near and is compared with the query exactly.
Widening a window is all that hashing anew at a larger radius takes.  A query is
done when its k-th nearest so far is within the radius that the windows stand for.

Vectors and queries are dealt into blocks of bounded size, each pair of blocks
being one task, and the best of all blocks are ranked.  Every vector is
searched; nothing limits how many are compared.

Nearness is the cosine in double precision on the original vectors; ties go to
the smaller id.  Vectors that are null or zero or hold a null, infinite or
undefined number take no part, and only vectors of one length are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
RADII = 0.6 * 1.12 ** np.arange(11)      # of the unit sphere's 2 at most; the last takes in everything
VECTORS = 16_384                         # of a block
QUERIES = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors have equal cosines wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


class CollisionIndex:
    """Sorted projections of some vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.lines = np.random.default_rng(7).standard_normal((PROJECTIONS, vectors.shape[1]))
        places = self.lines @ _unit(vectors).T
        self.order = np.argsort(places, axis=1).astype(np.int32)
        self.places = np.take_along_axis(places, self.order, axis=1)
        # of a vector just within the radius, 68 % of the projections lie in the windows, give or take this
        self.enough = PROJECTIONS * 0.683 - 2 * np.sqrt(PROJECTIONS * 0.683 * 0.317)

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the places of at least its ``k`` nearest, and their cosines; ``own`` is left out."""
        centres = self.lines @ _unit(queries).T
        edges = np.array([[np.searchsorted(p, np.concatenate([c - r, c + r])) for r in RADII]
                          for p, c in zip(self.places, centres, strict=True)]).reshape(PROJECTIONS, len(RADII), 2, -1)
        found = []
        for q, query in enumerate(queries):
            collisions, seen = np.zeros(len(self.vectors), np.int64), np.zeros(len(self.vectors), bool)
            if own[q] >= 0:
                seen[own[q]] = True
            near, score = np.zeros(0, np.int64), np.zeros(0)
            low = high = edges[:, 0, 0, q]
            for level, radius in enumerate(RADII):
                wider_low, wider_high = edges[:, level, 0, q], edges[:, level, 1, q]
                high = np.maximum(high, low)
                new = [o[a:b] for o, *ends in zip(self.order, wider_low, low, high, wider_high, strict=True)
                       for a, b in (ends[:2], ends[2:])]
                low, high = wider_low, wider_high
                collisions += np.bincount(np.concatenate(new), minlength=len(collisions))
                last = level == len(RADII) - 1
                more = np.flatnonzero(~seen & (last | (collisions >= self.enough)))
                seen[more] = True
                near = np.concatenate([near, more])
                score = np.concatenate([score, cosines(query, self.vectors[more])])
                if len(score) >= k and 2 - 2 * np.partition(score, -k)[-k] <= radius**2:
                    break
            found.append((near, score))
        return found


def _search(k: int):
    def search(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            index = CollisionIndex(np.stack(vectors["embedding"].to_numpy())[order].astype(float))
            own = np.searchsorted(ids, queries["vec_id"])
            own = np.where(ids[np.minimum(own, len(ids) - 1)] == queries["vec_id"], own, -1)
            found = index.nearest(np.stack(queries["embedding"].to_numpy()).astype(float), own, k)
            for query, (near, score) in zip(queries["vec_id"], found, strict=True):
                best = np.lexsort((ids[near], -score))[:k]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(ids[near[best]])
                out["score"].append(score[best])
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in out.items()})
    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): the ``k`` nearest rows of each query among ``embeddings`` (vec_id, embedding)."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"), is_query.alias("asks"))
               .where(finite & F.exists("embedding", lambda x: x != 0)).withColumn("length", F.size("embedding")))
    amount, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    parts, rounds = -(-amount // VECTORS) or 1, -(-asking // QUERIES) or 1
    own = F.xxhash64("vec_id")
    other = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = vectors.where("asks").select("vec_id", "embedding", "length", F.pmod(own, F.lit(rounds)).cast("int").alias("q"), other(parts).alias("v"))
    given = vectors.select("vec_id", "embedding", "length", F.pmod(own, F.lit(parts)).cast("int").alias("v"), other(rounds).alias("q"))
    near = (asked.groupBy("length", "q", "v").cogroup(given.groupBy("length", "q", "v"))
            .applyInPandas(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
