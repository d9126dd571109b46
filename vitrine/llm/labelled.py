"""Labelled examples for classifiers, and turning their raw scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = 0.7     # a score from here on counts as label 1


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def some_labels(labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """(doc_id, label) of at most ``most`` documents labelled 0 and as many labelled 1.

    Which ones is decided by a hash of the document id, so equal tables give equal examples.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).where(usable)
    zero, one = (labels.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                 for value in (0, 1))
    return zero.union(one)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                   most: int, most_chars: int) -> tuple[list[str], list[str]]:
    """Texts labelled 0 and 1: of each at most ``most``, none over ``most_chars`` characters."""
    texts = documents.select("doc_id", "text").where(F.length("text") <= most_chars)
    rows = (texts.join(F.broadcast(some_labels(labels, label, usable, most)), "doc_id")
            .select("label", "text", F.xxhash64("doc_id").alias("order"), "doc_id").collect())
    rows.sort(key=lambda row: (row.order, row.doc_id, row.text))
    return tuple([row.text for row in rows if row.label == value] for value in (0, 1))


def fit_probability(scores: np.ndarray, labels: np.ndarray, share: float = 0.5) -> tuple[float, float]:
    """(slope, offset) of the logistic curve from scores to the probability of label 1.

    ``share`` is the share of label 1 to reckon with, whatever it is in the examples.  Without examples of both, the curve is flat at what is known.
    """
    ones = labels.sum()
    if not 0 < ones < len(labels):
        return 0.0, 0.0 if not len(labels) else 3.0 if ones else -3.0
    centre, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - centre) / spread, np.ones(len(scores))], axis=1)
    weight = np.where(labels == 1, share / ones, (1 - share) / (len(labels) - ones))
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + 1e-4 * curve
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0] / spread), float(curve[1] - curve[0] * centre / spread)


def probability(scores: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * scores + curve[1], -30, 30)))
