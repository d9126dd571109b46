"""Text quality by how well examples help to compress a text.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text is compressed with each, and the difference of the two
sizes, divided by the text's length, is its raw score: good text is smaller with
the good dictionary.  A logistic curve fitted on further labelled texts turns it
into a probability.

Texts are compressed in parts of ``PART`` bytes, so that what a long text has
said before doesn't stand in for the dictionary.  A few words tell little, so
short texts lean to the score of ordinary good text; null and empty ones have
it.  Without labelled texts of both kinds, every score is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitrine.llm.labelled import ACCEPTED, fit_probability, fold, labelled_texts, probability
from vitrine.llm.text_arrays import Texts, blocks

PART = 1000
DICTIONARY = 110 << 10
LEVEL = 3
EXAMPLES = 2000       # labelled texts of each kind: half for the dictionaries, half for the curve
LONGEST_EXAMPLE = 20_000
EVERY_TEXT = 60, 0.05     # every text counts as having so many more bytes, with this difference for each
GOOD_SHARE = 0.9      # of a corpus: most of it is good, and a good text lost costs more than a bad one kept


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the curve from size difference to probability."""

    dictionaries: tuple[bytes, bytes] | None
    curve: tuple[float, float]

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return made

    def differences(self, texts: Texts) -> np.ndarray:
        if not self.dictionaries:
            return np.zeros(len(texts))
        bad, good = self._compressors()
        found = np.zeros(len(texts))
        for i, (a, b) in enumerate(zip(texts.bounds, texts.bounds[1:], strict=False)):
            parts = [texts.data[at:min(at + PART, b)] for at in range(a, b, PART)]
            gain = sum(len(bad.compress(p)) - len(good.compress(p)) for p in parts)
            found[i] = (gain + EVERY_TEXT[0] * EVERY_TEXT[1]) / (b - a + EVERY_TEXT[0])
        return found

    def scores(self, texts: Texts) -> np.ndarray:
        return probability(self.differences(texts), self.curve)


def _joined(texts: list[str]) -> Texts:
    data = [t.encode() for t in texts]
    return Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def _dictionary(texts: list[str]) -> bytes:
    parts = [data[at:at + PART] for data in map(str.encode, texts) for at in range(0, len(data), PART)]
    size = min(DICTIONARY, sum(map(len, parts)) // 8)
    return zstandard.train_dictionary(size, parts, level=LEVEL).as_bytes()


def fit_quality(bad: list[str], good: list[str]) -> QualityModel:
    """A model from texts of both kinds: every other text makes the dictionaries, the rest the curve."""
    try:
        model = QualityModel((_dictionary(bad[::2]), _dictionary(good[::2])), (0.0, 0.0))
    except zstandard.ZstdError:      # too little text for a dictionary
        model = QualityModel(None, (0.0, 0.0))
    rest = [*bad[1::2], *good[1::2]]
    model.curve = fit_probability(model.differences(_joined(rest)),
                                  np.repeat([0, 1], [len(bad[1::2]), len(good[1::2])]), GOOD_SHARE)
    return model


def score_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``documents`` with ``score``, the probability that a text is good.

    ``labels`` (doc_id, quality 0 or 1) teach it; ``usable`` says which of them may.
    A ``score`` column of ``documents`` is replaced.
    """
    usable = F.lit(True) if usable is None else usable
    model = fit_quality(*labelled_texts(documents, labels, "quality", usable, EXAMPLES, LONGEST_EXAMPLE))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(texts))], [*rows.schema.names, "score"])

    documents = documents.drop("score")
    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels is held out to measure it."""
    documents, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold(4) == 2
    return (score_quality(documents.select("doc_id", "text"), labels, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
