"""Toxic text by a bidirectional gated recurrent network with attention pooling.

A word is the sum of its own vector and the mean vector of its character
trigrams, so unseen forms of a toxic stem still count.  The network reads
windows of ``WINDOW`` words in both directions, weighs the states by attention
and gives one number a window; windows overlap by half and cover the whole
text, and the greatest number is the text's.  A logistic curve turns it into a
probability.

Only whole texts are labelled, so training starts with any window of a toxic
text and then goes on with the one that the network finds most toxic.  It runs
in numpy on a bounded sample of labelled texts; scoring reads all windows of a
block of texts at once.  Null and empty texts are one window without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitrine.llm.labelled import ACCEPTED, fit_probability, fold, labelled_texts, probability
from vitrine.llm.text_arrays import LOWER, SPACE, Texts, blocks, local_index, mix, span_hashes, words_of

WINDOW = 32
STEP = WINDOW // 2
WORDS = 1 << 15       # rows of the hashed tables of words and of trigrams
TRIGRAMS = 1 << 13
SIZE = 8              # of a vector and of the state in one direction
EXAMPLES = 2500       # labelled texts of each kind
LONGEST_EXAMPLE = 20_000
STEPS = 700           # of training, each over BATCH windows
BATCH = 256
TOXIC_SHARE = 0.2     # of a corpus, for the probabilities
AT_ONCE = 4096        # windows scored together


@dataclass
class Words:
    """The different words of some texts, and the windows over them; 0 stands for no word."""

    own: np.ndarray           # row of each different word in the table of words
    trigrams: np.ndarray      # rows of their trigrams, one word's after the other's
    counts: np.ndarray        # how many trigrams each has
    windows: np.ndarray       # (window, place): the word there
    texts: np.ndarray         # the windows' texts


def read_words(texts: Texts) -> Words:
    data = LOWER[texts.data]
    words = words_of(texts)
    _, first, which = np.unique(span_hashes(data, words.starts, words.ends), return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    hashes = span_hashes(data, starts, ends)
    # a trigram for each byte of a word: it and its neighbours, where white space ends the word
    word, place = local_index(ends - starts)
    at = starts[word] + place
    letters = np.pad(np.where(SPACE[data], 0, data), 1).astype(np.uint64)
    left = np.where(place > 0, letters[at], 0).astype(np.uint64)
    right = np.where(at + 1 < ends[word], letters[at + 2], 0).astype(np.uint64)
    trigrams = mix(left << np.uint64(16) | letters[at + 1] << np.uint64(8) | right) % np.uint64(TRIGRAMS)

    amounts = np.maximum(-(-(words.counts - WINDOW) // STEP), 0) + 1
    text, window = local_index(amounts)
    inside = words.bounds[text][:, None] + window[:, None] * STEP + np.arange(WINDOW)
    padded = np.append(which + 1, 0)
    windows = np.where(inside < words.bounds[text + 1][:, None], padded[np.minimum(inside, len(which))], 0)
    return Words((hashes % np.uint64(WORDS)).astype(np.int64), trigrams.astype(np.int64), ends - starts, windows, text)


def read_all(texts: list[str]) -> Words:
    """The words of many texts, read a few at a time to save memory."""
    parts, words, first = [], 0, 0
    for at in range(0, len(texts), 200):
        data = [t.encode() for t in texts[at:at + 200]]
        part = read_words(Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])))
        part.windows = np.where(part.windows > 0, part.windows + words, 0)
        part.texts = part.texts + first
        words, first = words + len(part.own), first + len(data)
        parts.append(part)
    return Words(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Words)))


def _summed(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[first]], np.add.reduceat(rows[order], first, axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The weights, scoring and one step of training."""

    def __init__(self) -> None:
        random = np.random.default_rng(3)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "words": draw(WORDS, SIZE, scale=0.1), "trigrams": draw(TRIGRAMS, SIZE, scale=0.1),
            "in": draw(2, SIZE, 3 * SIZE, scale=0.5), "state": draw(2, SIZE, 3 * SIZE, scale=0.3),
            "bias": np.zeros((2, 3 * SIZE), np.float32), "attend": draw(2 * SIZE, scale=0.3),
            "out": draw(2 * SIZE, scale=0.5), "level": np.zeros(1, np.float32)}
        self.squares = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}

    def vectors(self, words: Words) -> np.ndarray:
        """A vector for each different word; the first, all zero, for none."""
        w, out = self.weights, np.zeros((len(words.own) + 1, SIZE), np.float32)
        if len(words.own):
            starts = np.cumsum(words.counts) - words.counts
            out[1:] = w["words"][words.own] + np.add.reduceat(
                w["trigrams"][words.trigrams], starts, axis=0) / words.counts[:, None]
        return out

    def _read(self, gates: np.ndarray, windows: np.ndarray, d: int, keep: list | None) -> np.ndarray:
        """States (place, window, SIZE) in direction ``d``; ``keep`` gets what going back needs."""
        h = np.zeros((len(windows), SIZE), np.float32)
        states = np.empty((WINDOW, *h.shape), np.float32)
        for t in range(WINDOW) if d == 0 else reversed(range(WINDOW)):
            g, s = gates[d][windows[:, t]], h @ self.weights["state"][d]
            zr = _sigmoid(g[:, :2 * SIZE] + s[:, :2 * SIZE])
            z, r = zr[:, :SIZE], zr[:, SIZE:]
            new = np.tanh(g[:, 2 * SIZE:] + r * s[:, 2 * SIZE:])
            if keep is not None:
                keep.append((t, h, z, r, new, s[:, 2 * SIZE:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def _gates(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["in"] + self.weights["bias"][:, None]

    def _pooled(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = states @ self.weights["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        return weight, np.einsum("tb,tbs->bs", weight, states)

    def score(self, words: Words) -> np.ndarray:
        """One number for each window."""
        gates, found = self._gates(self.vectors(words)), []
        for at in range(0, len(words.windows), AT_ONCE):
            windows = words.windows[at:at + AT_ONCE]
            states = np.concatenate([self._read(gates, windows, d, None) for d in (0, 1)], axis=2)
            found.append(self._pooled(states)[1] @ self.weights["out"] + self.weights["level"][0])
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def _learn(self, name: str, slope: np.ndarray, rows: np.ndarray | None = None, rate: float = 0.05) -> None:
        if rows is not None and len(rows):
            rows, slope = _summed(slope, rows)
        at = slice(None) if rows is None else rows
        self.squares[name][at] += slope**2
        self.weights[name][at] -= rate * slope / np.sqrt(self.squares[name][at])

    def train(self, words: Words, chosen: np.ndarray, toxic: np.ndarray) -> None:
        """One step down the slope of the logistic loss over the ``chosen`` windows."""
        w = self.weights
        used, windows = np.unique(words.windows[chosen], return_inverse=True)
        windows = windows.reshape(len(chosen), WINDOW)
        real = used[used > 0] - 1
        starts = np.cumsum(words.counts) - words.counts
        word, place = local_index(words.counts[real])
        own = Words(words.own[real], words.trigrams[starts[real][word] + place], words.counts[real], windows, chosen)
        vectors = self.vectors(own)[int(used[0] > 0):]
        gates, kept = self._gates(vectors), ([], [])
        states = np.concatenate([self._read(gates, windows, d, kept[d]) for d in (0, 1)], axis=2)
        weight, pooled = self._pooled(states)
        error = (_sigmoid(pooled @ w["out"] + w["level"][0]) - toxic).astype(np.float32) / len(chosen)

        to_pooled = error[:, None] * w["out"]
        to_weight = weight * np.einsum("tbs,bs->tb", states, to_pooled)
        to_weight -= weight * to_weight.sum(axis=0)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attend"]
        slopes = {"out": pooled.T @ error, "level": error.sum(keepdims=True),
                  "attend": np.einsum("tb,tbs->s", to_weight, states),
                  "in": np.zeros_like(w["in"]), "state": np.zeros_like(w["state"]), "bias": np.zeros_like(w["bias"])}
        to_vectors = np.zeros_like(vectors)
        for d in (0, 1):
            to_gates = np.empty((WINDOW, len(chosen), 3 * SIZE), np.float32)
            back = np.zeros((len(chosen), SIZE), np.float32)
            for t, h, z, r, new, s in reversed(kept[d]):
                back = back + to_states[t, :, d * SIZE:(d + 1) * SIZE]
                to_new = back * (1 - z) * (1 - new**2)
                to_z, to_r = back * (h - new) * z * (1 - z), to_new * s * r * (1 - r)
                to_gates[t] = np.concatenate([to_z, to_r, to_new], axis=1)
                to_state = np.concatenate([to_z, to_r, to_new * r], axis=1)
                slopes["state"][d] += h.T @ to_state
                back = back * z + to_state @ w["state"][d].T
            _, total = _summed(to_gates.reshape(-1, 3 * SIZE), windows.T.ravel())
            slopes["in"][d], slopes["bias"][d] = vectors.T @ total, total.sum(axis=0)
            to_vectors += total @ w["in"][d].T
        for name, slope in slopes.items():
            self._learn(name, slope)
        to_words = to_vectors[int(used[0] == 0):]
        self._learn("words", to_words, own.own)
        self._learn("trigrams", (to_words / own.counts[:, None])[word], own.trigrams)


def _greatest(scores: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The greatest score of each text; every text has a window."""
    return np.maximum.reduceat(scores, np.flatnonzero(np.diff(texts, prepend=-1))) if len(scores) else scores


def fit_toxicity(clean: list[str], toxic: list[str]) -> tuple[Network, tuple[float, float]]:
    """The network, and the curve from a text's number to its probability."""
    network = Network()
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    if not len(clean) or not len(toxic):
        return network, fit_probability(np.zeros(len(labels)), labels)
    words = read_all([*clean, *toxic])
    random = np.random.default_rng(4)
    first = np.flatnonzero(np.diff(words.texts, prepend=-1))
    amounts = np.diff(np.append(first, len(words.texts)))
    turns = max(4, STEPS * BATCH // (4 * len(first)))
    for turn in range(turns):
        chosen = first + (random.random((4, len(first))) * amounts).astype(np.int64)
        if turn >= turns // 4:
            order = np.lexsort((network.score(words), words.texts))
            chosen[:2] = order[first + amounts - 1]      # also of clean texts: what is wrongly found toxic
            chosen = np.where((labels == 1) & (np.arange(4) > 1)[:, None], chosen[0], chosen)
        chosen, wanted = chosen.ravel(), np.tile(labels, 4)
        order = random.permutation(len(chosen))
        for at in range(0, len(order), BATCH):
            network.train(words, chosen[order[at:at + BATCH]], wanted[order[at:at + BATCH]])
    return network, fit_probability(_greatest(network.score(words), words.texts), labels, TOXIC_SHARE)


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``documents`` with ``score``, the probability that a text is toxic.

    ``labels`` (doc_id, toxic 0 or 1) teach it; ``usable`` says which of them may.
    A ``score`` column of ``documents`` is replaced.
    """
    usable = F.lit(True) if usable is None else usable
    network, curve = fit_toxicity(*labelled_texts(documents, labels, "toxic", usable, EXAMPLES, LONGEST_EXAMPLE))
    network.squares = {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            words = read_words(texts)
            found = probability(_greatest(network.score(words), words.texts).astype(float), curve)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found)], [*rows.schema.names, "score"])

    documents = documents.drop("score")
    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out to measure it."""
    documents, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold(3) == 1
    return (score_toxicity(documents.select("doc_id", "text"), labels, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
