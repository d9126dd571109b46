"""Words, lines and shingles of whole text columns as numpy arrays.

An Arrow string column is one byte buffer with offsets.  The functions here
find and hash every word, line or run of words of that buffer at once, so a
task never loops over words in Python.  A word is a maximal run of bytes other
than space and the five control characters from tab to carriage return.

Hashes are 64-bit: a polynomial over the values of a span (differences of one
running sum), mixed at the end.  Equal spans always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BASE = 0xD6E8FEB86659FD93
BLOCK_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full((2, size), 1, np.uint64)
            steps[0, 1:] = BASE
            steps[1, 1:] = pow(BASE, -1, 1 << 64)
            cls.up, cls.down = np.cumprod(steps, axis=1)
        return cls.up[:n], cls.down[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
    up, down = _Powers.first(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some rows' texts: ``data[bounds[i]:bounds[i + 1]]`` are the UTF-8 bytes of text i."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Spans:
    """Word or line positions in ``Texts.data``; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def texts_of(column: pa.Array) -> Texts:
    """The texts of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def cut(batch: pa.RecordBatch, columns: list[str], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes of text in ``columns``, or one row with more."""
    if not batch.num_rows:
        return
    lengths = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts record batches so that each part holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        for rows in cut(batch, [column], size):
            yield rows, texts_of(rows.column(column))


def words_of(texts: Texts, between: np.ndarray = SPACE) -> Spans:
    """The words of every text; ``between`` marks the bytes that separate words."""
    inside = ~between[texts.data]
    first, last = inside.copy(), inside.copy()
    if len(inside):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        at = texts.bounds[:-1][texts.bounds[:-1] < len(inside)]
        first[at] = inside[at]
        at = texts.bounds[1:][texts.bounds[1:] > 0] - 1
        last[at] = inside[at]
    starts = np.flatnonzero(first)
    return Spans(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.bounds))


def local_index(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each member's group, and its place there from 0."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def shingles_of(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the bounds of each text's hashes.

    A text of fewer words has its whole sequence as one; a text without words has none.
    """
    counts = np.diff(bounds)
    amounts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text, place = local_index(amounts)
    starts = bounds[text] + place
    hashes = span_hashes(word_hashes, starts, np.minimum(starts + size, bounds[text + 1]))
    return hashes, np.concatenate([[0], np.cumsum(amounts)])
