"""Packing tokenised examples into training sequences by vector bin packing.

A sequence has room for three things at once: tokens, segments (pieces of
examples) and loss-bearing tokens.  An open sequence takes the example with the
greatest dot product between its needs and the room left, among those that fit,
so it prefers examples that use what the sequence has most of.  Once none fits,
the rest of the sequence is filled with the start of the longest example, whose
remainder waits for a later sequence; only gaps under ``LEAST_PIECE`` tokens are
padded.

Each task packs the rows of its own partition, a few thousand examples at a
time, and carries what is left to the next ones.  So there is no shuffle, memory
does not grow with the data, and a task that is run again replaces its own
sequences only.

An example's prompt, if a prompt column is named, bears no loss; everything else
does, with the end mark.  Null and empty texts give the end mark alone.
Repeated rows are packed as often as they occur.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from re import compile as pattern

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENS = 2048
SEGMENTS = 64
LEAST_PIECE = 32
END = 1
AT_ONCE = 4096     # examples considered together

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(1)
def token_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """The byte-level BPE whose ranks ``ranks_file`` lists, as a function from text to ids."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    full = tiktoken.Encoding("full", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    # the look-ahead matters only after two white-space characters, and takes a third of the time
    quick = tiktoken.Encoding("quick", pat_str=SPLIT.replace(r"\s+(?!\S)|", ""), mergeable_ranks=ranks, special_tokens={})
    odd = pattern(r"\s\s|<\|endoftext\|>").search
    return lambda text: full.encode(text, allowed_special="all") if odd(text) else quick.encode_ordinary(text)


class Packer:
    """Places examples (tokens, and from which one on they bear loss) into sequences."""

    def __init__(self, tokens: int, segments: int, loss: int) -> None:
        self.limits = np.array([tokens, segments, loss])
        self.waiting: list[tuple[int, int, int, int]] = []     # example, start, end, start of its loss
        self.sequences = 0

    def _needs(self, start: int, end: int, loss_from: int) -> tuple[int, int, int]:
        return end - start, 1, max(0, end - max(start, loss_from))

    def _longest(self, start: int, loss_from: int, room: np.ndarray) -> int:
        """Where a piece from ``start`` has to end at the latest."""
        return int(min(start + room[0], max(start, loss_from) + room[2]))

    def add(self, example: int, length: int, loss_from: int) -> Iterator[tuple[int, int, int, int, int]]:
        start = 0
        while length - start >= self.limits[0] or self._needs(start, length, loss_from)[2] > self.limits[2]:
            stop = self._longest(start, loss_from, self.limits)
            yield example, start, stop, self.sequences, 0
            self.sequences += 1
            start = stop
        if start < length:
            self.waiting.append((example, start, length, loss_from))

    def place(self, keep: int) -> Iterator[tuple[int, int, int, int, int]]:
        """(example, start, end, sequence, offset) until at most ``keep`` examples wait."""
        needs = np.array([self._needs(*w[1:]) for w in self.waiting], np.int64).reshape(-1, 3)
        alive, waiting = np.arange(len(needs)), self.waiting
        while len(alive) > keep:
            room, offset, gone = self.limits.copy(), 0, np.zeros(len(alive), bool)
            while True:
                worth = needs[alive] @ (room / self.limits**2)
                worth[gone | (needs[alive] > room).any(axis=1)] = -1
                best = int(worth.argmax())
                if worth[best] < 0:
                    break
                example, start, end, _ = waiting[alive[best]]
                yield example, start, end, self.sequences, offset
                offset += end - start
                room -= needs[alive[best]]
                gone[best] = True
                if gone.all():
                    break
            alive = alive[~gone]
            if len(alive) and room[0] >= LEAST_PIECE and room[1]:
                longest = alive[needs[alive, 0].argmax()]
                example, start, end, loss_from = waiting[longest]
                stop = self._longest(start, loss_from, room)
                if stop - start >= LEAST_PIECE:
                    yield example, start, stop, self.sequences, offset
                    waiting[longest] = example, stop, end, loss_from
                    needs[longest] = self._needs(stop, end, loss_from)
            self.sequences += 1
        self.waiting = [waiting[i] for i in alive]


def pack_examples(examples: DataFrame, ranks_file: str, prompt: str | None = None, tokens: int = TOKENS,
                  segments: int = SEGMENTS, loss_tokens: int = TOKENS) -> DataFrame:
    """The pieces of every row of ``examples`` (doc_id, text) and where they lie.

    Columns: doc_id, start (its tokens before the piece), ids (binary, four
    little-endian bytes each), doc_tokens, sequence_id, offset.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = token_encoder(ranks_file), Packer(tokens, segments, loss_tokens)
        first_id = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int, bytes]] = {}     # of waiting examples: document and ids

        def written(pieces: Iterator[tuple[int, int, int, int, int]]) -> Iterator[pa.RecordBatch]:
            rows = [(held[e][0], start, held[e][1][4 * start:4 * end], len(held[e][1]) // 4, first_id + sequence, offset)
                    for e, start, end, sequence, offset in pieces]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        number = 0
        for batch in batches:
            for doc, text, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                prefix = encode(before) if before else []
                held[number] = doc, array("I", [*prefix, *encode(text or ""), END]).tobytes()
                yield from written(packer.add(number, len(held[number][1]) // 4, len(prefix)))
                number += 1
                if len(packer.waiting) >= AT_ONCE:
                    yield from written(packer.place(AT_ONCE // 4))
                    held = {w[0]: held[w[0]] for w in packer.waiting}
        yield from written(packer.place(0))

    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return (examples.select(F.col("doc_id").cast("long"), "text",
                            (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))
            .mapInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences, with a checksum of each piece."""
    pieces = pack_examples(spark.read.parquet(f"{source_dir}/documents.parquet"), default_ranks_file())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
