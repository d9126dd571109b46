"""Removing passages that an earlier document already has.

A window is 13 consecutive words.  Every word covered by a window that also
starts in a document with a smaller id is removed, so the first copy of a
passage stays whole and later ones go.

Matching is by suffix automata.  Each window is represented by its anchor, the
run of four words with the least hash in it, which depends on the window's
words only: equal windows have equal anchors at equal places.  Only anchors
that several documents share are followed up.  The words around each such anchor,
equal ones once, go to the shard of the anchor, where a suffix automaton of the surroundings
seen so far, in order of document id, gives the matching statistics of the next
one: wherever the longest match reaches 13 words, a window is a repeat.  Every
shard's automaton is as large as the different surroundings of one anchor, so
none has to hold the corpus, and no document meets a shard it cannot match.
An anchor with more than ``MOST`` different surroundings, as at the edges of a very
common passage, has no automaton: its windows are spread by their own hashes, and
the least document id of each is its first document.

Null and empty texts have no words and stay as they are.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Spans, Texts, blocks, local_index, span_hashes, words_of

WINDOW = 13
ANCHOR = 4
MOST = 1000                 # different surroundings of one anchor that an automaton takes
REACH = WINDOW - ANCHOR     # words of a window on either side of its anchor, at most


@dataclass
class Anchors:
    """The anchors of some texts: each one's text and hash, and the words of the windows it stands for."""

    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray        # of the first window, in words from the text's start
    first: np.ndarray        # the same, and the end of the last window, in words of all texts
    last: np.ndarray
    around: np.ndarray       # a hash of the words between

    def listed(self, starts: pa.ListArray) -> Anchors:
        """Those whose starts are listed for their text."""
        text = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy())
        chosen = np.isin(self.text << 32 | self.start, text << 32 | starts.flatten().to_numpy().astype(np.int64))
        return Anchors(*(getattr(self, f.name)[chosen] for f in fields(self)))


def anchors_of(texts: Texts, words: Spans) -> Anchors:
    hashes = span_hashes(texts.data, words.starts, words.ends)
    text, start = local_index(np.maximum(words.counts - WINDOW + 1, 0))
    windows = words.bounds[text] + start
    if not len(windows):
        return Anchors(text, hashes[:0], start, start, start, hashes[:0])
    at = np.arange(len(hashes) - ANCHOR + 1)
    grams = span_hashes(hashes, at, at + ANCHOR)
    # the place, in the low bits, makes the first of equal runs the least
    order = (grams & ~np.uint64((1 << 28) - 1)) | at.astype(np.uint64)
    least = np.pad(order, (0, REACH), constant_values=np.iinfo(np.uint64).max)
    for step in (1, 2, 4, 2):
        least = np.minimum(least[:-step], least[step:])
    chosen = (least[windows] & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    begin, end = windows[first], windows[last] + WINDOW
    return Anchors(text[first], grams[chosen[first]], start[first], begin, end, span_hashes(hashes, begin, end))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        found = anchors_of(texts, words_of(texts))
        yield pa.record_batch({"anchor": found.hash.view(np.int64), "doc_id": rows.column("doc_id").take(pa.array(found.text)),
                               "start": found.start.astype(np.int32)})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor: those whose anchor has several documents, or may have in the next partition."""
    held, several = None, True    # rows of the last anchor if it has one document so far; whether it has more
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch] if held else [batch])
        anchor, doc = (table.column(c).to_numpy() for c in ("anchor", "doc_id"))
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(start[1:], len(anchor))
        keep = doc[start] != doc[end - 1]
        if held is None and (last is None or anchor[0] == last):
            keep[0] |= several
        last, several = anchor[-1], bool(keep[-1])
        stop = len(anchor) if several else start[-1]
        held = None if several else table.slice(stop).to_batches()
        yield from table.slice(0, stop).filter(pa.array(np.repeat(keep, end - start)[:stop])).to_batches()
    yield from held or []


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed anchors of each document, with a hash of the words around."""
    for rows, texts in blocks(batches):
        found = anchors_of(texts, words_of(texts)).listed(rows.column("starts"))
        yield pa.record_batch({"anchor": found.hash.view(np.int64), "around": found.around.view(np.int64),
                               "doc_id": rows.column("doc_id").take(pa.array(found.text)),
                               "start": found.start.astype(np.int32)})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed anchors of each document, with the words around, or hashes of the windows for those to ``spread``."""
    for rows, texts in blocks(batches):
        words, data = words_of(texts), texts.data.tobytes()
        found = anchors_of(texts, words).listed(rows.column("starts"))
        apart = found.listed(rows.column("spread"))
        spread = np.isin(found.text << 32 | found.start, apart.text << 32 | apart.start)
        around = [b"" if s else data[a:b] for s, a, b in zip(
            spread.tolist(), words.starts[found.first].tolist(), words.ends[found.last - 1].tolist(), strict=True)]
        amounts = np.where(spread, found.last - found.first - WINDOW + 1, 0)
        anchor, place = local_index(amounts)
        begin = found.first[anchor] + place
        windows = span_hashes(span_hashes(texts.data, words.starts, words.ends), begin, begin + WINDOW)
        yield pa.record_batch({"anchor": found.hash.view(np.int64), "around": found.around.view(np.int64),
                               "first": rows.column("doc_id").take(pa.array(found.text)), "words": pa.array(around, pa.binary()),
                               "windows": pa.ListArray.from_arrays(np.append(0, np.cumsum(amounts)).astype(np.int32), windows.view(np.int64))})


class SuffixAutomaton:
    """All runs of words of the sequences added, each with the number given when it was first added."""

    def __init__(self) -> None:
        self.next, self.link, self.length, self.first = [{}], [-1], [0], [-1]

    def _state(self, after: dict, link: int, length: int, first: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, at: int) -> int:
        """A state of its own for the runs that end at ``at`` and are one word longer than those of ``state``."""
        after, link = self.next, self.link
        copy = self._state(after[at].copy(), link[at], self.length[state] + 1, self.first[at])
        while state >= 0 and after[state].get(word) == at:
            after[state][word] = copy
            state = link[state]
        link[at] = copy
        return copy

    def add(self, sequence: list[bytes], number: int) -> None:
        after, link, length = self.next, self.link, self.length
        end = 0
        for word in sequence:
            at = after[end].get(word)
            if at is not None:
                end = at if length[at] == length[end] + 1 else self._split(end, word, at)
                continue
            state, end = end, self._state({}, 0, length[end] + 1, number)
            while state >= 0 and word not in after[state]:
                after[state][word] = end
                state = link[state]
            if state >= 0:
                at = after[state][word]
                link[end] = at if length[at] == length[state] + 1 else self._split(state, word, at)

    def matches(self, sequence: list[bytes], size: int) -> list[int]:
        """For each window of ``size`` words: the number it was first added with, or -1."""
        after, link, length, first = self.next, self.link, self.length, self.first
        state = matched = 0
        found = []
        for word in sequence:
            while state and word not in after[state]:
                state = link[state]
                matched = length[state]
            if word in after[state]:
                state, matched = after[state][word], matched + 1
            while state and length[link[state]] >= size:
                state = link[state]
                matched = length[state]
            found.append(first[state] if matched >= size else -1)
        return found[size - 1:]


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For surroundings sorted by anchor and first document: the first document of each of their windows."""
    names = ["anchor", "around", "first", "words"]
    for_anchor, automaton = None, SuffixAutomaton()
    for batch in batches:
        firsts = []
        for anchor, _, doc, words in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            sequence = words.split()
            if anchor != for_anchor:
                for_anchor, automaton = anchor, SuffixAutomaton()
            firsts.append([doc if seen < 0 else seen for seen in automaton.matches(sequence, WINDOW)])
            automaton.add(sequence, doc)
        yield pa.record_batch({"anchor": batch.column("anchor"), "around": batch.column("around"),
                               "firsts": pa.array(firsts, pa.list_(pa.int64()))})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the windows listed in ``repeats``: bit i of ``windows`` is the window from word start + i."""
    for rows, texts in blocks(batches):
        words, data = words_of(texts), texts.data.tobytes()
        repeats = rows.column("repeats").to_pylist()
        removed, kept = np.zeros(len(rows), np.int64), []
        for i, found in enumerate(repeats):
            own = data[texts.bounds[i]:texts.bounds[i + 1]].split()
            if found:
                edge = np.zeros(len(own) + 1, np.int64)
                start = np.array([(r["start"] + k) for r in found for k in range(REACH + 1) if r["windows"] >> k & 1])
                np.add.at(edge, start, 1)
                np.add.at(edge, start + WINDOW, -1)
                keep = np.cumsum(edge[:-1]) == 0
                removed[i] = len(own) - keep.sum()
                own = [own[k] for k in np.flatnonzero(keep)]
            kept.append(b" ".join(own))
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": words.counts.astype(np.int64),
                               "n_removed": removed, "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``documents`` (doc_id, text).

    ``kept_text`` holds the words that stay, joined by one space.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = (documents.mapInArrow(_anchors, "anchor long, doc_id long, start int")
              .repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor", "doc_id")
              .mapInArrow(_shared, "anchor long, doc_id long, start int"))
    starts = shared.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    occurrences = documents.join(starts, "doc_id", "left").mapInArrow(
        _occurrences, "anchor long, around long, doc_id long, start int")
    # of equal surroundings, the first document's speak for all
    different = occurrences.groupBy("anchor", "around").agg(F.min(F.struct("doc_id", "start")).alias("at"))
    common = different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MOST)
    starts = (different.join(common, "anchor", "left").groupBy("at.doc_id")
              .agg(F.collect_list("at.start").alias("starts"),
                   F.collect_list(F.when(F.col("n").isNotNull(), F.col("at.start"))).alias("spread")))
    surroundings = documents.join(starts, "doc_id", "left").mapInArrow(
        _surroundings, "anchor long, around long, first long, words binary, windows array<long>")
    firsts = (surroundings.where("size(windows) = 0").select("anchor", "around", "first", "words")
              .repartition("anchor").sortWithinPartitions("anchor", "first")
              .mapInArrow(_first_documents, "anchor long, around long, firsts array<long>"))
    spread = surroundings.select("anchor", "around", "first", F.posexplode("windows").alias("place", "window"))
    seen = spread.groupBy("window").agg(F.min("first").alias("seen"))
    firsts = firsts.union(spread.join(seen, "window").groupBy("anchor", "around").agg(F.transform(
        F.array_sort(F.collect_set(F.struct("place", "seen"))), lambda window: window.seen).alias("firsts")))
    windows = F.aggregate(F.transform("firsts", lambda first, i: F.when(
        first < F.col("doc_id"), F.call_function("shiftleft", F.lit(1), i)).otherwise(0)), F.lit(0), lambda a, b: a + b)
    repeats = (occurrences.join(firsts, ["anchor", "around"])
               .select("doc_id", "start", windows.alias("windows")).where("windows <> 0")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats")))
    return documents.join(repeats, "doc_id", "left").mapInArrow(
        _without, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document keeps and loses, with the SHA-256 of what it keeps."""
    kept = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
