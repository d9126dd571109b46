"""Ranked lexical search: the best documents for each of a set of query texts.

A document's score for a query is a sum over the query's terms of an impact, which
grows with how rare the term is and how often the document has it, and falls with
the document's length.  All of it is whole numbers, so equal scores are real ties.

The search is NRA (no random access).  Each task turns some thousands of documents
at a time into one list per term, sorted by impact, and reads the lists of a query's
terms from the top down, ever deeper.  Every document has a score interval: what was
read of it, and that plus the next impacts of the lists where it has not been met.
Documents whose upper end is below the score of the last place are out, a document
not met yet can have no more than the sum of the next impacts, and reading stops once
every document still in has an interval of one point.  So membership, order and scores
are exact.  The places filled so far are carried from documents to documents, and the
tasks' results are merged at the end.

Terms are runs of ASCII letters and digits and of any other characters beyond ASCII;
only A to Z are lower-cased.  Null and empty texts have no terms: they are not found, and
such queries find nothing.  Rows of one ``item_id`` make up one query, in which a repeated term
counts once; repeated documents are found as often as they occur.  Texts of any length
are read whole.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.lineage import saved
from vitrine.llm.text_arrays import LOWER, Texts, blocks, local_index, span_hashes, words_of

PLACES = 50
TERMS_AT_ONCE = 1 << 20     # of the queries that one pass over the documents serves
POSTINGS_AT_ONCE = 1 << 20
FIRST_READ = 64             # entries of each list; each further read doubles the depth
MERGE_PARTS = 64

BETWEEN = np.arange(256) < 128
for letters in (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"):
    BETWEEN[list(letters)] = False


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and how many each text has."""
    words = words_of(texts, BETWEEN)
    return span_hashes(LOWER[texts.data], words.starts, words.ends), words.counts


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        hashes, counts = _terms(texts)
        yield pa.record_batch({"item_id": rows.column("item_id").take(pa.array(np.repeat(np.arange(len(rows)), counts))),
                               "term": hashes.view(np.int64)})


@dataclass
class Postings:
    """Which of the searched terms some documents have, and how often."""

    doc: np.ndarray          # row in the batch
    term: np.ndarray         # place in the list of searched terms
    often: np.ndarray
    lengths: np.ndarray      # terms of every row

    @classmethod
    def of(cls, texts: Texts, searched: np.ndarray) -> Postings:
        hashes, lengths = _terms(texts)
        place = np.searchsorted(searched, hashes)
        place[place == len(searched)] = 0
        hit = np.flatnonzero(searched[place] == hashes) if len(searched) else place[:0]
        pairs, often = np.unique(np.repeat(np.arange(len(lengths)), lengths)[hit] * len(searched) + place[hit], return_counts=True)
        return cls(pairs // max(len(searched), 1), pairs % max(len(searched), 1), often, lengths)


@dataclass
class Corpus:
    """What the impacts need to know of all documents."""

    documents: int           # with at least one term
    terms: int
    weights: np.ndarray      # of the searched terms

    def impacts(self, found: Postings) -> np.ndarray:
        length = 50 + 50 * found.lengths[found.doc] * self.documents // max(self.terms, 1)
        return self.weights[found.term] * (1_000_000_000 * found.often // (1000 * found.often + 20 * length))


def _statistics(documents: DataFrame, searched: np.ndarray) -> Corpus:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, terms = np.zeros(len(searched), np.int64), 0, 0
        for _, texts in blocks(batches):
            found = Postings.of(texts, searched)
            holding += np.bincount(found.term, minlength=len(searched))
            filled, terms = filled + int((found.lengths > 0).sum()), terms + int(found.lengths.sum())
        held = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.append(held, [-1, -2]), "n": np.append(holding[held], [filled, terms])})

    counts = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    of = dict(zip(counts["term"].tolist(), counts["n"].tolist(), strict=True))
    n = of.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * of.get(i, 0) + 1))) for i in range(len(searched))]
    return Corpus(n, of.get(-2, 0), np.array(weights, np.int64))


class ImpactLists:
    """For each term the documents that have it, those with the greatest impact first."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> None:
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, documents: int, places: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that may be among the best ``places`` and reach the score ``last``."""
        start, end = self.bounds[terms], self.bounds[terms + 1]
        at, depth = start, FIRST_READ
        lower, alive = np.zeros(documents, np.int64), np.ones(documents, bool)
        while True:
            upto = np.minimum(at + depth, end)
            for a, b in zip(at.tolist(), upto.tolist(), strict=True):
                lower[self.doc[a:b]] += self.impact[a:b]
            at, depth = upto, depth * 2
            unread = at < end
            following = self.impact[at[unread]]
            open_ends = np.full(documents, following.sum())
            for a, b, impact in zip(start[unread].tolist(), at[unread].tolist(), following.tolist(), strict=True):
                open_ends[self.doc[a:b]] -= impact
            if documents > places:
                last = max(last, np.partition(lower, documents - places)[documents - places])
            alive &= lower + open_ends >= max(last, 1)
            if not open_ends[alive].any():
                found = np.flatnonzero(alive)
                return found, lower[found]


def _search(documents: DataFrame, queries: list[tuple[int | None, np.ndarray]], searched: np.ndarray, corpus: Corpus,
            places: int) -> DataFrame:
    """Each task's best documents for each query (item_id, places in ``searched``)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]     # documents, scores
        held: list[tuple[np.ndarray, ...]] = []

        def place() -> None:
            ids = np.concatenate([h[0] for h in held])
            first = np.cumsum([0] + [len(h[0]) for h in held])
            doc = np.concatenate([h[1] + f for h, f in zip(held, first[:-1], strict=True)])
            lists = ImpactLists(doc, *(np.concatenate([h[i] for h in held]) for i in (2, 3)), len(searched))
            for i, (_, terms) in enumerate(queries):
                own = terms[lists.bounds[terms + 1] > lists.bounds[terms]]
                if not len(own):
                    continue
                docs, scores = best[i]
                found, more = lists.best(own, len(ids), places, scores[-1] if len(scores) == places else 0)
                docs, scores = np.concatenate([docs, ids[found]]), np.concatenate([scores, more])
                order = np.lexsort((docs, -scores))[:places]
                best[i] = docs[order], scores[order]
            held.clear()

        for rows, texts in blocks(batches):
            found = Postings.of(texts, searched)
            impact = corpus.impacts(found)
            telling = impact > 0
            held.append((rows.column("doc_id").to_numpy(), found.doc[telling], found.term[telling], impact[telling]))
            if sum(len(h[1]) for h in held) >= POSTINGS_AT_ONCE:
                place()
        if held:
            place()
        query, _ = local_index(np.array([len(docs) for docs, _ in best], np.int64))
        ids = pa.array([item for item, _ in queries], pa.int64())
        yield pa.record_batch({"item_id": ids.take(pa.array(query)),
                               "doc_id": np.concatenate([docs for docs, _ in best]),
                               "score": np.concatenate([scores for _, scores in best])})

    return documents.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, places: int = PLACES) -> DataFrame:
    """(item_id, rank, doc_id, score): the best ``places`` of ``documents`` (doc_id, text) for ``queries`` (item_id, text).

    Only scores above 0 count; equal scores rank by ascending doc_id.  The documents are read
    twice for every ``TERMS_AT_ONCE`` terms of the queries.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = saved(queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
                  .mapInArrow(_query_terms, "item_id long, term long").distinct())
    passes = -(-terms.count() // TERMS_AT_ONCE)
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow().sort_by(
            [("item_id", "ascending"), ("term", "ascending")])
        hashes = own.column("term").to_numpy().view(np.uint64)
        searched, place = np.unique(hashes, return_inverse=True)
        items = own.column("item_id").to_pylist()
        starts = [i for i, item in enumerate(items) if not i or item != items[i - 1]]
        asked = [(items[a], place[a:b]) for a, b in zip(starts, [*starts[1:], len(items)], strict=True)]
        if asked:
            found = found.union(_search(documents, asked, searched, _statistics(documents, searched), places))
    order = [F.col("score").desc(), F.col("doc_id")]
    # in two steps, so that one query's results from many tasks are not ranked in one
    for part in ([F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))], []):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", *part).orderBy(*order))).where(
            F.col("rank") <= places)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to look for leaked benchmarks."""
    return best_documents(*(spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark")))
