"""Quality rules learned from labelled texts as an ordered list of threshold conditions.

Each text is described by a few counts.  Sequential covering learns rules such
as "over 0.4 symbols a word and under 5 characters a word: bad": a rule grows by
the condition that separates bad from good examples best, loses conditions that
don't hold up on examples set aside, and takes what it covers out of the rest.
A rule that isn't precise on the examples set aside ends the list, and texts
that no rule covers are good.  The list is an ordinary Spark expression over the
counts, so it can be read, edited and run without any model.

Before the learned rules, texts of under ``LEAST_WORDS`` words fail, and texts
over half of whose words lie in repeated runs of three words.  Null and empty
texts have no words and fail.  Repeated rows are judged alike; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.labelled import some_labels
from vitrine.llm.text_arrays import Texts, blocks, local_index, mix, span_hashes, words_of

LEAST_WORDS = 50
SYMBOLS = "#*$%&|<>"
EXAMPLES = 5000        # labelled texts of each kind
PRECISION = 0.85       # of a rule, on examples set aside
CONDITIONS = 4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_same_words"]
#: What conditions look at: one count for each of another.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"), "repeated_share": ("n_repeat_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"), "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"), "marks_per_word": ("n_marks", "n_words"),
    "same_word_share": ("n_same_words", "n_words"),
}

_KIND = np.zeros((4, 256), np.int8)
_KIND[0, 128:192] = 1                                   # further bytes of a character
_KIND[1, list(SYMBOLS.encode())] = 1
_KIND[2, ord("A"):ord("Z") + 1] = 1
_KIND[3, list(b"!?.,;:")] = 1


def _by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set for each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _equal(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which have occurred there before."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    several = later.copy()
    several[order[:-1]] |= same
    return several, later


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """``COUNTS`` of every text."""
    data, words = texts.data, words_of(texts)
    hashes = span_hashes(data, words.starts, words.ends)
    more, symbols, capitals, marks = (_by_text(kind[data], texts.bounds) for kind in _KIND)
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])

    text, place = local_index(np.maximum(words.counts - 2, 0))
    at = words.bounds[text] + place
    several, _ = _equal(span_hashes(hashes, at, at + 3), text)
    covered = np.zeros(len(hashes), bool)
    for step in range(3):
        covered[at[several] + step] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    line_text, _ = local_index(np.diff(np.searchsorted(breaks, texts.bounds)) + 1)
    full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    _, later = _equal(span_hashes(data, starts[full], ends[full]), line_text[full])

    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.bounds[:-1][words.counts > 0]] = False
    return {"n_words": words.counts.astype(np.int64), "word_chars": np.diff(letters[words.bounds]) - more,
            "n_symbols": symbols, "n_dup_lines": np.bincount(line_text[full][later], minlength=len(texts)),
            "n_repeat_words": _by_text(covered, words.bounds), "n_capitals": capitals, "n_marks": marks,
            "n_same_words": _by_text(same, words.bounds)}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        yield pa.record_batch({"doc_id": rows.column("doc_id"), **text_counts(texts)})


def count_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, ``COUNTS``...) of every row."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]))


Condition = tuple[str, bool, float]      # ratio, whether it is to be over the threshold, threshold


def _covered(rule: list[Condition], examples: pd.DataFrame) -> np.ndarray:
    return reduce(and_, [(examples[name] > limit) == over for name, over, limit in rule], pd.Series(True, examples.index)).to_numpy()


def _precision(rule: list[Condition], examples: pd.DataFrame) -> float:
    """Share of bad examples among those covered, as if one good one were covered besides."""
    bad = examples["bad"][_covered(rule, examples)]
    return bad.sum() / (len(bad) + 1)


def _grow(examples: pd.DataFrame) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < CONDITIONS and len(examples) and not examples["bad"].all():
        best, start = (0.0, None), np.log2(max(examples["bad"].mean(), 1e-9))
        for name in RATIOS:
            values = examples[name].to_numpy()
            order = np.argsort(values, kind="stable")
            ordered, bad = values[order], np.cumsum(examples["bad"].to_numpy()[order])
            cuts = np.flatnonzero(np.diff(ordered))
            for over in (False, True):
                inside = bad[-1] - bad[cuts] if over else bad[cuts]
                amount = len(ordered) - 1 - cuts if over else cuts + 1
                gain = inside * (np.log2(np.maximum(inside, 1e-9) / amount) - start)
                if len(cuts) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = gain.max(), (name, over, float((ordered[at] + ordered[at + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        examples = examples[_covered(rule[-1:], examples)]
    return rule


def learn_rules(examples: pd.DataFrame) -> list[list[Condition]]:
    """Rules for bad texts, in order, from examples with ``RATIOS`` and ``bad``; every third is set aside."""
    aside = np.arange(len(examples)) % 3 == 2
    grown, aside, rules = examples[~aside], examples[aside], []
    while grown["bad"].any():
        rule = _grow(grown)
        while len(rule) > 1:
            shorter = max((rule[:i] + rule[i + 1:] for i in range(len(rule))), key=lambda r: _precision(r, aside))
            if _precision(shorter, aside) < _precision(rule, aside):
                break
            rule = shorter
        if not rule or _precision(rule, aside) < PRECISION:
            break
        rules.append(rule)
        grown, aside = (x[~_covered(rule, x)] for x in (grown, aside))
    return rules


def _ratio(name: str) -> Column:
    top, bottom = RATIOS[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def rules_expression(rules: list[list[Condition]]) -> Column:
    """Whether the ordered rules let a text pass."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(and_, [_ratio(n) > limit if over else _ratio(n) <= limit for n, over, limit in rule]), False)
    return verdict.otherwise(True) if rules else F.lit(True)


def judge_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, ``COUNTS``..., base_failed, kept) of every row; ``labels`` (doc_id, quality 0 or 1) teach the rules."""
    chosen = some_labels(labels, "quality", F.lit(True), EXAMPLES)
    examples = count_texts(documents.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    examples = (examples.join(F.broadcast(chosen), "doc_id").where(F.col("n_words") >= LEAST_WORDS)
                .select((F.col("label") == 0).alias("bad"), *[_ratio(n).alias(n) for n in RATIOS], F.xxhash64("doc_id").alias("order"))
                .toPandas().sort_values(["order", *RATIOS], ignore_index=True))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (count_texts(documents).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & rules_expression(learn_rules(examples))))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_texts(documents, labels).select("doc_id", *COUNTS[:5], "base_failed", "kept")
