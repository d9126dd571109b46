"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of five-word shingles (ASCII
lower-cased) have a Jaccard similarity of at least 0.75.  Candidates come from
hash tables whose keys combine two smaller collections: with m keys on either
side, m * m tables are served by 2 * m keys of ``ROWS`` minhashes each, where
plain banding would compute the minhashes of every table anew.  Documents
sharing a table key are compared on their full shingle sets.

A bucket is what shares a table key.  Its chief is the most central of its documents,
the one whose keys are shared most widely; in a family of copies that is the text that the
others derive from, so most of the family's buckets have the same chief.  What meets in the
buckets of one chief is a family.  First all of it is compared with the chief, which puts
most members into one group.  Then those outside that group are compared with the whole
family, so no link within a bucket is lost.  Comparisons are made in blocks: a task
holds the shingles of up to about ``ASKING`` documents while the others pass by, so a text travels once
for each block and not once for each pair, and large families spread over many tasks.
Documents with equal shingle sets are one node throughout.

Null and empty texts have no shingles and link with nothing.  Texts of fewer
than five words have one shingle, the whole sequence.  Texts of any length are read
whole.  Each row gives one row; rows that share a ``doc_id`` count as one document, in
one group with whatever any of them is linked with.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.lineage import saved
from vitrine.llm.text_arrays import LOWER, Texts, blocks, cut, local_index, mix, shingles_of, span_hashes, texts_of, words_of
from vitrine.operators.skew import salted_lookup

SHINGLE = 5
PERCENT = 75
ROWS = 2      # minhashes in each key
SIDE = 10     # keys on either side: SIDE * SIDE tables
ASKING = 128          # documents of a family that others are compared with at a time
ANSWERING = 8192      # documents that pass by in one task
COMPARED_BYTES = 1 << 18


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles with repeats, and the bounds of each text's hashes."""
    texts = Texts(LOWER[texts.data], texts.bounds)
    words = words_of(texts)
    return shingles_of(span_hashes(texts.data, words.starts, words.ends), words.bounds, SHINGLE)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(5)
    factors = random.integers(1 << 62, 1 << 63, 2 * SIDE * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for rows, texts in blocks(batches):
        hashes, bounds = _shingles(texts)
        full = np.diff(bounds) > 0
        empty = rows.filter(pa.array(~full)).column("doc_id")
        yield pa.record_batch({"doc_id": empty, "n_shingles": np.zeros(len(empty), np.int64),
                               **{c: pa.nulls(len(empty), t) for c, t in (("set_1", pa.int64()), ("set_2", pa.int64()), ("keys", pa.list_(pa.int64())))}})
        sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in np.flatnonzero(full)]
        sizes = np.array([len(s) for s in sets], np.int64)
        if not sets:
            continue
        members, at = np.concatenate(sets), np.cumsum(sizes) - sizes
        keys = np.zeros((len(sets), 2 * SIDE), np.uint64)
        for j, factor in enumerate(factors):
            least = np.minimum.reduceat(members * factor, at)
            keys[:, j // ROWS] = mix(keys[:, j // ROWS] + least + np.uint64(j))
        yield pa.record_batch({
            "doc_id": rows.filter(pa.array(full)).column("doc_id"),
            "n_shingles": sizes,
            "set_1": np.add.reduceat(members, at).view(np.int64),
            "set_2": np.add.reduceat(mix(members + np.uint64(1)), at).view(np.int64),
            "keys": pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, 2 * SIDE, dtype=np.int32), keys.ravel().view(np.int64))})


@dataclass
class Sets:
    """Shingle sets of some documents: ``hash`` holds their members, sorted, and ``owner`` whose they are."""

    node: np.ndarray
    block: np.ndarray
    size: np.ndarray
    hash: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Sets:
        """Sets whose members only equal those of the same block."""
        node, block = (rows.column(c).to_numpy() for c in ("node", "block"))
        hashes, bounds = _shingles(texts_of(rows.column("text")))
        owner = np.repeat(np.arange(len(node)), np.diff(bounds))
        hashes = mix(hashes ^ block.view(np.uint64)[owner])
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        first = np.ones(len(hashes), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return cls(node, block, np.bincount(owner[first], minlength=len(node)), hashes[first], owner[first])

    def with_more(self, more: Sets) -> Sets:
        hashes, owner = np.concatenate([self.hash, more.hash]), np.concatenate([self.owner, more.owner + len(self.node)])
        order = np.argsort(hashes, kind="stable")
        node, block, size = (np.concatenate([getattr(self, c), getattr(more, c)]) for c in ("node", "block", "size"))
        return Sets(node, block, size, hashes[order], owner[order])

    def of_block(self, block: int) -> Sets:
        chosen = self.block == block
        if chosen.all():
            return self
        place, kept = np.cumsum(chosen) - 1, chosen[self.owner]
        return Sets(self.node[chosen], self.block[chosen], self.size[chosen], self.hash[kept], place[self.owner[kept]])

    def links(self, others: Sets) -> tuple[np.ndarray, np.ndarray]:
        """Which of these and of the others are near-duplicates."""
        start = np.searchsorted(others.hash, self.hash)
        group, place = local_index(np.searchsorted(others.hash, self.hash, "right") - start)
        pair, both = np.unique(self.owner[group] * len(others.node) + others.owner[start[group] + place], return_counts=True)
        a, b = np.divmod(pair, max(len(others.node), 1))
        linked = 100 * both >= PERCENT * (self.size[a] + others.size[b] - both)
        return a[linked], b[linked]


def _spanning(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Fewer links that connect the same documents."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label, before = np.arange(len(nodes)), None
    while not np.array_equal(label, before):
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
    more = label != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[more], "b": nodes[label[more]]})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between those ``asking`` in a block and the others; rows are sorted by block, those asking first."""
    asking = None
    for batch in batches:
        for rows in cut(batch, ["text"], COMPARED_BYTES):
            asks, others = rows.filter(rows.column("asking")), rows.filter(pc.invert(rows.column("asking")))
            if len(asks):
                asking = asking.with_more(Sets.of(asks)) if asking else Sets.of(asks)
            if asking and len(others):
                passing = Sets.of(others)
                a, b = passing.links(asking)
                yield _spanning(passing.node[a], asking.node[b])
            if asking:
                asking = asking.of_block(rows.column("block")[-1].as_py())


def _links(families: DataFrame, asking: DataFrame, documents: DataFrame) -> DataFrame:
    """(a, b) linked: the members of ``asking`` (chief, node) compared with all of ``families`` (chief, node)."""
    sizes = (asking.groupBy("chief").agg(F.count("*").alias("n"))
             .join(families.groupBy("chief").agg(F.count("*").alias("m")), "chief")
             .select("chief", F.ceil(F.col("n") / ASKING).alias("blocks"), F.ceil(F.col("m") / ANSWERING).alias("tasks")))
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")), F.sequence(F.lit(0), F.col("blocks") - 1)
    ask = salted_lookup(asking, sizes, "chief", ["node"]).select(
        "chief", "node", F.lit(True).alias("asking"), own.alias("part"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    answer = salted_lookup(families, sizes, "chief", ["node"]).where("blocks is not null").select(
        "chief", "node", F.lit(False).alias("asking"), F.explode(every).alias("part"),
        F.pmod(F.xxhash64("node", F.lit(1)), F.col("tasks")).alias("task"))
    rows = ask.union(answer).select(F.xxhash64("chief", "part", "task").alias("block"), "node", "asking")
    return (rows.join(documents.withColumnRenamed("doc_id", "node"), "node").select("block", "node", "asking", "text")
            .repartition("block").sortWithinPartitions("block", F.col("asking").desc())
            .mapInArrow(_compare, "a long, b long").where("a <> b"))


def _members(nodes: DataFrame) -> DataFrame:
    """(bucket, node, central) of the nodes that share both halves of a table key with others."""
    halves = nodes.select("node", F.posexplode("keys").alias("place", "key"))
    shared = halves.groupBy("key").agg(F.count("*").alias("others")).where("others > 1")
    sides = (halves.join(shared, "key").groupBy("node")
             .agg(F.collect_set(F.when(F.col("place") < SIDE, F.col("key"))).alias("left"),
                  F.collect_set(F.when(F.col("place") >= SIDE, F.col("key"))).alias("right"),
                  F.sum("others").alias("central")))
    return (sides.select("node", "central", "right", F.explode("left").alias("l"))
            .select("node", "central", F.explode("right").alias("r"), "l")
            .select(F.xxhash64("l", "r").alias("bucket"), "node", "central"))


def _groups(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """(id, component) of the nodes that are linked with others."""
    members = _members(nodes)
    chiefs = (members.groupBy("bucket").agg(F.max(F.struct("central", -F.col("node"))).alias("chief"), F.count("*").alias("n"))
              .where("n > 1").select("bucket", (-F.col("chief.col2")).alias("chief")))
    families = saved(members.join(chiefs, "bucket").select("chief", "node").distinct())
    heads = families.select("chief", F.col("chief").alias("node")).distinct()
    links = saved(_links(families.where("chief <> node"), heads, documents))
    groups = connected_components(links)

    def group(node: str) -> DataFrame:
        return groups.select(F.col("id").alias(node), F.col("component").alias(f"{node}_group"))

    placed = families.join(group("node"), "node", "left").join(group("chief"), "chief", "left")
    outside = saved(placed.where(F.coalesce("node_group", "node") != F.coalesce("chief_group", "chief")).select("chief", "node"))
    more = saved(_links(families, outside, documents))
    return groups if more.isEmpty() else connected_components(
        more.union(groups.where("id <> component").select("id", "component")))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id, text)."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(documents.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>"))
    nodes = signed.where("n_shingles > 0").groupBy("set_1", "set_2").agg(
        F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("node"))
    found = nodes.join(_groups(nodes, documents).withColumnRenamed("id", "node"), "node", "left").select(
        "set_1", "set_2", F.coalesce("component", "node").alias("component"))
    return (signed.join(found, ["set_1", "set_2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates; ``kept`` marks one of each group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
