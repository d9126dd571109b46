"""Conversations as a prefix trie: which beginnings they share, and what sharing saves.

Every distinct sequence of first turns (role and text) is a node; the sequence without
turns is the root.  A node is named by its depth and the smallest conversation that
begins so, which also names all nodes below on that conversation's own path.

Turns are numbered and their sequences hashed by running sums over sorted parts, so a
conversation of any length spreads over many tasks.  The totals below each node come
from a centroid decomposition of the parent-edge forest.  A node's weight, the turns of
all conversations from it on, is known from plain grouping.  Where the weight passes a
multiple of ``PART``, the forest is cut; no part has more nodes than that.  Each cut part's total
is added, in every part above it, to the node under which it hangs.  Within a part, the
centroid is taken out, its total is added along the path to the part's top, and what
remains is split again, so even a single long chain takes few steps for each node.

Null roles and texts are empty.  Turns follow each other by ``turn``, null first, then by role and text;
repeated rows are turns of their own.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.lineage import saved
from vitrine.llm.source_mixing import word_count
from vitrine.operators.skew import salted_lookup

PART = 4096         # nodes that one part of the forest may have, at least
IDS_JOINED = 4096   # conversation ids written into one text


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, length, part, depth, one, two, words): turns numbered from 1, with two hashes of role and text.

    ``length`` is the conversation's number of turns, ``part`` the sorted part that a turn lies in;
    later turns lie in the same or a later one.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 role.alias("role"), text.alias("text"))
    # the start of a text keeps the order of texts and is short enough to be sampled
    turns = (turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
             .sortWithinPartitions("conv_id", "turn", "role", "text"))
    at = F.monotonically_increasing_id()
    turns = saved(turns.select("conv_id", at.alias("at"), F.xxhash64(F.lit(1), "role", "text").alias("one"),
                               F.xxhash64(F.lit(2), "role", "text").alias("two"), word_count(F.col("text")).alias("words"))
                  .withColumn("part", F.shiftright("at", 33)))
    parts = turns.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.withColumns({"before": _before("n"), "length": F.sum("n").over(Window.partitionBy("conv_id"))})
    return (turns.join(parts, ["conv_id", "part"])
            .select("conv_id", "length", "part", (F.col("at") - F.col("first") + F.col("before") + 1).alias("depth"),
                    "one", "two", "words"))


def _before(column: str, total: Callable[[Column], Column] = F.sum) -> Column:
    """The total of ``column`` over a conversation's earlier parts."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(total(F.col(column)).over(earlier), F.lit(0))


def beginnings(turns: DataFrame) -> DataFrame:
    """``turns`` from ``numbered_turns`` with one and two being hashes of the whole sequence up to each turn."""
    for side in ("one", "two"):
        turns = turns.withColumn(side, F.xxhash64(side, "depth"))
    parts = turns.groupBy("conv_id", "part").agg(*(F.bit_xor(c).alias(f"{c}_all") for c in ("one", "two")))
    parts = parts.select("conv_id", "part", *(_before(f"{c}_all", F.bit_xor).alias(f"{c}_before") for c in ("one", "two")))
    own = Window.partitionBy("conv_id", "part").orderBy("depth")
    return turns.join(parts, ["conv_id", "part"]).select("conv_id", "length", "depth", "words", *(
        F.bit_xor(c).over(own).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in ("one", "two")))


def subtree_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """For each node of a forest the sum of ``values`` (a row each) over it and all below.

    ``parents`` holds each node's parent, which comes before it, or -1.
    """
    totals, values = np.zeros_like(values), values.copy()
    below: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            below[parent].append(node)
    apart = [parent < 0 for parent in parents]     # whether a node's edge upwards is cut
    tops = [node for node, top in enumerate(apart) if top]
    gone = [False] * len(parents)
    while tops:
        top = tops.pop()
        nodes = [top]
        for node in nodes:      # grows while it is read
            nodes += [n for n in below[node] if not apart[n] and not gone[n]]
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes[1:]):
            size[parents[node]] += size[node]
        centroid = next(node for node in reversed(nodes) if 2 * size[node] >= len(nodes))
        inside = [centroid]
        for node in inside:
            inside += [n for n in below[node] if n in size]
        total = values[inside].sum(axis=0)
        path = [centroid]
        while path[-1] != top:
            path.append(parents[path[-1]])
        totals[path] += total
        gone[centroid] = True
        for node in below[centroid]:
            if node in size:
                apart[node] = True
                tops.append(node)
        if centroid != top:
            tops.append(top)
    return totals


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches in pieces that cut no group of equal ``keys``."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        last = np.ones(len(table), bool)
        for key in keys:
            column = table.column(key).to_numpy()
            last &= column == column[-1]
        start = len(table) - int(last.sum())
        if start:
            yield table.slice(0, start)
        held = table.slice(start)
    if held is not None:
        yield held


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, ["top", "top_depth"]):
        part, conv, depth, above = (table.column(c).to_pylist() for c in ("top", "conv_id", "depth", "parent"))
        place = {node: i for i, node in enumerate(zip(conv, depth, strict=True))}
        parents = [-1 if (t, d0) == (c, d) else place[p, d - 1]
                   for t, d0, c, d, p in zip(part, table.column("top_depth").to_pylist(), conv, depth, above, strict=True)]
        totals = subtree_totals(parents, np.stack([table.column(c).to_numpy() for c in ("leaves", "saved")], axis=1))
        yield pa.record_batch({"conv_id": table.column("conv_id").combine_chunks(), "depth": table.column("depth").combine_chunks(),
                               "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, sorted and joined by commas.  It is fed as rows come, so any number of them will do."""
    last, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            if node == last:
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if last:
        yield _digest_rows([(*last, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[], [], []]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                           ["conv_id", "depth", "ends_sha256"])


def _located(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, length, depth, node, n_convs, weight, words): every conversation at each of its nodes, the root included.

    ``node`` is the node's smallest conversation.
    """
    begun = beginnings(numbered_turns(turns))
    roots = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
             .join(begun.where("depth = 1").select("conv_id", "length"), "conv_id", "left")
             .select("conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.lit(0).alias("depth"), F.lit(0).alias("words"),
                     F.lit(0).alias("one"), F.lit(0).alias("two")))
    members = saved(begun.union(roots).select("conv_id", "length", "depth", "words",
                                              F.concat_ws(" ", "depth", "one", "two").alias("key")))
    nodes = members.groupBy("key").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"),
                                       F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    return saved(salted_lookup(members, nodes, "key", ["conv_id"]).drop("key"))


def _hung_below(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """(conv_id, depth, more_leaves, more_saved): what the parts hanging under a node add to it."""
    parts = nodes.groupBy("top", "top_depth", "step").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    ends = (located.where("step > 0").groupBy(F.col("conv_id").alias("top"), F.col("step").alias("step_above"))
            .agg(F.max(F.struct("depth", "node")).alias("end")))
    return (parts.join(ends, "top").where("step_above > step")
            .groupBy(F.col("end.node").alias("conv_id"), F.col("end.depth").alias("depth"))
            .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id and depth (the node's name), parent_conv_id (null at the root), n_convs (conversations that
    begin so), n_children, n_leaves (childless nodes from here down), saved_tokens (words that need not be processed
    again where conversations share turns from here down) and ends_sha256 (of the ids of the conversations that end
    here, in order and joined by commas).  ``conversations`` (conv_id) may name some without turns.
    """
    located = _located(turns, turns if conversations is None else conversations)
    whole = located.agg(F.coalesce(F.max("weight"), F.lit(0))).first()[0]
    located = located.withColumn("step", F.expr(f"weight div {max(PART, math.isqrt(whole))}"))
    top = F.min(F.struct("depth", "node")).over(Window.partitionBy("conv_id", "step"))
    above = located.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = (located.withColumn("top", top).where("conv_id = node").join(above, ["conv_id", "depth"], "left")
             .select("conv_id", "depth", "parent", "n_convs", "step", F.col("top.node").alias("top"),
                     F.col("top.depth").alias("top_depth"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    children = (nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = saved(nodes.join(children, ["conv_id", "depth"], "left").withColumns(
        {"n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("long")}))

    rolled = (nodes.join(_hung_below(nodes, located), ["conv_id", "depth"], "left")
              .select("conv_id", "depth", "parent", "top", "top_depth",
                      (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                      (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
              .repartition("top", "top_depth").sortWithinPartitions("top", "top_depth", "depth")
              .mapInArrow(_roll_up, "conv_id long, depth long, n_leaves long, saved_tokens long"))
    ends = (located.where("depth = length").groupBy("node", "depth", F.expr(f"conv_id div {IDS_JOINED}").alias("piece"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node", "depth").sortWithinPartitions("node", "depth", "piece")
            .select(F.col("node").alias("conv_id"), "depth", "ids")
            .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))
    return (nodes.join(rolled, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
