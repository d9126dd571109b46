"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.lineage import saved


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Ties the neighbours of every node to the least of them and the node.

    ``upward`` moves the neighbours above a node, otherwise those below it and the node itself.
    """
    if upward:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least, "a")
    if upward:
        near = near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return near.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b), component being the least id reachable.

    Links are tied to ever smaller neighbours, in turns above and below each
    node, until every node hangs on the least of its component.  The number of
    turns grows with the logarithm of the longest chain.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = saved(_to_least(_to_least(links, True), False))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
