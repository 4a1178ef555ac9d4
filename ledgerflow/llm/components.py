"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.storage import discard, stored

#: Links that a task contracts at a time; it needs some 100 bytes for each.
TASK_LINKS = 1_000_000


def _lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links, and the lowest node that each can reach over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        hung = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(hung, root[a], low)
        np.minimum.at(hung, root[b], low)
        while (hung != hung[hung]).any():
            hung = hung[hung]
        if (hung == root).all():
            return nodes, nodes[root]
        root = hung


def _contract(links: DataFrame) -> DataFrame:
    """Replace the links of each task by links from every node to the lowest it reaches there."""
    limit = TASK_LINKS

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, limit):
                part = batch.slice(start, limit)
                if size + part.num_rows > limit:
                    yield hang(waiting)
                    waiting, size = [], 0
                waiting.append(part)
                size += part.num_rows
        if waiting:
            yield hang(waiting)

    def hang(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("a", "b")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _lowest_reachable(*ends)], ["a", "b"])

    return links.mapInArrow(contract, "a long, b long")


def _to_lowest(links: DataFrame) -> DataFrame:
    """Hang the higher neighbours of every node, and the node, on its lowest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(lowest, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.where(F.col("a") > F.col("low")).select("a", F.col("low").alias("b"))
    return moved.union(own).distinct()


def connected_components(links: DataFrame, made: list[str] | None = None) -> DataFrame:
    """(node, component): the smallest node reachable from each node of the links (a, b).

    Nodes are whole numbers. Links may repeat, point either way or join a node
    to itself; nodes without a link to another node are left out. Tasks first
    contract the links they hold, each at most ``TASK_LINKS`` at a time. Where
    one task holds all, that is the result. Otherwise steps that at least
    halve long chains join what the tasks found. ``made`` gets the path of the
    result's table.
    """
    spark, old, now = links.sparkSession, [], []
    links = stored(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")), "links", old)
    tasks = max(1, -(-links.count() // TASK_LINKS))
    links = stored(_contract(links.coalesce(tasks)), "contracted-links", now)
    discard(spark, old)
    before = state = None
    while tasks > 1 and (state is None or state != before):
        old, now, before = now, [], state
        links = stored(_to_lowest(links), "components", now)
        discard(spark, old)
        # a star has no node that is both a centre and a leaf
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    if tasks > 1:
        links = links.union(links.select(F.col("b").alias("a"), "b").distinct())
    if made is not None:
        made += now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
