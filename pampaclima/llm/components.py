"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampaclima.session import checkpointed

# Links that one task joins at a time: 16 MB, less than Spark's usual partition.
BLOCK = 1 << 20


def join_groups(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``root`` after linking positions ``p`` with ``q``, each position again
    pointing to the first one of its group."""
    while len(p):
        low = np.minimum(root[p], root[q])
        if (low == root[p]).all() and (low == root[q]).all():
            break
        for side in (root[p], root[q], p, q):
            np.minimum.at(root, side, low)
        root = root[root]
    return root


def components(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being
    the smallest node reachable.

    Each task first reduces its links, ``block`` at a time, to a spanning
    forest.  Where blocks share nodes, two star steps alternate: every node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    sees.  The number of rounds grows with the logarithm of the longest chain,
    the table never grows, and each round is written to the shared checkpoint
    folder.
    """
    edges = checkpointed(_ordered(links))
    tasks = -(-edges.count() // block)
    if not tasks:
        return edges.selectExpr("a as node", "b as component")
    edges = checkpointed(_forests(edges, tasks, block))
    while not _only_stars(edges):
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").selectExpr("b as a", "m as b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        stars = _ordered(small.selectExpr("b as a", "m as b").unionByName(low.selectExpr("a", "m as b")))
        edges = checkpointed(_forests(stars, tasks, block))
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.selectExpr("a as node", "b as component").unionByName(roots.selectExpr("node", "node as component"))


def _forests(edges: DataFrame, tasks: int, block: int) -> DataFrame:
    """Fewer links with the same components: in each block, every node is
    linked with the smallest one it reaches there."""

    def contract(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)]
        nodes, place = np.unique(np.concatenate(ends), return_inverse=True)
        p, q = np.split(place, 2)
        root = join_groups(np.arange(len(nodes)), p, q)
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(b.num_rows for b in held) + batch.num_rows > block and held:
                yield contract(held)
                held = []
            held.append(batch)
        if held:
            yield contract(held)

    return edges.coalesce(tasks).mapInArrow(run, "a long, b long")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only larger ones."""
    ends = edges.selectExpr("a as node", "1 as up", "0 as down").unionByName(edges.selectExpr("b as node", "0 as up", "1 as down"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, the larger node first; loops dropped."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
