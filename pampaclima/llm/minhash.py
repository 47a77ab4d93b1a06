"""Near-duplicate documents by MinHash with tensored banding.

Instead of fresh hashes for each of the many tables, a few small collections
of minhashes are drawn and every pair of collections makes a table, so 24
minhashes serve 66 tables of four.  Documents that share a table key are
candidates; a link counts only after the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pampaclima.llm import words
from pampaclima.llm.components import components, join_groups
from pampaclima.session import checkpointed

COLLECTIONS = 12
HASHES = 2
TILE_ROWS = 512
COLUMNS = 8192

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, COLLECTIONS * HASHES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, COLLECTIONS * HASHES, dtype=np.uint64)


def shingle_sets(raw_texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct word shingles of each text, sorted."""
    hashes, _, _, first = words.hash_words(*words.text_bytes(raw_texts))
    values, at = words.shingles(hashes, first, size)
    return [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def signatures(docs: DataFrame, key: str, size: int) -> DataFrame:
    """(key, n_shingles, set_id, bands): the number of distinct shingles, a
    128-bit digest of the set, and one hash for each small collection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            sets = shingle_sets(batch.column(1), size)
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            bands = np.zeros((len(sets), COLLECTIONS), np.uint64)
            if len(full):
                values = np.concatenate(sets)
                at = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                for i in range(COLLECTIONS * HASHES):
                    low = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], at)
                    bands[full, i // HASHES] = words.mix(bands[full, i // HASHES] + low)
            digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COLLECTIONS), pa.array(bands.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), lists],
                names=["id", "n_shingles", "set_id", "bands"],
            )

    return docs.select(F.col(key).cast("long").alias("id"), "text").mapInArrow(
        run, "id long, n_shingles long, set_id binary, bands array<long>"
    )


def full_sets(docs: DataFrame, key: str, size: int) -> DataFrame:
    """(node, shingles): each document's whole set of shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            sets = shingle_sets(batch.column(1), size)
            at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(at), pa.array(values))], names=["node", "shingles"]
            )

    return docs.select(F.col(key).cast("long").alias("node"), "text").mapInArrow(run, "node long, shingles array<long>")


def near_duplicates(docs: DataFrame, key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept), one row for each row of ``docs``.

    Two documents are linked when their sets of ``size``-word shingles have
    100 * |intersection| >= percent * |union|.  ``component_id`` is the
    smallest id reachable by links, and the document with that id is kept.
    Documents without words link with nothing.  A row with
    a null key joins the component of a keyed row with the same shingles;
    without one it has a null component and is kept, near copies or not.  Rows that repeat a
    key count as one document.  Only ``key`` and ``text`` are read.

    Copies collapse to one node before any comparison.  The first document of
    a bucket is compared with all its others.  Where that leaves a bucket in
    several components, all its documents are compared in tiles of bounded
    size, so no link is lost in a large bucket and its pairs are never listed.
    """
    signed = checkpointed(signatures(docs, key, size))
    nodes = (
        signed.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
        .where("node is not null")
    )
    pairs_of_bands = ", ".join(
        f"xxhash64({i}, {j}, bands[{i}], bands[{j}])" for i in range(COLLECTIONS) for j in range(i)
    )
    tables = nodes.selectExpr("node", f"explode(array({pairs_of_bands})) as bucket")
    members = Window.partitionBy("bucket")
    buckets = checkpointed(
        tables.withColumn("least", F.min("node").over(members))
        .withColumn("most", F.max("node").over(members))
        .where("least < most")
        .select("bucket", "node", "least")
    )
    wanted = buckets.select("node").distinct()
    chosen = docs.select(F.col(key).cast("long").alias("node"), "text").join(wanted, "node", "left_semi")
    sets = checkpointed(full_sets(chosen, "node", size).dropDuplicates(["node"]))
    linked = _confirmed_components(buckets, sets, percent)

    by_set = nodes.select("set_id", "node").join(linked, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id")
    )
    return (
        signed.select("id", "n_shingles", "set_id")
        .join(by_set, "set_id", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .select("id", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _confirmed_components(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the links that full sets confirm."""
    pairs = buckets.where("node <> least").selectExpr("node as a", "least as b").distinct()
    common = F.size(F.array_intersect("x", "y"))
    stars = checkpointed(
        pairs.join(sets.selectExpr("node as b", "shingles as y"), "b")
        .join(sets.selectExpr("node as a", "shingles as x"), "a")
        .where(100 * F.least(F.size("x"), F.size("y")) >= percent * F.greatest(F.size("x"), F.size("y")))
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
        .select("a", "b")
    )
    members = Window.partitionBy("bucket")
    open_buckets = checkpointed(
        buckets.join(components(stars), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("low", F.min("component").over(members))
        .withColumn("high", F.max("component").over(members))
        .where("low < high")
        .selectExpr("node as a", "least as b").distinct()
    )
    # Documents that unsettled buckets connect are compared in square tiles.
    family = Window.partitionBy("component")
    placed = (
        components(open_buckets)
        .withColumn("tile", F.expr(f"(row_number() over (partition by component order by node) - 1) div {TILE_ROWS}"))
        .withColumn("last", F.max("tile").over(family))
        .join(sets, "node")
    )
    rows = placed.selectExpr("component", "0 as side", "tile as x", "explode(sequence(tile, last)) as y", "node", "shingles")
    columns = placed.where("tile > 0").selectExpr(
        "component", "1 as side", "explode(sequence(0L, tile - 1)) as x", "tile as y", "node", "shingles"
    )
    found = rows.unionByName(columns).groupBy("component", "x", "y").applyInArrow(
        lambda tile: _compare_tile(tile, percent), "a long, b long"
    )
    return components(stars.unionByName(found))


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups of a tile: each linked node with its group's first.

    Intersections are products of 0/1 matrices whose columns are the shingles
    that at least two documents of the tile hold, some columns at a time.
    """
    nodes = tile["node"].to_numpy()
    side = tile["side"].to_numpy()
    lists = tile["shingles"].combine_chunks()
    values, at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    size = np.diff(at)
    _, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    shared = holders > 1
    place = np.cumsum(shared) - 1
    row, column = np.repeat(np.arange(len(nodes)), size)[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(nodes), COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds[left] @ holds[right].T
    together = size[left][:, None] + size[right] - common
    p, q = np.nonzero(100 * common.astype(float) >= percent * together.astype(float))
    root = join_groups(np.arange(len(nodes)), left[p], right[q])
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})
