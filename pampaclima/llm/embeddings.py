"""Near-duplicate vectors by exact cosine, in PCA-ordered tiles.

Vectors are turned so that the directions with most variance come first.  A
block of pairs first adds up the leading coordinates only; what the others can
still add is bounded by the lengths of the remaining parts, and pairs whose
bound stays below the threshold end there.  The others are judged by the cosine
of the vectors as given, so turning them costs no precision.  Tiles follow the
first coordinate, and tiles too far apart on it are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampaclima.llm.components import components, join_groups
from pampaclima.session import checkpointed

TILE_ROWS = 8192
BLOCK_ROWS = 1024
LEADING = 16
# Vectors the rotation is fitted on; any rotation gives the same links.
SAMPLE = 8192
SLACK = 1e-4


def _scaled_rows(vectors: pa.Array) -> np.ndarray:
    """Rows with numbers between -1 and 1, divided by powers of two, which
    changes no cosine and rounds nothing."""
    rows = np.array(vectors.to_pylist(), float)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _bounds(turned: np.ndarray) -> np.ndarray:
    """The leading coordinates and the length of the rest."""
    rest = np.linalg.norm(turned[:, LEADING:], axis=1, keepdims=True)
    return np.hstack([turned[:, :LEADING], rest]).astype(np.float32)


def _links(
    a: np.ndarray, b: np.ndarray, bound_a: np.ndarray, bound_b: np.ndarray, threshold: float, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs that reach the threshold; each
    pair once where both are the ``same`` tile."""
    square_a, square_b = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    for i in range(0, len(a), BLOCK_ROWS):
        first = i if same else 0
        possible = bound_a[i : i + BLOCK_ROWS] @ bound_b[first:].T >= threshold - SLACK
        x, y = np.nonzero(possible)
        x, y = x + i, y + first
        if same:
            x, y = x[x < y], y[x < y]
        for j in range(0, len(x), 1 << 18):
            p, q = x[j : j + (1 << 18)], y[j : j + (1 << 18)]
            near = np.einsum("ij,ij->i", a[p], b[q]) / np.sqrt(square_a[p] * square_b[q]) >= threshold
            yield p[near], q[near]


def _compare(tiles: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """(id, links, root) of the vectors linked between two tiles or in one:
    how many others each is linked with, and a vector of its local group."""
    one = []
    for t in tiles.sort_values("side").itertuples():
        ids = np.frombuffer(t.ids, np.int64)
        shaped = [np.frombuffer(data, kind).reshape(len(ids), -1) for data, kind in ((t.rows, float), (t.bounds, np.float32))]
        one.append((ids, np.frombuffer(t.copies, np.int64), *shaped))
    (ids, copies, a, bound_a), (other_ids, other_copies, b, bound_b) = one[0], one[-1]
    same = len(one) == 1
    shift = 0 if same else len(ids)
    every = ids if same else np.concatenate([ids, other_ids])
    links, root = np.zeros(len(every), np.int64), np.arange(len(every))
    linked = np.zeros(len(every), bool)
    for p, q in _links(a, b, bound_a, bound_b, threshold, same):
        if not len(p):
            continue
        np.add.at(links, p, other_copies[q])
        np.add.at(links, q + shift, copies[p])
        q = q + shift
        linked[p] = linked[q] = True
        root = join_groups(root, p, q)
    return pd.DataFrame({"id": every[linked], "links": links[linked], "root": every[root[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", threshold: float = 0.95, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """(id, n_links, component_id, kept), one row for each row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold``, which must be above 0.  Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing; neither do
    vectors of different lengths.  ``component_id`` is the smallest id
    reachable by links and ``kept`` marks its vector.  Ids should be unique
    and not null.  Equal vectors are compared once and counted by number.

    Every pair of tiles that could hold a link is compared, so the work grows
    with the square of the distinct vectors; what a task holds does not grow.
    """
    spark = vectors.sparkSession
    raw = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    fine = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    distinct = checkpointed(
        raw.where(fine).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
        .groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector"))
    )
    found = None
    for width, count in sorted(distinct.groupBy("width").count().collect()):
        part = _compared(distinct.where(F.col("width") == width), width, -(-count // tile_rows), threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return raw.selectExpr("id", "0L as n_links", "id as component_id", "true as kept")
    found = checkpointed(found)
    groups = components(found.selectExpr("id as a", "root as b")).withColumnRenamed("component", "component_id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "node")
    by_vector = (
        distinct.join(counts, "node", "left").join(groups, "node", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    )
    plain = raw.withColumn("vector", F.when(fine, F.transform("vector", lambda x: x + F.lit(0.0))))
    return plain.join(by_vector, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )


def _compared(distinct: DataFrame, width: int, tiles: int, threshold: float) -> DataFrame:
    spark = distinct.sparkSession
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    unit = _unit(_scaled_rows(sample))
    _, axes = np.linalg.eigh(np.cov(unit.T, bias=True).reshape(width, width))
    turn = np.ascontiguousarray(axes[:, ::-1])

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _scaled_rows(batch.column(2))
                turned = _unit(rows) @ turn
                stored = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (_bounds(turned), rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(turned[:, 0]), *stored],
                    names=["node", "copies", "lead", "bound", "row"],
                )

    rotated = checkpointed(
        distinct.select("node", "copies", "vector").mapInArrow(rotate, "node long, copies long, lead double, bound binary, row binary")
    )
    cuts = []
    if tiles > 1:
        shares = [i / tiles for i in range(1, tiles)]
        cuts = rotated.agg(F.percentile_approx("lead", shares, max(10_000, 100 * tiles))).first()[0]
    # Unit vectors that are linked differ by at most this much on any coordinate.
    reach = float(np.sqrt(2 - 2 * min(threshold, 1))) + 1e-9
    edges = np.array([-np.inf, *cuts, np.inf])
    last = np.searchsorted(edges[:-1], edges[1:] + reach, "right") - 1
    first = np.searchsorted(last, np.arange(tiles), "left")
    spans = spark.createDataFrame([(i, int(first[i]), int(last[i])) for i in range(tiles)], "tile int, first int, last int")
    bounds = F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")
    tiled = rotated.withColumn("tile", F.size(F.filter(bounds, lambda c: c <= F.col("lead"))))

    def pack(rows: pa.Table) -> pa.Table:
        column = {c: rows[c].combine_chunks() for c in ("node", "copies")}
        return pa.table({
            "tile": rows["tile"][:1], "ids": pa.array([column["node"].to_numpy().tobytes()], pa.binary()),
            "copies": pa.array([column["copies"].to_numpy().tobytes()], pa.binary()),
            "bounds": pa.array([b"".join(rows["bound"].to_pylist())], pa.binary()),
            "rows": pa.array([b"".join(rows["row"].to_pylist())], pa.binary()),
        })

    packed = checkpointed(
        tiled.select("tile", "node", "copies", "bound", "row").groupBy("tile")
        .applyInArrow(pack, "tile int, ids binary, copies binary, bounds binary, rows binary")
    ).join(spans, "tile")
    left = packed.selectExpr("0 as side", "tile as x", "explode(sequence(tile, last)) as y", "ids", "copies", "bounds", "rows")
    right = packed.where("first < tile").selectExpr(
        "1 as side", "explode(sequence(first, tile - 1)) as x", "tile as y", "ids", "copies", "bounds", "rows"
    )
    return left.unionByName(right).groupBy("x", "y").applyInPandas(
        lambda two: _compare(two, threshold), "id long, links long, root long"
    )
