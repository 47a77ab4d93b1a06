"""Keyed reductions and null-safe joins shared by the jobs.

Grouping in Spark already treats null keys as equal; joins do not, so
``join_null_safe`` spells the condition out with ``eqNullSafe``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per key: the row that is largest on ``order`` (nulls lowest).

    Remaining columns break any tie that is left, so the result never depends
    on arrival order.  Exact repeated rows collapse to one.  One
    aggregation, partial before the shuffle; Spark sorts for it, as the
    largest row has no fixed size.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_v")
    out = df.groupBy(*keys).agg(F.max(ranked).alias("_v"))
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in list(order) + rest]).select(
        *df.columns
    )


def first_by_ordinal(df: DataFrame, keys: Sequence[str], ordinal: str) -> DataFrame:
    """One row per key: the row with the smallest ``ordinal`` (file order)."""
    rest = [c for c in df.columns if c not in keys and c != ordinal]
    packed = F.min(F.struct(F.col(ordinal), *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in [ordinal, *rest]]).select(
        *df.columns
    )


def dedupe_points(localities: DataFrame, ordinal: str = "loc_id") -> DataFrame:
    """Distinct sample points on exact (lat, long), keeping the row with the
    smallest ordinal and its names unchanged."""
    return first_by_ordinal(localities, ["lat", "long"], ordinal)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key.

    For outer joins the key columns are coalesced from both sides.
    """
    la, ra = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        term = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = term if cond is None else cond & term
    joined = la.join(ra, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    others = [F.col(f"_l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"_r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *others)


def union_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, duplicates kept, missing columns null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sort_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort with nulls last, the order used when tables are written."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def first_rows(df: DataFrame, keys: Sequence[str], k: int = 20) -> DataFrame:
    """Preview: the first ``k`` rows in key order (a top-k, not a full sort)."""
    return sort_table(df, keys).limit(k)
