"""Statistics that need more than one built-in aggregate.

``exact_quantiles`` gives exact, linearly interpolated order statistics for
groups of any size without gathering a group into one task: distinct values
are counted, laid out in consecutive ranges, and only the ranges that hold a
wanted rank are read in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pampaclima.operators.keys import join_null_safe
from pampaclima.session import checkpointed


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group and p: the order statistic at position 1 + p (n - 1) of the
    sorted values, interpolated linearly between neighbours.

    Nulls and NaN are left out; a group without other values gives no rows.
    Each distinct value of a group is counted once and sent to a range of
    consecutive values, so a large group spreads over many tasks.  Range totals
    say which ranges hold the wanted ranks.  Returns (groups..., p, q).
    """
    groups = list(groups)
    if not groups:
        raise ValueError("exact_quantiles needs at least one grouping column")
    number = F.col(value).cast("double")
    counts = df.select(*groups, number.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    counts = counts.groupBy(*groups, "_x").agg(F.count("*").alias("_c"))
    # Written once: sampled range borders may differ when a lost task is repeated.
    ranged = checkpointed(counts.repartitionByRange(*groups, "_x").withColumn("_range", F.spark_partition_id()))

    in_order = Window.partitionBy(*groups).orderBy("_range")
    totals = (
        ranged.groupBy(*groups, "_range")
        .agg(F.sum("_c").alias("_held"))
        .withColumn("_before", F.sum("_held").over(in_order) - F.col("_held"))
        .withColumn("_n", F.sum("_held").over(Window.partitionBy(*groups)))
    )
    ranks = F.transform(
        F.array(*[F.lit(float(p)) for p in probs]), lambda p: F.struct(p.alias("p"), (1 + p * (F.col("_n") - 1)).alias("at"))
    )
    wanted = totals.withColumn(
        "_ranks", F.filter(ranks, lambda r: _holds(r["at"], F.col("_before"), F.col("_before") + F.col("_held")))
    ).where(F.size("_ranks") > 0)

    upwards = Window.partitionBy(*groups, "_range").orderBy("_x")
    placed = join_null_safe(ranged, wanted.drop("_held", "_n"), [*groups, "_range"], "inner").withColumn(
        "_upto", F.col("_before") + F.sum("_c").over(upwards)
    )
    hits = placed.select(*groups, "_x", "_c", "_upto", F.explode("_ranks").alias("_rank")).where(
        _holds(F.col("_rank.at"), F.col("_upto") - F.col("_c"), F.col("_upto"))
    )
    low, high, at = F.min("_x"), F.max("_x"), F.first("_rank.at")
    return hits.groupBy(*groups, F.col("_rank.p").alias("p")).agg((low + (at - F.floor(at)) * (high - low)).alias("q"))


def _holds(at: Column, before: Column, upto: Column) -> Column:
    """Whether ranks ``before`` + 1 to ``upto`` include a whole rank next to ``at``."""
    return (F.ceil(at) > before) & (F.floor(at) <= upto)


def pearson(x: str, y: str) -> Column:
    """Pearson correlation, null when either side has zero variance."""
    return F.when(
        (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y)
    )
