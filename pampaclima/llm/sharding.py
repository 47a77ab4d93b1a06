"""Uniform random shuffle of a table into shards of exact size.

Rows first fall into source blocks by a hash.  A random matrix with fixed
margins says how many rows of each block go to each shard; the rows of a
block are permuted locally and dealt out by those counts, exchanged, and
permuted again inside their shard.  Every assignment with the given shard
sizes is as likely as any other, and no step looks at all rows at once.
Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pampaclima.llm.counts import permuted, split_counts

LEAST_BLOCKS = 1024
BLOCK_ROWS = 1_000_000  # rows of one block, which a task sorts
SLICE_ROWS = 100_000


def block_count(rows: int) -> int:
    """The power of two that keeps blocks near ``BLOCK_ROWS`` rows or below."""
    return max(LEAST_BLOCKS, 1 << (-(-rows // BLOCK_ROWS) - 1).bit_length())


def assign_shards(
    rows: DataFrame, shards: int, key: Sequence[str], seed: int = 17, blocks: int | None = None
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Shard sizes differ by one row at most; the first ``n % shards`` shards
    hold the extra rows.  ``key`` names the columns that tell rows apart: they
    feed the hashes, so the same rows always land alike whatever their order
    or partitioning.  Rows that repeat a whole key share a source block and
    are dealt out of it one by one.  Nulls are ordinary key values.
    An empty table gives an empty result.  ``blocks`` is a power of two, by
    default ``block_count`` of the rows.  Columns named ``shard`` or ``slot`` in
    ``rows`` are replaced.
    """
    blocks = blocks or block_count(rows.count())
    kept = rows.drop("shard", "slot")
    names = kept.columns
    key_hash = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in key])
    packed = kept.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), key_hash.alias("h"))
    packed = packed.withColumn("block", F.pmod(F.xxhash64("h"), F.lit(blocks)).cast("int"))

    sizes = packed.groupBy("block").agg(F.count("*").alias("n"))
    margins = sizes.agg(
        F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("by_block"), F.sum("n").alias("rows")
    ).selectExpr(
        f"transform(sequence(0, {shards - 1}), i -> coalesce(rows, 0L) div {shards} "
        f"+ if(i < coalesce(rows, 0L) % {shards}, 1L, 0L)) as kinds",
        f"transform(sequence(0, {blocks - 1}), b -> coalesce(by_block[b], 0L)) as sizes",
    )
    # One row per block and shard: ranks below ``until`` go to that shard or an earlier one,
    # and ``before`` rows of the shard come from earlier blocks.
    cells = split_counts(margins, blocks, seed).selectExpr("`group` as block", "posexplode(kinds) as (shard, n)")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy("shard")
    matrix = (
        cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("total", F.sum("n").over(totals))
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "n", "before", "total"))).alias("cells"))
        .selectExpr(
            "block",
            "aggregate(cells, named_struct('at', 0L, 'out', cast(array() as array<struct<start:bigint,shard:int,before:bigint,total:bigint>>)), "
            "(a, c) -> named_struct('at', a.at + c.n, 'out', if(c.n = 0, a.out, array_append(a.out, "
            "named_struct('start', a.at, 'shard', c.shard, 'before', c.before, 'total', c.total)))), a -> a.out) as cells",
        )
    )
    local = Window.partitionBy("block").orderBy(F.xxhash64("h", F.lit(1)), "h")
    ranked = packed.withColumn("rank", F.row_number().over(local).cast("long") - 1)
    # blocks x shards cells, about one for each BLOCK_ROWS / shards rows
    placed = ranked.join(F.broadcast(matrix), "block").selectExpr(
        "row", "rank", "element_at(filter(cells, c -> c.start <= rank), -1) as cell"
    )
    slot = permuted("cell.before + rank - cell.start", "cell.total", str(seed), "cell.shard")
    return placed.select("row.*", F.col("cell.shard").alias("shard"), slot.alias("slot"))


def exchange(sharded: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Bring each shard's rows together in slot order, ``slice_rows`` slots a piece."""
    piece = F.floor(F.col("slot") / slice_rows)
    return sharded.repartition("shard", piece).sortWithinPartitions("shard", "slot")
