"""Mix text sources to target weights.

The words of a source form one stream, cut into blocks of fixed length.  An
output shard draws how many blocks it takes from each source; the counts are
multinomial, conditioned on the source totals that meet the targets.  The
j-th block taken from a source is found through a pseudorandom permutation of
its block indexes, a new one for every pass over the source, and joined by
index with the documents that fill it.  Only built-in functions are used, and
no step needs a whole source in one task.

``pack_shards`` gives the mix as shards of packed blocks, ``mix_documents`` the
same words as documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pampaclima.llm.counts import permuted, split_counts
from pampaclima.session import checkpoint_root, checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARDS = 64
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, source, size, mark) of all documents, written once: the plan reads the
    sizes several times, the texts only here."""
    return checkpointed(docs.select(key, "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("mark")))


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words each source should give: (source, rank, source_size, target).

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take the ``weights`` in turn and share the sum of
    all sizes.  No target passes ``most`` times its source's size; what is cut
    off goes to the others by weight until none is above.
    """
    every = Window.partitionBy()
    ranked = sizes.withColumn(
        "rank", F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") % len(weights) + 1))
    capped = ranked.withColumn("cap", F.col("source_size") * F.lit(most))
    # Sources reach their cap in the order of cap / weight, so one running sum finds the common level.
    before = Window.partitionBy().orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = capped.withColumn("level", rest / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(every)
    target = F.least(F.col("weight") * F.coalesce(level, F.lit(float("inf"))), F.col("cap"))
    return levelled.select("source", "rank", "source_size", target.alias("target"))


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 29) -> DataFrame:
    """The blocks every output shard takes: (shard, slot, rank, pass, block,
    words).  Slots run from 0 without gaps; a permutation mixes the sources.

    A source is taken whole ``target / source_size`` times, rounded down; the
    last pass takes as many blocks as the rest of the target needs, the last
    of them cut to ``words``.  A source's own last block is ``missing`` some
    words; ``short`` is the step of the last pass that draws it.
    """
    wanted = targets.where("source_size > 0").selectExpr(
        "rank", f"ceil(source_size / {block_words}) as blocks",
        f"ceil(source_size / {block_words}) * {block_words} - source_size as missing",
        "cast(floor(target / source_size) as bigint) as passes",
        "cast(round(target - floor(target / source_size) * source_size) as bigint) as rest",
    )
    wanted = wanted.withColumn("short", permuted("blocks - 1", "blocks", str(seed), "rank", "passes", back=True)).withColumn(
        "draws",
        F.expr(
            f"passes * blocks + cast(ceil((rest + if(ceil(rest / {block_words}) > short, missing, 0)) / {block_words}) as bigint)"
        ),
    )
    margins = wanted.agg(
        F.sort_array(F.collect_list(F.struct("rank", "draws"))).alias("by_source"),
        F.coalesce(F.sum("draws"), F.lit(0)).alias("total"),
    ).selectExpr(
        "transform(by_source, s -> s.draws) as kinds",
        f"transform(sequence(0, {shards - 1}), i -> total div {shards} + if(i < total % {shards}, 1L, 0L)) as sizes",
    )
    order = F.row_number().over(Window.partitionBy().orderBy("rank")) - 1
    counts = split_counts(margins, shards, seed).selectExpr("`group` as shard", "posexplode(kinds) as (position, n)")
    earlier = Window.partitionBy("position").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    beside = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    runs = counts.withColumns({
        "first": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
        "before": F.coalesce(F.sum("n").over(beside), F.lit(0)),
        "filled": F.sum("n").over(Window.partitionBy("shard")),
    }).join(wanted.withColumn("position", order), "position")
    slots = (
        runs.where("n > 0")
        .repartition("shard", "rank")
        .selectExpr("*", "explode(sequence(first, first + n - 1)) as draw")
        .selectExpr("*", "draw div blocks as pass", "draw % blocks as step")
    )
    before = f"(step * {block_words} - if(step > short, missing, 0))"
    cut = f"if(pass = passes, least({block_words}L, rest - {before}), {block_words}L)"
    slot = permuted("before + draw - first", "filled", str(seed), "shard")
    return slots.select(
        "shard", slot.alias("slot"), "rank", "pass", permuted("step", "blocks", str(seed), "rank", "pass").alias("block"),
        F.expr(cut).alias("words"),
    )


def located(docs: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """``docs`` (with ``source``, ``size`` and ``mark``, a hash of the text) with
    their place in the source's word stream: ``rank`` and ``start``.

    The running sum has two levels, over hashed buckets and inside each, so a
    source with most of the rows is still summed by many tasks.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    ranks = targets.select(F.struct("source").alias("_source"), "rank", "source_size", "target")
    placed = (
        docs.withColumn("_source", F.struct("source"))
        .join(ranks, "_source")
        .drop("_source")
        .withColumn("_bucket", bucket)
    )
    earlier = Window.partitionBy("rank").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("rank", "_bucket").agg(F.sum("size").alias("_words"))
        .select("rank", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("rank", "_bucket").orderBy(key, "size", "mark").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["rank", "_bucket"])
        .withColumn("start", F.when(F.col("size") > 0, F.col("start") + F.col("_offset")))
        .drop("_bucket", "_offset")
    )


def taken_spans(places: DataFrame, draws: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document in each pass:
    (rank, start, pass, spans), spans as (first word, words) inside it."""
    pieces = places.where("size > 0").selectExpr(
        "rank", "start", "size",
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) as block",
    )
    first = f"greatest(start, block * {block_words})"
    span = f"named_struct('first', {first} - start, 'words', least(start + size, block * {block_words} + words) - {first})"
    return (
        pieces.join(draws, ["rank", "block"])
        .where(f"least(start + size, block * {block_words} + words) > {first}")
        .groupBy("rank", "start", "pass")
        .agg(F.sort_array(F.collect_list(F.expr(span))).alias("spans"))
    )


def mix_plan(
    docs: DataFrame, key: str = "doc_id", block_words: int = BLOCK_WORDS, seed: int = 29
) -> tuple[DataFrame, DataFrame]:
    """Places of all documents and the spans taken of them, to be joined on
    ``rank`` and ``start``.

    ``docs`` has ``key``, ``source``, ``size`` and ``mark``.  Documents without words
    keep a place with a null ``start``, and nothing is taken of them.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    places = located(docs, targets, key)
    spans = taken_spans(places.select("rank", "start", "size"), draw_blocks(targets, block_words, seed=seed), block_words)
    return places, spans


def _written(docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The texts under row numbers of their own, written once, and the small
    rows that a plan needs."""
    names = docs.columns
    folder = f"{checkpoint_root(docs.sparkSession)}/mixed-{uuid.uuid4().hex}"
    packed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[f"`{c}`" for c in names]).alias("doc"))
    packed.write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    slim = rows.select(
        "row", F.col("doc")[key].alias("key"), "doc.source", word_count(F.col("doc.text")).alias("size"),
        F.xxhash64("doc.text").alias("mark"),
    )
    return rows, checkpointed(slim)


def mix_documents(docs: DataFrame, key: str = "doc_id", block_words: int = BLOCK_WORDS, seed: int = 29) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: one row for each document
    and pass that takes words of it, ``text`` cut to the words taken.

    ``docs`` has ``key``, ``source`` and ``text``; null sources are a source of
    their own and null texts have no words.  A document taken whole keeps its
    text as it is.  Where ``docs`` has an ``n_chars`` column it is updated.
    The plan moves small rows only; each text is exchanged once.
    """
    rows, slim = _written(docs, key)
    places, spans = mix_plan(slim, "key", block_words, seed)
    takes = places.select("row", "rank", "start", "size").join(spans, ["rank", "start"]).select("row", "size", "spans")
    words = r"regexp_extract_all(doc.text, '[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*', 0)"
    part = "array_join(flatten(transform(spans, s -> slice(words, cast(s.first + 1 as int), cast(s.words as int)))), '')"
    whole = "aggregate(spans, 0L, (n, s) -> n + s.words) = size"
    mixed = rows.join(takes, "row").selectExpr("doc", "spans", f"{whole} as whole", f"if({whole}, null, {words}) as words")
    out = mixed.select("doc", F.expr(f"if(whole, doc.text, {part})").alias("cut"))
    changed = {"text": F.col("cut"), "n_chars": F.char_length("cut").cast("long")}
    return out.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def pack_shards(
    docs: DataFrame, key: str = "doc_id", block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 29
) -> DataFrame:
    """The mix as packed blocks: (shard, slot, source, words, text).

    Every block has ``block_words`` words of one source, across the borders of
    its documents; only a source's last block and the last one drawn are
    shorter.  Each shard holds the blocks drawn for it, its sources mixed.
    ``shards`` is a power of two.  Rows are read as in ``mix_documents``.
    """
    rows, slim = _written(docs, key)
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")))
    places = located(slim, targets, "key").where("size > 0").select("row", "rank", "start", "size")
    words = F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0))
    first = f"greatest(start, block * {block_words})"
    pieces = (
        rows.join(places, "row").select("rank", "start", "size", words.alias("held"))
        .selectExpr("*", f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) as block")
        .selectExpr(
            "rank", "block", "start",
            f"slice(held, cast({first} - start + 1 as int), cast(least(start + size, (block + 1) * {block_words}) - {first} as int)) as piece",
        )
    )
    # A block holds block_words words at most, so its group is small.
    blocks = pieces.groupBy("rank", "block").agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"))
    drawn = draw_blocks(targets, block_words, shards, seed).join(blocks, ["rank", "block"])
    text = F.slice(F.flatten("pieces.piece"), F.lit(1), F.col("words").cast("int"))
    packed = drawn.select("shard", "slot", "rank", text.alias("text")).join(targets.select("rank", "source"), "rank")
    return packed.select("shard", "slot", "source", F.size("text").alias("words"), F.array_join("text", " ").alias("text"))
