"""Remove long byte strings that repeat anywhere in a corpus.

Suffixes are sorted by induction, in shards that hold only text that can
repeat.  Every window of ``LENGTH`` bytes picks the least hash among its short
runs as its anchor, so equal windows pick equal anchors at equal offsets.
Contexts of anchors that occur once are done, and equal contexts are known to
repeat; the rest is sorted.  The sort starts from the suffixes at the anchors,
put in order by Spark's disk-backed sort, with the lengths of their common
prefixes.  Each further step puts one more byte in front: a stable sort by
that byte keeps the order of the suffixes behind it, and the common prefix of
two neighbours is one longer than the least between them before.  Left
contexts lie in a file, one column for each step, so a shard needs a few bytes
of memory for each suffix.

An anchor with more contexts than a shard holds is divided first.  Windows at
the offsets ``low`` to ``high`` all hold the ``low`` bytes before the anchor
and the ``LENGTH - high`` bytes from it on, so contexts that share such a
window agree in these bytes and stay together when the rest is split off.
Halving the range makes these bytes longer, down to one offset, where they are
the window itself.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pampaclima.llm import words
from pampaclima.session import checkpointed

LENGTH = 200
RUN = 32
REACH = LENGTH - RUN  # an anchor starts at most this far into its window
END = 255  # no byte of UTF-8 text has this value
PLACE_BITS = 21
# Contexts of one part at most; a shard ends with the part that fills it.
SHARD_ROWS = 200_000


def find_anchors(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows: text, position in it, hash of the anchor's run,
    hash of its context, and the context's bytes before the anchor."""
    found = []
    for a in range(0, max(len(raw) - LENGTH + 1, 0), words.PIECE):
        b = min(a + words.PIECE, len(raw) - LENGTH + 1)
        low, high = max(0, a - REACH), min(len(raw), b + 2 * LENGTH)
        sums = words.running_hash(raw[low:high])

        def span(start: np.ndarray, end: np.ndarray, low: int = low, sums: np.ndarray = sums) -> np.ndarray:
            return words.mix(words.hash_between(sums, start - low, end - low) + (end - start).astype(np.uint64))

        runs = np.arange(a, b + REACH)
        low_bits = np.uint64((1 << PLACE_BITS) - 1)
        least = (span(runs, runs + RUN) & ~low_bits) | (runs - a).astype(np.uint64)
        width = 1
        while width * 2 <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        least = np.minimum(least[: b - a], least[rest : rest + b - a])
        start = np.arange(a, b)
        text = np.searchsorted(at, start, "right") - 1
        inside = start + LENGTH <= at[text + 1]
        anchor = np.unique((least[inside] & low_bits).astype(np.int64)) + a
        text = np.searchsorted(at, anchor, "right") - 1
        left, right = np.maximum(at[text], anchor - REACH), np.minimum(at[text + 1], anchor + LENGTH)
        context = span(left, right) + (anchor - left).astype(np.uint64)
        found.append((anchor, text, span(anchor, anchor + RUN), context, anchor - left))
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64), empty
    anchor, text, run, context, left = (np.concatenate(c) for c in zip(*found, strict=True))
    _, first = np.unique(anchor, return_index=True)
    return text[first], anchor[first] - at[text[first]], run[first], context[first], left[first]


def _least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """min(values[start + 1 : end + 1]) for every pair start < end."""
    out = np.empty(len(start), values.dtype)
    level = np.frexp(end - start)[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = level == k
        if here.any():
            out[here] = np.minimum(values[start[here] + 1], values[end[here] + 1 - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :]) if len(values) > 1 << k else values
    return out


def repeated_offsets(common: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest offset at which a window around each anchor repeats.

    Anchors come in the order of their suffixes; ``common[i]`` is the length
    of the prefix that suffixes i - 1 and i share.  ``before[k]`` holds the
    byte k + 1 places before each anchor, END where its text begins.  Where
    nothing repeats, least is above greatest.
    """
    n = len(common)
    least, greatest = np.full(n, REACH + 1), np.full(n, -1)
    order, common = np.arange(n), np.minimum(common, LENGTH).astype(np.uint8)
    for offset in range(REACH + 1):
        if offset:
            byte = np.asarray(before[offset - 1])[order]
            place = np.argsort(byte, kind="stable")
            place = place[: len(place) - int((byte == END).sum())]
            if len(place) < 2:
                break
            same = np.flatnonzero(byte[place[1:]] == byte[place[:-1]]) + 1
            shared = np.zeros(len(place), np.uint8)
            behind = _least_between(common, place[same - 1], place[same])
            shared[same] = np.minimum(behind, LENGTH - 1) + 1
            order, common = order[place], shared
        hit = np.flatnonzero(common >= LENGTH)
        both = order[np.union1d(hit, hit - 1)] if len(hit) else hit
        least[both] = np.minimum(least[both], offset)
        greatest[both] = offset
    return least, greatest


def _sort_shard(contexts: pa.Table) -> pa.RecordBatch:
    """(run, context, least, greatest) of one shard of ordered contexts."""
    after, at = words.binary_bytes(contexts["after"].combine_chunks())
    size = np.diff(at)
    n = len(size)
    common = np.zeros(n, np.int64)
    for i in range(1, n, 1 << 16):  # neighbours, compared in blocks
        j = min(n, i + (1 << 16))
        wide = np.zeros((j - i + 1, LENGTH), np.uint8)
        inside = np.arange(LENGTH) < size[i - 1 : j, None]
        wide[inside] = after[at[i - 1] : at[j]]
        differ = (wide[1:] != wide[:-1]) | ~(inside[1:] & inside[:-1])
        common[i:j] = np.where(differ.any(1), differ.argmax(1), LENGTH)
    back, at = words.binary_bytes(contexts["before"].combine_chunks())
    size = np.diff(at)
    with tempfile.TemporaryFile() as file:
        before = np.memmap(file, np.uint8, "w+", shape=(REACH, n))
        for i in range(0, n, 1 << 16):
            j = min(n, i + (1 << 16))
            wide = np.full((j - i, REACH), END, np.uint8)
            wide[np.arange(REACH) < size[i:j, None]] = back[at[i] : at[j]]
            before[:, i:j] = wide.T
        least, greatest = repeated_offsets(common, before)
        del before
    return pa.RecordBatch.from_arrays(
        [contexts["run"].combine_chunks(), contexts["context"].combine_chunks(), pa.array(least, pa.int32()), pa.array(greatest, pa.int32())],
        names=["run", "context", "least", "greatest"],
    )


def _sort_contexts(batches: Iterator[pa.RecordBatch], shard_rows: int) -> Iterator[pa.RecordBatch]:
    """Cut the ordered contexts of a partition into shards at a part's end."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column(0).to_numpy()
        if rows >= shard_rows:
            other = np.flatnonzero(parts != held[-1].column(0)[-1].as_py())
            if len(other):
                held.append(batch.slice(0, int(other[0])))
                yield _sort_shard(pa.Table.from_batches(held))
                held, rows, batch = [], 0, batch.slice(int(other[0]))
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield _sort_shard(pa.Table.from_batches(held))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        text, place, run, context, left = find_anchors(*words.text_bytes(batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(2).take(pa.array(text)),
                batch.column(0).take(pa.array(text)), pa.array(place, pa.int64()), pa.array(run.view(np.int64)),
                pa.array(context.view(np.int64)), pa.array(left, pa.int16()),
                pa.array(np.minimum(LENGTH, np.diff(words.text_bytes(batch.column(1))[1])[text] - place), pa.int16()),
            ],
            names=["spare", "id", "place", "run", "context", "before", "after"],
        )


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the wanted anchors of each text, those before it backwards."""
    for batch in words.pieces(batches):
        raw, at = words.text_bytes(batch.column(0))
        data = raw.tobytes()
        run, context, before, after = [], [], [], []
        for i, wanted in enumerate(batch.column(1).to_pylist()):
            for w in wanted:
                p = int(at[i]) + w["place"]
                run.append(w["run"])
                context.append(w["context"])
                before.append(data[max(int(at[i]), p - REACH) : p][::-1])
                after.append(data[p : min(int(at[i + 1]), p + LENGTH)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(run, pa.int64()), pa.array(context, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
            names=["run", "context", "before", "after"],
        )


def _contexts(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """(run, context, before, after): the bytes around the given anchors."""
    wanted = anchors.groupBy("id", "spare").agg(F.collect_list(F.struct("place", "run", "context")).alias("wanted"))
    named = texts.join(wanted.where("id is not null"), "id").select("text", "wanted")
    nameless = texts.where("id is null").distinct().join(wanted.where("id is null"), "spare").select("text", "wanted")
    return named.unionByName(nameless).mapInArrow(
        _cut_contexts, "run long, context long, before binary, after binary"
    )


def divide_contexts(contexts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Contexts in parts of at most ``most`` rows that keep every shared window.

    Gives the parts (part, run, context, before, after), still to be sorted,
    and the offsets (run, context, least, greatest) already known to repeat.
    A part has only the bytes that windows at its offsets can reach.  Contexts
    equal in all of these repeat at each of its offsets, and one of them
    stands for the others.
    """
    halves = """inline(array(
        named_struct('low', low, 'high', (low + high) div 2), named_struct('low', (low + high) div 2 + 1, 'high', high)))"""
    parts, known = [], []
    crowded = contexts.selectExpr("run", "context", "before", "after", "0L as low", f"{REACH}L as high")
    while True:
        halved = checkpointed(
            crowded.selectExpr("run", "context", "before", "after", halves)
            .where(f"low <= high and length(before) >= low and length(after) >= {LENGTH} - high")
            .selectExpr(
                "run", "context", "low", "high",
                f"xxhash64(run, low, high, substring(before, 1, int(low)), substring(after, 1, int({LENGTH} - high))) as part",
                "substring(before, 1, int(high)) as before", f"substring(after, 1, int({LENGTH} - low)) as after",
            )
        )
        same = ["part", "run", "low", "high", "before", "after"]
        distinct = checkpointed(halved.groupBy(same).agg(F.min("context").alias("context"), F.count("*").alias("copies")))
        known.append(
            halved.join(distinct.where("copies > 1").select(same), same)
            .selectExpr("run", "context", f"int({LENGTH} - length(after)) as least", "int(length(before)) as greatest")
            .where("least <= greatest")
        )
        sizes = distinct.groupBy("part").agg(F.count("*").alias("size")).where("size > 1")
        sized = distinct.join(sizes, "part")
        parts.append(sized.where(F.col("size") <= most).select("part", "run", "context", "before", "after"))
        crowded = sized.where(F.col("size") > most)
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, parts), reduce(DataFrame.unionByName, known)


def repeated_spans(docs: DataFrame, key: str = "doc_id", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(id, spans): for each document with repeated text the byte spans
    (start, end), unmerged, around its anchors."""
    # Texts without an id are found again by their hash.
    texts = docs.select(F.col(key).cast("long").alias("id"), "text").withColumn("spare", F.expr("if(id is null, xxhash64(text), null)"))
    equal = Window.partitionBy("run", "context")
    anchor = Window.partitionBy("run")
    shared = checkpointed(
        texts.mapInArrow(_anchor_rows, "spare long, id long, place long, run long, context long, before short, after short")
        .repartition("run")
        .withColumn("copies", F.count("*").over(equal))
        .withColumn("first", F.row_number().over(equal.orderBy(F.asc_nulls_last("id"), "place")) == 1)
        .withColumn("contexts", F.count_if("first").over(anchor))
        .where("copies > 1 or contexts > 1")
    )
    anchors = shared.where("first and contexts > 1")
    crowded = anchors.where(F.col("contexts") > shard_rows)
    parts = _contexts(texts, anchors.where(F.col("contexts") <= shard_rows)).withColumn("part", F.col("run"))
    known = None
    if not crowded.isEmpty():
        divided, known = divide_contexts(_contexts(texts, crowded), shard_rows)
        parts = parts.unionByName(divided)
    repeated = (
        parts.select("part", "run", "context", "before", "after")
        .repartition("part").sortWithinPartitions("part", "after")
        .mapInArrow(lambda batches: _sort_contexts(batches, shard_rows), "run long, context long, least int, greatest int")
        .where("least <= greatest")
    )
    if known is not None:
        repeated = repeated.unionByName(known)
    # A context that occurs twice repeats whole: at every offset its text has room for.
    alone = shared.where("copies = 1").join(repeated, ["run", "context"])
    whole = shared.where("copies > 1").selectExpr(
        "id", "place", f"greatest(0, {LENGTH} - after) as least", "cast(before as int) as greatest"
    )
    return (
        alone.select("id", "place", "least", "greatest").unionByName(whole)
        .groupBy("id")
        .agg(F.collect_list(F.expr(
            f"named_struct('start', place - greatest, 'end', place - least + {LENGTH})"
        )).alias("spans"))
    )


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, key: str = "doc_id", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per row of ``docs``: (id, n_bytes, removed, kept).

    A byte is removed when it lies in a string of ``LENGTH`` bytes that also
    starts elsewhere, in the same text or another one; all occurrences go.
    ``removed`` lists the maximal byte spans and ``kept`` is what is left, as
    bytes, since a span may cut a character.  Null texts are empty and texts
    shorter than ``LENGTH`` stay whole.  Keys must be unique; a row without a
    key keeps its text, though it still counts as an occurrence.  No task holds
    more than about twice ``shard_rows`` contexts, however common a phrase is.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            raw, at = words.text_bytes(batch.column(1))
            data, removed, kept = raw.tobytes(), [], []
            for a, b, spans in zip(at[:-1].tolist(), at[1:].tolist(), batch.column(2).to_pylist(), strict=True):
                gone = merge_spans(spans or [])
                edges = [0, *(x for span in gone for x in span), b - a]
                kept.append(b"".join(data[a + s : a + e] for s, e in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": s, "end": e} for s, e in gone])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(at), pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=["id", "n_bytes", "removed", "kept"],
            )

    return texts.join(repeated_spans(docs, key, shard_rows), "id", "left").mapInArrow(
        run, "id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
