"""Find benchmark items inside documents by greedy string tiling.

Seeds of a few shared words pick the documents and items worth comparing.
For those, the longest common run of words is marked again and again, found
by rolling hashes, until no unmarked run of the seed length is left; the
marked share of the item is its coverage.  Reordered passages stay covered,
because the runs may come in any order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pampaclima.llm import words

SEED_WORDS = 5
COVERAGE = 0.6
# Characters of benchmark text broadcast at once; a larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000


def _runs(tokens: np.ndarray, length: int, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and rolling hashes of the runs of ``length`` unmarked words."""
    if len(tokens) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    power, inverse = words.powers(len(tokens))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * power)])
    taken = np.concatenate([[0], np.cumsum(~free)])
    start = np.flatnonzero(taken[length:] == taken[:-length])
    return start, (sums[start + length] - sums[start]) * inverse[start]


def tile(document: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> int:
    """Words of ``item`` covered by non-overlapping common runs of at least
    ``least`` words, longest first; equal runs go from left to right."""
    free_document, free_item = np.ones(len(document), bool), np.ones(len(item), bool)
    top = len(item)
    while True:
        # Every part of a common run is common, so the longest length is found by halving.
        low, high = least - 1, top
        while low < high:
            middle = (low + high + 1) // 2
            _, a = _runs(document, middle, free_document)
            _, b = _runs(item, middle, free_item)
            low, high = (middle, high) if len(np.intersect1d(a, b)) else (low, middle - 1)
        if low < least:
            return int((~free_item).sum())
        start, hashes = _runs(document, low, free_document)
        places = defaultdict(list)
        item_start, item_hashes = _runs(item, low, free_item)
        both = np.isin(hashes, item_hashes)
        for s, h in zip(start[both].tolist(), hashes[both].tolist(), strict=True):
            places[h].append(s)
        for t, h in zip(item_start.tolist(), item_hashes.tolist(), strict=True):
            if not free_item[t : t + low].all():
                continue
            for s in places.get(h, ()):
                if free_document[s : s + low].all() and (document[s : s + low] == item[t : t + low]).all():
                    free_document[s : s + low] = False
                    free_item[t : t + low] = False
                    break
        top = low - 1


class _Items:
    """A block of benchmark items and the index of their seeds."""

    def __init__(self, rows: list[Row]):
        self.ids = [r["item"] for r in rows]
        hashes, _, _, first = words.hash_words(*words.text_bytes(pa.array([r["text"] for r in rows], pa.string())), words.PUNCTUATION)
        self.tokens = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        # Items shorter than a seed are seeds of their own length.
        length = np.minimum(np.diff(first), SEED_WORDS)
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(length[length > 0]).tolist():
            seeds, at = words.shingles(hashes, first, size)
            owner = np.repeat(np.arange(len(rows)), np.diff(at))
            seeds, owner = seeds[length[owner] == size], owner[length[owner] == size]
            order = np.argsort(seeds, kind="stable")
            self.seeds[size] = seeds[order], owner[order]

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(text, item) for every seed that a text and an item share."""
        found = [np.zeros((2, 0), np.int64)]
        for size, (known, owners) in self.seeds.items():
            seeds, at = words.shingles(hashes, first, size)
            low, high = np.searchsorted(known, seeds, "left"), np.searchsorted(known, seeds, "right")
            hit = np.flatnonzero(high > low)
            counts = (high - low)[hit]
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            text = np.searchsorted(at, np.repeat(hit, counts), "right") - 1
            found.append(np.stack([text, owners[np.repeat(low[hit], counts) + inner]]))
        return np.unique(np.concatenate(found, axis=1), axis=1)


def _blocks(benchmark: DataFrame, item: str) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item).alias("item"), F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield block


def _matches(texts: pa.Array, items: _Items, coverage: float) -> list[tuple[int, int, float]]:
    """(text, item, share of the item's words) of the matches in a batch."""
    hashes, _, _, first = words.hash_words(*words.text_bytes(texts), words.PUNCTUATION)
    found = []
    for t, i in items.candidates(hashes, first).T.tolist():
        wanted = items.tokens[i]
        share = tile(hashes[first[t] : first[t + 1]], wanted, min(SEED_WORDS, len(wanted))) / len(wanted)
        if share >= coverage:
            found.append((t, i, share))
    return found


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", coverage: float = COVERAGE
) -> DataFrame:
    """(key, item_id, coverage): documents that hold at least ``coverage`` of
    an item's words.

    Words are compared without case and ASCII punctuation.  An item shorter
    than a seed must stand in the document whole.  Null and empty
    texts match nothing, repeated rows each give their own row, and a document
    may match several items.  Items are taken in blocks of bounded size, each
    compared with all documents.
    """
    texts = docs.select(F.col(key).cast("long").alias(key), "text")
    schema = f"`{key}` long, item_id long, coverage double"
    found = texts.selectExpr(f"`{key}`", "cast(null as long) as item_id", "cast(null as double) as coverage").where("false")
    for block in _blocks(benchmark, item):
        items = docs.sparkSession.sparkContext.broadcast(_Items(block))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in words.pieces(batches):
                hits = _matches(batch.column(1), items.value, coverage)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([t for t, _, _ in hits], pa.int64())),
                        pa.array([items.value.ids[i] for _, i, _ in hits], pa.int64()),
                        pa.array([share for _, _, share in hits], pa.float64()),
                    ],
                    names=[key, "item_id", "coverage"],
                )

        found = found.unionByName(texts.mapInArrow(run, schema))
    return found


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, item: str = "item_id", coverage: float = COVERAGE
) -> DataFrame:
    """The rows of ``docs`` whose text matches no benchmark item.

    Each row is judged by its own text, so null and repeated keys do no harm.
    """
    at = docs.columns.index("text")
    for block in _blocks(benchmark, item):
        items = docs.sparkSession.sparkContext.broadcast(_Items(block))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in words.pieces(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, _, _ in _matches(batch.column(at), items.value, coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
