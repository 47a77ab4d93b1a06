"""Ranked lexical search: a stated set of queries against all documents.

Both sides become dense tiles and a matrix product scores them.  A query tile
holds a few items over the compact vocabulary of their own terms; a document
tile holds the impact of those terms in some thousand documents.  All numbers
are integers, and no partial sum of a product reaches 2^53, so float64
arithmetic is exact and equal scores are found as equal.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pampaclima.llm import words
from pampaclima.session import checkpoint_root

TOP = 20
# Characters of query text taken at once; more queries take more passes.
BLOCK_CHARS = 1_000_000
TILE_ITEMS = 64
# Numbers in a query tile and in a document tile: 8 and 16 MB.
ITEM_CELLS = 1 << 20
DOCUMENT_CELLS = 1 << 21
# An impact is below a million, so these weights keep a partial sum below 2^53.
MOST_WEIGHT = (1 << 53) // 1_000_000

POSTINGS = "id long, length long, terms array<int>, counts array<int>"
HITS = "item int, item_id long, id long, score long"


@dataclass(frozen=True)
class _Tile:
    """Items, their vocabulary and their weights, cut into exact products."""

    items: np.ndarray
    terms: np.ndarray
    parts: list[tuple[slice, np.ndarray]]

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        total = np.zeros((len(self.items), impacts.shape[1]), np.int64)
        for terms, weights in self.parts:
            total += (weights @ impacts[terms]).astype(np.int64)
        return total


def exact_parts(weights: np.ndarray, first: int = 0, most: int = MOST_WEIGHT) -> Iterator[tuple[slice, np.ndarray]]:
    """Cut integer weights (items, terms) into products whose rows sum to
    ``most`` at most: first between terms, then inside a single term."""
    if weights.shape[1] > 1 and weights.sum(1).max() > most:
        middle = weights.shape[1] // 2
        yield from exact_parts(weights[:, :middle], first, most)
        yield from exact_parts(weights[:, middle:], first + middle, most)
        return
    while weights.any():
        part = np.minimum(weights, most) if weights.shape[1] == 1 else weights
        yield slice(first, first + weights.shape[1]), part.astype(float)
        weights = weights - part


class _Items:
    """A block of query items: the terms of each and how often they occur."""

    def __init__(self, rows: list[Row]):
        texts = pa.array([r["text"] for r in rows], pa.string())
        hashes, _, _, first = words.hash_words(*words.text_bytes(texts), words.PUNCTUATION)
        self.vocabulary, term = np.unique(hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(rows)), np.diff(first))
        pairs, self.counts = np.unique(owner * max(len(self.vocabulary), 1) + term, return_counts=True)
        self.owners, self.terms = np.divmod(pairs, max(len(self.vocabulary), 1))
        self.first = np.searchsorted(self.owners, np.arange(len(rows) + 1))

    def tiles(self, term_weights: np.ndarray) -> Iterator[_Tile]:
        low = 0
        while low < len(self.first) - 1:
            high = low + 1
            while high < min(low + TILE_ITEMS, len(self.first) - 1) and (
                (high + 1 - low) * (self.first[high + 1] - self.first[low]) <= ITEM_CELLS
            ):
                high += 1
            here = slice(self.first[low], self.first[high])
            terms, column = np.unique(self.terms[here], return_inverse=True)
            weights = np.zeros((high - low, len(terms)), np.int64)
            weights[self.owners[here] - low, column] = self.counts[here] * term_weights[self.terms[here]]
            if len(terms):
                yield _Tile(np.arange(low, high), terms, list(exact_parts(weights)))
            low = high


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield block


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The length of every document and its terms that the queries use."""
    for batch in words.pieces(batches):
        hashes, _, _, first = words.hash_words(*words.text_bytes(batch.column(1)), words.PUNCTUATION)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[place] == hashes)
        owner = np.searchsorted(first, known, "right") - 1
        pairs, counts = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
        owner, term = np.divmod(pairs, len(vocabulary))
        at = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(np.diff(first), pa.int64()),
                pa.ListArray.from_arrays(at, pa.array(term, pa.int32())), pa.ListArray.from_arrays(at, pa.array(counts, pa.int32())),
            ],
            names=["id", "length", "terms", "counts"],
        )


class _Best:
    """The best documents of every item so far: item, id and score."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.rows = np.zeros((3, 0), np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Documents that tie with an item's last one stay until all are ordered."""
        item, document = np.nonzero(scores >= self.least[items, None])
        if not len(item):
            return
        new = np.stack([items[item], ids[document], scores[item, document]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = last[2]
        self.rows = rows[:, rank < self.top]


def _score(
    batches: Iterator[pa.RecordBatch], tiles: list[_Tile], item_ids: pa.Array, terms: int, documents: int, words_in_all: int, top: int
) -> Iterator[pa.RecordBatch]:
    best = _Best(len(item_ids), top)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        # Python's integers, since the product can pass 64 bits.
        norms = np.array([75 + 25 * n * documents // words_in_all for n in batch.column(1).to_pylist()], np.int64)
        term, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        owner = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
        impact = 1_000_000_000 * counts // (1000 * counts + 12 * norms[owner])
        for tile in tiles:
            column = np.full(terms, -1)
            column[tile.terms] = np.arange(len(tile.terms))
            used = np.flatnonzero(column[term] >= 0)
            width = max(1, DOCUMENT_CELLS // len(tile.terms))
            for low in range(0, len(ids), width):
                here = used[np.searchsorted(owner[used], low) : np.searchsorted(owner[used], low + width)]
                impacts = np.zeros((len(tile.terms), min(width, len(ids) - low)))
                impacts[column[term[here]], owner[here] - low] = impact[here]
                best.add(tile.items, ids[low : low + width], tile.scores(impacts))
    item, ids, scores = (pa.array(column) for column in best.rows)
    yield pa.RecordBatch.from_arrays(
        [item.cast(pa.int32()), item_ids.take(item), ids, scores], names=["item", "item_id", "id", "score"]
    )


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of each item.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z.
    A term's weight falls with the share of documents that hold it, its impact
    grows with its count in the document and falls with the document's length.
    Only scores above 0 count; equal ones rank by ascending key.

    Null and empty texts have no terms: such items find nothing, such
    documents are never found and count in no statistic.  Documents with a
    null key count in the statistics but are not returned.  Repeated rows of
    either table are ranked each for itself.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    queries = items.select(F.col(item).cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = spark.range(0).selectExpr("id as item_id", "cast(0 as int) as rank", "id", "id as score")
    for rows in _blocks(queries):
        block = _Items(rows)
        size = len(block.vocabulary)
        if not size:
            continue
        vocabulary = spark.sparkContext.broadcast(block.vocabulary)
        folder = f"{checkpoint_root(spark)}/postings-{uuid.uuid4().hex}"
        texts.mapInArrow(lambda b, v=vocabulary: _postings(b, v.value), POSTINGS).write.parquet(folder)
        vocabulary.unpersist()
        postings = spark.read.schema(POSTINGS).parquet(folder).where("length > 0")
        documents, total = postings.agg(F.count("*"), F.sum("length")).first()
        if not documents:
            continue
        # One row per term of this block's queries, however many documents there are.
        holding = np.zeros(size, np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
        shared = spark.sparkContext.broadcast((list(block.tiles(weights)), pa.array([r["item_id"] for r in rows], pa.int64())))

        def run(batches, shared=shared, size=size, documents=documents, total=total):
            return _score(batches, *shared.value, size, documents, total, top)

        best = postings.where("id is not null").mapInArrow(run, HITS)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = found.unionByName(ranked.select("item_id", "rank", "id", "score"))
    return found.select("item_id", "rank", F.col("id").alias(key), "score")
