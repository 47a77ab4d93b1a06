"""The prefix tree of conversations, with totals for every subtree.

Conversations that begin alike share the nodes of their common turns, which
shows what a cache of processed prefixes would save.  Totals flow towards the
root by time-forward processing: nodes are sorted by reverse level order, every
node sends its totals to its parent through a priority queue that spills to
disk, and finds its children's totals there when its turn comes.  Subtrees of
bounded size run side by side as shards; the few nodes above them follow.
"""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
import uuid
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampaclima.session import checkpoint_root, checkpointed

# A subtree with more than this share of all conversations is divided.
SHARES = 1024
# Messages that a queue keeps in memory.
QUEUE_ROOM = 500_000

PATHS = "conv_id long, depth int, node binary, parent binary, words long, last boolean"
_PATHS = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
    ("words", pa.int64()), ("last", pa.bool_()),
])
TOTALS = (
    "node binary, parent binary, conv_id long, depth int, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long"
)
_TOTALS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int32()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()),
])
ROOT = b""


class SpillingQueue:
    """A priority queue of tuples that keeps ``room`` of them in memory and the
    others in sorted runs on the task's disk."""

    def __init__(self, room: int = QUEUE_ROOM):
        self.room = room
        self.held: list[tuple] = []
        self.runs: list[tuple] = []  # the next entry of each run, the run's number and its rest
        self.numbers = count()

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.held, entry)
        if len(self.held) > self.room:
            self._advance(next(self.numbers), _stored(sorted(self.held)))
            self.held = []

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        entry = next(run, None)
        if entry is not None:
            heapq.heappush(self.runs, (entry, number, run))

    def pop(self, key: tuple = ()) -> tuple | None:
        """The smallest entry, if there is one and it starts with ``key``."""
        on_disk = bool(self.runs) and (not self.held or self.runs[0][0] < self.held[0])
        if not on_disk and not self.held:
            return None
        entry = self.runs[0][0] if on_disk else self.held[0]
        if entry[: len(key)] != key:
            return None
        if on_disk:
            self._advance(*heapq.heappop(self.runs)[1:])
        else:
            heapq.heappop(self.held)
        return entry


def _stored(entries: list[tuple]) -> Iterator[tuple]:
    """``entries`` written to a file that lasts as long as it is read."""
    folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(dir=folder or None) as file:
        for entry in entries:
            pickle.dump(entry, file)
        left = len(entries)
        del entries
        file.seek(0)
        for _ in range(left):
            yield pickle.load(file)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of every conversation; a node's name is the digest of its
    parent's name and its last turn."""
    waiting: list | None = None
    for batch in batches:
        rows = []
        for conv_id, turn_digest, words in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2)), strict=True):
            if turn_digest is None:  # a conversation begins
                now = [conv_id, 0, ROOT, None, 0, True]
            else:
                parent = waiting[2]
                waiting[5] = False
                now = [conv_id, waiting[1] + 1, blake2b(parent + turn_digest, digest_size=16).digest(), parent, words, True]
            if waiting:
                rows.append(waiting)
            waiting = now
        yield _batch(rows, _PATHS)
    if waiting:
        yield _batch([waiting], _PATHS)


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _forward(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes that come in reverse level order within each shard.

    A message is a child's finished row.  The parent adds it up, gives it the
    parent's conv_id and passes it on; a shard's top finds no parent here and
    keeps a null.
    """
    queue, shard = SpillingQueue(room), None
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            top, node, parent, conv_id, depth, n_convs, words, children, leaves, saved = row
            if top != shard:
                while message := queue.pop():
                    done.append(message[2:])
                shard = top
            while message := queue.pop((-depth, node)):
                child = message[2:]
                children, leaves, saved = children + 1, leaves + child[7], saved + child[8]
                done.append((*child[:4], conv_id, *child[5:]))
            saved += (n_convs - 1) * words
            queue.push((1 - depth, parent or b"", node, parent, conv_id, depth, None, n_convs, children, leaves or 1, saved))
        yield _batch(done, _TOTALS)
    rest = []
    while message := queue.pop():
        rest.append(message[2:])
        if len(rest) == 10_000:
            yield _batch(rest, _TOTALS)
            rest = []
    yield _batch(rest, _TOTALS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, words, last) for every prefix of every
    conversation, the empty one included; ``last`` marks the whole one.

    Only digests of the turns are exchanged, never their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"), "turn",
        F.unhex(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256)).alias("digest"),
        F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long").alias("words"),
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    begun = ids.selectExpr("conv_id", "0 as part", "null as turn", "cast(null as binary) as digest", "0L as words")
    # By a hash of its own: Spark would otherwise keep an earlier partitioning by
    # conv_id, whose large partitions adaptive execution may have split.
    return (
        begun.unionByName(said)
        .repartition(F.xxhash64("conv_id"))
        .sortWithinPartitions("conv_id", "part", "turn", "digest")
        .select("conv_id", "digest", "words")
        .mapInArrow(_paths, PATHS)
    )


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shares: int = SHARES, room: int = QUEUE_ROOM
) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations, and where each of them ends.

    ``turns`` has one row per turn (conv_id, turn, role, text); ``conversations``
    may list more conv_ids, whose conversations are empty.  The first result has
    one row per node: (node, parent, conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens).  A node stands for its smallest
    conv_id; ``saved_tokens`` are the words that need no second reading when
    each prefix in the subtree is read once.  The second is (conv_id, node).

    Turns follow by number, nulls first; turns with one number follow in a
    fixed order of their content.  Null roles and texts are empty.  Rows with a
    null conv_id form one conversation, which names a node only where no other
    does.  Repeated rows are turns of their own.  Without conversations both
    results are empty.  Other columns are not read.

    A conversation streams through one task, turn by turn.  A subtree with more
    than 1 / ``shares`` of the conversations is never a shard: such nodes, at
    most ``shares`` on a level, are added up last from their shards' totals.
    """
    spark = turns.sparkSession
    folder = f"{checkpoint_root(spark)}/paths-{uuid.uuid4().hex}"
    conversation_paths(turns, conversations).write.parquet(folder)
    paths = spark.read.schema(PATHS).parquet(folder)
    total = paths.where("depth = 0").count()
    same = [F.first(c).alias(c) for c in ("parent", "depth", "words")]
    nodes = checkpointed(paths.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *same))
    divided = F.col("n_convs") * shares > total
    high = nodes.where(divided)

    # The first node of a conversation that is not divided is the top of its shard.
    tops = (
        paths.select("conv_id", "depth", "node").join(high.select("node"), "node", "left_anti")
        .groupBy("conv_id").agg(F.min(F.struct("depth", "node"))["node"].alias("top"))
        .select(F.col("conv_id").alias("owner"), "top")
    )
    low = nodes.where(~divided).join(tops, F.col("conv_id").eqNullSafe(F.col("owner")))

    def add_up(rows: DataFrame) -> DataFrame:
        ordered = rows.select("top", "node", "parent", "conv_id", "depth", "n_convs", "words", "children", "leaves", "saved")
        return ordered.sortWithinPartitions("top", F.desc("depth"), "node").mapInArrow(lambda b: _forward(b, room), TOTALS)

    none = {c: F.lit(0).cast("long") for c in ("children", "leaves", "saved")}
    shards = checkpointed(add_up(low.withColumns(none).repartition("top")))
    above = high.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    joined = shards.join(above, "parent", "left")
    sums = shards.join(above, "parent", "left_semi").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    crown = high.join(sums, "node", "left").withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in none})
    crown = add_up(crown.withColumn("top", F.lit(b"")).coalesce(1))
    columns = _TOTALS.names
    whole = joined.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).unionByName(crown.select(columns))
    return whole, paths.where("last").select("conv_id", "node")


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the comma-joined, ascending conv_ids
    that end at each node.  The ids stream, so a node may have any number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "ends_sha256"]
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, where in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or where != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = where, sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=names)

    known = ends.where("conv_id is not null").select("conv_id", "node")
    return known.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")
