"""Keyed stores fed by Structured Streaming.

``KeyedStore`` keeps one row per key in a folder of its own, which also holds
the stream's progress, so a later run reads only files that arrived since.
Each micro-batch writes the rows of its keys to a folder of that batch with
overwrite: a batch replayed after a restart rewrites the same folder instead of
adding a second copy.  There are two ways to feed it:

- ``upsert_latest`` stores each batch's largest row per key with its rank, and
  readers keep the largest of all batches.  Nothing else has to be remembered.
- ``upsert`` stores the changes of a streaming aggregation (update mode), whose
  current rows Spark's state store keeps, and readers keep the row of the
  highest batch.  Counts need this, since a batch does not know the earlier ones.

Every ``merge_every`` batches the changes are merged into one stored table, so
readers never open more change folders than that.

The aggregates are order-independent (max of a ranking struct, min, max,
count), and a batch is committed only after its output, so the result does not
depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.session import checkpoint_root
from pampaclima.sources.store import ProductStore, read_if_present

MERGE_EVERY = 50
# Stored column with the ranked columns of a key's largest row.
LATEST = "_latest"


def new_run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a dataset folder.

    A dataset stored as one file is streamed from its folder with a file-name
    filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}") and not files[0].endswith(f"/{name}/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


class KeyedStore:
    """One row per key, kept in ``folder`` by a stream of changed keys.

    ``<folder>/changes/<version>`` holds the batches written since the table
    was last merged, ``version`` times so far.  One stream writes to a store.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], merge_every: int = MERGE_EVERY):
        self.spark, self.folder, self.keys = spark, folder.rstrip("/"), list(keys)
        self.merge_every = merge_every
        self.merged = ProductStore(spark, f"{self.folder}/merged")

    def upsert(self, updates: DataFrame, available_now: bool = True):
        """Start the query that stores an update-mode aggregation's changes.

        It goes on where the last one on this folder ended.
        """
        return self._start(updates.writeStream.outputMode("update").foreachBatch(self._write_batch), available_now)

    def upsert_latest(self, rows: DataFrame, order: Sequence[str], available_now: bool = True):
        """Start the query that keeps, per key, the row of the stream largest on
        ``order`` (nulls lowest, remaining columns as tie-breakers).

        It goes on where the last one on this folder ended.
        """
        rest = [c for c in rows.columns if c not in self.keys and c not in order]

        def write_latest(batch: DataFrame, batch_id: int) -> None:
            # Exchanged first: few rows of a batch share a key, so sorting them where they are read gains nothing.
            keyed = batch.repartition(*self.keys).groupBy(*self.keys)
            self._write_batch(keyed.agg(F.max(F.struct(*order, *rest)).alias(LATEST)), batch_id)

        return self._start(rows.writeStream.foreachBatch(write_latest), available_now)

    def _start(self, writer, available_now: bool):
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def read(self, columns: Sequence[str]) -> DataFrame:
        """The current table."""
        current = self._current()
        if LATEST in current.columns:
            current = current.select(*self.keys, f"{LATEST}.*")
        return current.select(*columns)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self._changes()}/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self._merge()

    def _changes(self) -> str:
        return f"{self.folder}/changes/{self.merged.version()}"

    def _merge(self) -> None:
        run = self.merged.refresh()
        run.write("rows", self._current())
        run.publish()

    def _current(self) -> DataFrame:
        """One row per key: the largest stored one, or that of the latest batch."""
        merged = self.merged.read("rows") if self.merged.version() else None
        changes = read_if_present(self.spark, self._changes())
        if merged is None and changes is None:
            raise FileNotFoundError(f"{self.folder} holds no rows yet")
        if changes is None:
            return merged
        if merged is None and changes.select("batch_id").distinct().count() == 1:
            return changes  # one batch has one row per key
        rows = changes if merged is None else merged.unionByName(changes)
        if LATEST in rows.columns:
            return rows.groupBy(*self.keys).agg(F.max(LATEST).alias(LATEST), F.max("batch_id").alias("batch_id"))
        rest = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest, "batch_id"), "batch_id").alias("_v"))
        return latest.select(*self.keys, "_v.*")


def refetch_updates(stream: DataFrame, point: Sequence[str]) -> DataFrame:
    """Streaming aggregation of stored payloads per point, kind and body.

    The body enters the state key as its SHA-256 digest, so the state and the
    shuffle carry 32 bytes per payload instead of the response text.
    """
    keyed = stream.withColumn("_body_sha", F.sha2("body", 256))
    return keyed.groupBy(*point, "kind", "_body_sha").agg(
        F.min("payload_id").alias("payload_id"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count("*").alias("copies"),
    )
