"""Streaming jobs: the current version of every delivered rain row, and one
copy of each distinct stored payload per point and kind.

Both read their table as a file stream and upsert the keys of each micro-batch
into a store (see ``pampaclima.streaming.stores``).
Given the folder of a store, a job consumes only the files that arrived since
the store's last run.  Without one it builds a new store under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pampaclima.plans.panel import DELIVERY_KEY, VERSION_ORDER
from pampaclima.sources.tables import read_table, table_path
from pampaclima.streaming import stores
from pampaclima.streaming.stores import KeyedStore

PAYLOAD_POINT = ["lat", "long", "dpto", "loc"]
PAYLOAD_KEY = [*PAYLOAD_POINT, "kind", "_body_sha"]
REFETCH_COLUMNS = [*PAYLOAD_POINT, "kind", "payload_id", "first_fetched_at", "last_fetched_at", "copies"]


def update_rain_feed(source: str, store: KeyedStore, files_per_trigger: int | None = None) -> None:
    """Bring ``store`` up to date with a folder of rain deliveries."""
    schema = store.spark.read.parquet(source).schema
    stream = stores.read_stream(store.spark, source, schema, files_per_trigger)
    store.upsert_latest(stream, VERSION_ORDER).awaitTermination()


def rain_feed_latest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current version of every delivered rain row, kept by a streaming upsert
    in the store at ``folder``."""
    store = KeyedStore(spark, folder or stores.new_run_folder(spark, "rain_feed_latest"), DELIVERY_KEY)
    update_rain_feed(table_path(root, "rain_points"), store)
    return store.read(read_table(spark, root, "rain_points").columns)


def update_payloads(source: str, store: KeyedStore, files_per_trigger: int | None = None) -> None:
    """Bring ``store`` up to date with a folder of stored payloads."""
    schema = store.spark.read.parquet(source).schema
    stream = stores.read_stream(store.spark, source, schema, files_per_trigger)
    store.upsert(stores.refetch_updates(stream, PAYLOAD_POINT)).awaitTermination()


def payload_refetch_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per point, kind and distinct body: first id, first and last
    fetch time and number of stored copies, kept in the store at ``folder``."""
    store = KeyedStore(spark, folder or stores.new_run_folder(spark, "payload_refetch_dedup"), PAYLOAD_KEY)
    update_payloads(table_path(root, "point_payloads"), store)
    return store.read(REFETCH_COLUMNS)
