"""The streaming upsert stores give the batch answer whatever the arrival
order and batch sizes, across a restart, when changes are merged and when a
batch is replayed."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from conftest import data_dir
from pampaclima.plans import panel, streams
from pampaclima.streaming.stores import KeyedStore, read_stream


def split_table(src, folder, parts, seed):
    """Write the table's rows, shuffled, as ``parts`` files; return the paths."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return paths


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


# Changes are never merged, merged between the runs, or merged in the replayed batch.
@pytest.mark.parametrize("merge_every", [50, 2, 5])
def test_rain_feed_latest_restart_and_replay(spark, tmp_path, merge_every):
    src = os.path.join(data_dir("odd"), "rain_points.parquet")
    parts = split_table(src, str(tmp_path / "in"), 5, seed=11)
    folder = str(tmp_path / "store")
    for stop in (3, 5):
        for path, t in parts[stop - 3:stop]:
            if not os.path.exists(path):
                pq.write_table(t, path)
        streams.update_rain_feed(str(tmp_path / "in"), KeyedStore(spark, folder, panel.DELIVERY_KEY, merge_every), 1)
    store = KeyedStore(spark, folder, panel.DELIVERY_KEY, merge_every)
    batch = panel.current_deliveries(spark.read.parquet(src))
    assert_same_rows(store.read(batch.columns), batch.toPandas())

    drop_last_commit(f"{folder}/progress")
    streams.update_rain_feed(str(tmp_path / "in"), store, 1)
    assert_same_rows(store.read(batch.columns), batch.toPandas())
    for version in os.listdir(f"{folder}/changes"):
        assert sum(f.startswith("batch_id") for f in os.listdir(f"{folder}/changes/{version}")) <= merge_every


def test_the_rain_feed_carries_no_state_between_batches(spark, tmp_path):
    # Made-up deliveries: the first fifty places are delivered again later, with more rain.
    spark.range(150).selectExpr(
        "'CHIRPS' as source", "date'2020-01-01' as fecha", "string(id % 100) as lat_text", "'-60' as long_text",
        "cast(null as string) as dpto", "'L' as loc", "double(id) as precip_mm_mes", "cast(null as double) as precip_mm_dia",
        "timestamp_ntz'2021-01-01 00:00:00' + make_interval(0, 0, 0, int(id)) as loaded_at",
    ).write.parquet(str(tmp_path / "rain_points.parquet"))
    latest = streams.rain_feed_latest(spark, str(tmp_path), str(tmp_path / "store")).collect()
    assert sorted(r["precip_mm_mes"] for r in latest) == [float(i) for i in range(50, 150)]
    assert "commits" in os.listdir(tmp_path / "store" / "progress")
    assert not [f for _, _, files in os.walk(tmp_path / "store" / "progress" / "state") for f in files]


def test_payload_refetch_dedup_reads_only_new_files(spark, tmp_path):
    src = os.path.join(data_dir("odd"), "point_payloads.parquet")
    table = str(tmp_path / "point_payloads.parquet")
    parts = split_table(src, table, 4, seed=5)
    folder = str(tmp_path / "store")
    for path, t in parts[:2]:
        pq.write_table(t, path)
    streams.payload_refetch_dedup(spark, str(tmp_path), folder)
    # A file read before is not opened again, so damage to it goes unnoticed.
    read_before = parts[1][0]
    with open(read_before, "wb") as f:
        f.write(b"made up for the test: no table")
    for path, t in parts[2:]:
        pq.write_table(t, path)
    got = streams.payload_refetch_dedup(spark, str(tmp_path), folder)

    rows = spark.read.parquet(src).toPandas()
    expected = (
        rows.groupby(["lat", "long", "dpto", "loc", "kind", "body"], dropna=False)
        .agg(payload_id=("payload_id", "min"), first_fetched_at=("fetched_at", "min"),
             last_fetched_at=("fetched_at", "max"), copies=("payload_id", "size"))
        .reset_index()
    )
    assert_same_rows(got, expected)


def test_a_table_in_one_file_is_streamed_by_its_url(spark, tmp_path):
    pq.write_table(pa.table({"id": [1, 2]}), str(tmp_path / "one.parquet"))
    stream = read_stream(spark, f"file://{tmp_path}/one.parquet", "id long")
    stream.writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("one_file").count() == 2
