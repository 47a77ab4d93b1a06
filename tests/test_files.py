"""Readers and writers round-trip tables taken from the stored inputs; small
text files below with odd rows are made up for the test."""

import gzip
import io
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from pampaclima.operators import tables
from pampaclima.operators.keys import dedupe_points
from pampaclima.sources import files


def test_csv_round_trip(spark, tmp_path):
    crops = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crop_records.parquet"))
    files.write_csv(crops, str(tmp_path / "crops"))
    back = files.scan_csv(spark, str(tmp_path / "crops"), schema=", ".join(f"`{c}` string" for c in crops.columns))
    assert_same_rows(back, crops.toPandas())


def test_crop_dump_after_blank_line(spark, tmp_path):
    crops = spark.read.parquet(os.path.join(data_dir("odd"), "crop_records.parquet")).toPandas()
    path = tmp_path / "dump.csv"
    header = ";".join(f'" {c.upper()} "' for c in crops.columns)
    lines = ["", header] + [";".join(f'"{v}"' for v in row) for row in crops.itertuples(index=False)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    back = files.scan_crop_dump(spark, str(path))
    assert back.columns == list(files.CROP_DUMP_COLUMNS)
    assert_same_rows(back, crops)


def test_semicolon_rows_long_skipped_short_padded(spark, tmp_path):
    path = tmp_path / "nasa.csv"
    path.write_text(" Fecha ;PREC;T2M\n2020-01-01;1,5;20\n2020-02-01;2;21;extra\n2020-03-01;3\n", encoding="utf-8")
    got = sorted(tuple(r) for r in files.scan_semicolon_csv(spark, str(path)).collect())
    assert got == [("2020-01-01", "1,5", "20"), ("2020-03-01", "3", None)]


def test_semicolon_quoted_header_is_no_row(spark, tmp_path):
    path = tmp_path / "quoted.csv"
    path.write_text('" Fecha ";"PREC"\n"2020-01-01";"1,5"\n', encoding="utf-8")
    got = files.scan_semicolon_csv(spark, str(path))
    assert got.columns == ["Fecha", "PREC"]
    assert [tuple(r) for r in got.collect()] == [("2020-01-01", "1,5")]


def test_empty_semicolon_file(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert files.scan_semicolon_csv(spark, str(tmp_path / "empty.csv")).count() == 0


def test_sniffed_csv(spark, tmp_path):
    path = tmp_path / "ref.csv"
    path.write_text("Fecha;valor\n2020-01-01;1\n2020-02-01;2\n", encoding="utf-8")
    assert [r[0] for r in files.scan_sniffed_csv(spark, str(path)).collect()] == ["2020-01-01", "2020-02-01"]
    assert files.scan_sniffed_csv(spark, str(tmp_path / "absent.csv")).count() == 0


def test_load_localities(spark, tmp_path):
    loc = pd.read_parquet(os.path.join(data_dir("sf0.001"), "localities.parquet"))
    loc.rename(columns={"dpto": "DPTO", "loc": "LOC"})[["lat", "long", "DPTO", "LOC"]].to_csv(tmp_path / "l.csv", index=False)
    got = files.load_localities(spark, str(tmp_path / "l.csv"))
    assert got.columns == ["lat", "long", "dpto", "loc", "ordinal"]
    assert got.count() == len(loc)
    loc[["lat"]].to_csv(tmp_path / "bad.csv", index=False)
    with pytest.raises(ValueError, match="long"):
        files.load_localities(spark, str(tmp_path / "bad.csv"))


def test_localities_keep_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("lat,long,loc\n-31.5,-60.5,first\n-31.5,-60.5,second\n")
    (tmp_path / "b.csv").write_text("lat,long,loc\n" + "-31.5,-60.5,later\n" * 500)
    points = files.load_localities(spark, str(tmp_path / "*.csv"))
    assert [r["loc"] for r in dedupe_points(points, "ordinal").collect()] == ["first"]


def _npz_gz(path, **arrays):
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    path.write_bytes(gzip.compress(buf.getvalue()))


def test_raster_files_round_trip(spark, tmp_path):
    strips = pd.read_parquet(os.path.join(data_dir("sf0.001"), "raster_strips.parquet"))
    strips["fecha"] = pd.to_datetime(strips["fecha"])
    strips = strips[strips["fecha"].dt.year == 2016]
    for i, ((fecha, x0, y0, dx, dy), g) in enumerate(strips.groupby(["fecha", "x0", "y0", "dx", "dy"])):
        g = g.sort_values("row")
        values = np.stack([np.asarray(v, dtype=np.float32) for v in g["vals"]])
        _npz_gz(tmp_path / f"tile{i}.{fecha:%Y}.{fecha:%m}.npz.gz", values=values, x0=x0, y0=y0, dx=dx, dy=dy)
    got = files.ingest_rasters(spark, str(tmp_path / "*.npz.gz"), "2016-01-01", "2016-12-31")
    expected = strips.assign(fecha=strips["fecha"].dt.date)
    got_rows = sorted((r["fecha"], r["row"], r["x0"], r["y0"], tuple(r["vals"])) for r in got.collect())
    exp_rows = sorted((r.fecha, r.row, r.x0, r.y0, tuple(None if v == -9999 else v for v in r.vals)) for r in expected.itertuples())
    assert got_rows == exp_rows
    assert files.ingest_rasters(spark, str(tmp_path / "*.npz.gz"), "2019-01-01", "2019-12-31").count() == 0


def test_damaged_rasters_are_listed_and_others_never_opened(spark, tmp_path):
    grid = {"values": np.arange(6.0).reshape(2, 3), "x0": -70.0, "y0": -20.0, "dx": 0.5, "dy": 0.5}
    _npz_gz(tmp_path / "rain.2020.01.npz.gz", **grid)
    _npz_gz(tmp_path / "rain.2020.02.npz.gz", **grid)
    whole = (tmp_path / "rain.2020.02.npz.gz").read_bytes()
    (tmp_path / "rain.2020.02.npz.gz").write_bytes(whole[: len(whole) // 2])
    (tmp_path / "rain.2020.03.npz.gz").write_bytes(b"no raster")
    got = files.load_rasters(spark, str(tmp_path / "*.gz"), "2020-01-15", "2020-02-01").collect()
    assert sorted((r["fecha"].month, r["error"] is None, r["row"]) for r in got) == [(1, True, 0), (1, True, 1), (2, False, None)]
    assert files.ingest_rasters(spark, str(tmp_path / "*.gz"), "2020-01-01", "2020-12-31").count() == 2


def test_cubes_are_read_in_ranges_of_any_size(spark, tmp_path):
    times = np.arange("2020-01", "2020-08", dtype="datetime64[M]").astype("datetime64[us]")
    cube = np.random.default_rng(1).normal(size=(7, 3, 4))
    cube[2, 1, 1] = np.nan
    np.savez(tmp_path / "one.npz", time=times, lat=np.arange(3.0), lon=np.arange(4.0), precip=cube, air=cube + 1)
    want = sorted((t, a, o) for t in range(7) for a in range(3) for o in range(4))
    for cells in (1, 25, 10_000):
        rows = files.ingest_cubes(spark, str(tmp_path / "*.npz"), "precip", cells).collect()
        got = {(r["time"].month - 1, int(r["lat"]), int(r["lon"])): r["value"] for r in rows}
        assert sorted(got) == want and len(rows) == len(want)
        assert all((v is None and np.isnan(cube[k])) or v == cube[k] for k, v in got.items())


def test_cube_file_round_trip_and_missing_variable(spark, tmp_path):
    cells = pd.read_parquet(os.path.join(data_dir("sf0.001"), "grid_cells.parquet"))
    cells = cells[(cells["product"] == "gpcc") & (cells["variable"] == "precip")]
    cells = cells[cells["time"] < pd.Timestamp("2014-04-01")]
    lats, lons, times = np.sort(cells["lat"].unique()), np.sort(cells["lon"].unique()), np.sort(cells["time"].unique())
    cube = np.full((len(times), len(lats), len(lons)), np.nan)
    for r in cells.itertuples():
        cube[np.searchsorted(times, r.time), np.searchsorted(lats, r.lat), np.searchsorted(lons, r.lon)] = (
            np.nan if pd.isna(r.value) else r.value
        )
    _npz_gz(tmp_path / "gpcc.npz.gz", time=times.astype("datetime64[us]"), lat=lats, lon=lons, precip=cube)
    got = files.ingest_cubes(spark, str(tmp_path / "gpcc.npz.gz"), "precip")
    assert_same_rows(got.select("time", "lat", "lon", "value"), cells[["time", "lat", "lon", "value"]])
    with pytest.raises(Exception, match="absent"):
        files.ingest_cubes(spark, str(tmp_path / "gpcc.npz.gz"), "air").collect()


def test_write_panel_partitions_by_year(spark, tmp_path):
    from pampaclima.plans.panel import rain_panel

    panel = rain_panel(spark, data_dir("sf0.001"))
    files.write_panel(panel, str(tmp_path / "panel"))
    assert any(p.startswith("anio=") for p in os.listdir(tmp_path / "panel"))
    back = spark.read.parquet(str(tmp_path / "panel")).where(F.col("anio") == 2015)
    assert back.count() == panel.where(F.year("fecha") == 2015).count()


def test_table_operators(spark):
    df = spark.createDataFrame([(-9999.0,), (-999.0,), (-900.0,), (float("nan"),), (5.0,)], "v double")
    got = [r[0] for r in df.select(tables.mask_sentinels("v", "raster"), ).collect()]
    assert got == [None, -999.0, -900.0, None, 5.0]
    got = [r[0] for r in df.select(tables.mask_sentinels("v", "index")).collect()]
    assert got == [None, None, None, None, 5.0]
    dates = spark.createDataFrame([("2013-12-31",), ("2014-01-01",), (None,)], "d string").select(F.to_date("d").alias("d"))
    assert tables.filter_years(dates, "d", 2014, 2025).count() == 1
    with pytest.raises(ValueError):
        tables.filter_period(dates, "d", "2020-01-01", "2019-01-01")
