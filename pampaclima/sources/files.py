"""Readers and writers for downloaded files.

Text tables are read with Spark's CSV and text sources.  Binary rasters and
cubes are listed by Spark and opened on the executors, where a decoder that is
passed in turns them into rows; neither files nor their list pass through the
driver.
"""

from __future__ import annotations

import datetime
import gzip
import io
import os
import re
import shutil
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.functions.columns import trim_ws

# The twelve columns of the crop-statistics dump, in file order.
CROP_DUMP_COLUMNS = (
    "id_provincia", "provincia", "id_departamento", "departamento", "id_cultivo", "cultivo",
    "id_campana", "campana", "sup_sembrada_ha", "sup_cosechada_ha", "produccion_tn", "rendimiento_kg_ha",
)

# Monthly raster files carry their month in the name, e.g. name.2020.01.tif.gz.
RASTER_MONTH = r"(\d{4})\.(\d{2})\.[^/]*$"
NODATA_RASTER = -9999.0
# Cells that a task holds at a time, and the most tasks that share the ranges.
CUBE_CELLS = 1 << 20
MOST_TASKS = 20_000

STRIP_SCHEMA = "fecha date, row int, x0 double, y0 double, dx double, dy double, vals array<float>"


def _read_any(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith((".csv", ".txt")):
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.parquet(path)


def load_localities(spark: SparkSession, path: str) -> DataFrame:
    """Sample points from CSV or Parquet: lat and long are required; DPTO and
    LOC (any case) are kept when present.  ``ordinal`` sorts the rows by file
    name and place in the file, and decides which of two rows at the same point
    comes first.
    """
    df = _read_any(spark, path)
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in ("lat", "long") if c not in by_lower]
    if missing:
        raise ValueError(f"locality table lacks columns {missing}")
    cols = [F.col(by_lower["lat"]).cast("double").alias("lat"), F.col(by_lower["long"]).cast("double").alias("long")]
    for name in ("dpto", "loc"):
        if name in by_lower:
            cols.append(F.col(by_lower[name]).cast("string").alias(name))
    # Spark reads large files first; row ids only grow within one block of a file.
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return df.select(*cols, place.alias("ordinal"))


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Comma-separated table with a header; a leading byte-order mark is
    dropped from the first column name."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*[c.lstrip("﻿") for c in df.columns])


def _field_count(line) -> F.Column:
    """Number of ';' fields outside double quotes."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ";", "")) + 1


def scan_semicolon_csv(spark: SparkSession, path: str) -> DataFrame:
    """';' table with trimmed header names, all columns as text.

    Rows with more fields than the header are skipped; shorter rows are kept
    with nulls in the missing fields (Spark's DROPMALFORMED would drop both).
    """
    header = spark.read.option("sep", ";").option("header", True).csv(path)
    names = [c.strip().strip('"').lstrip("﻿").strip() for c in header.columns]
    lines = spark.read.text(path).where(F.length(trim_ws("value")) > 0)
    first = lines.first()
    if first is None:
        return header
    first_line = first[0]
    body = lines.where((F.col("value") != first_line) & (_field_count(F.col("value")) <= len(names)))
    schema = ", ".join(f"`_c{i}` string" for i in range(len(names)))
    parsed = body.select(F.from_csv("value", schema, {"sep": ";"}).alias("r")).select("r.*")
    return parsed.toDF(*names)


def scan_crop_dump(spark: SparkSession, path: str) -> DataFrame:
    """The quoted ';' crop dump (after a blank line) as twelve text columns."""
    df = (
        spark.read.option("sep", ";").option("header", True).option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if len(df.columns) != len(CROP_DUMP_COLUMNS):
        raise ValueError(f"crop dump has {len(df.columns)} columns, expected {len(CROP_DUMP_COLUMNS)}")
    return df.select(*[F.col(f"`{c}`").cast("string") for c in df.columns]).toDF(*CROP_DUMP_COLUMNS)


def scan_sniffed_csv(spark: SparkSession, path: str, date_column: str = "Fecha") -> DataFrame:
    """The ``date_column`` of a CSV whose delimiter is the first of ',', ';'
    and tab that yields that column.  A missing or unreadable file gives an
    empty table."""
    empty = spark.createDataFrame([], f"`{date_column}` string")
    try:
        first = spark.read.text(path).limit(1).collect()
    except Exception:
        return empty
    if not first:
        return empty
    header = first[0][0].lstrip("﻿")
    for sep in (",", ";", "\t"):
        names = [c.strip().strip('"') for c in header.split(sep)]
        if date_column in names:
            df = spark.read.option("header", True).option("sep", sep).csv(path)
            df = df.toDF(*[c.strip().strip('"').lstrip("﻿") for c in df.columns])
            return df.select(date_column)
    return empty


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column, one folder of part files.
    Values keep their surrounding white space."""
    (
        df.write.mode("overwrite").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_panel(df: DataFrame, path: str, date_column: str = "fecha") -> None:
    """The integrated table as Parquet partitioned by year, so readers of a
    period prune whole folders."""
    out = df if "anio" in df.columns else df.withColumn("anio", F.year(date_column))
    out.write.mode("overwrite").partitionBy("anio").parquet(path)


def open_shared(path: str) -> BinaryIO:
    """A file that all machines can reach, by plain path or URI, opened for
    reading at any place."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if "://" not in path:
        return open(path, "rb")
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(path) of the files that match.  Spark lists them; none is opened, and
    the list stays on the executors."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def _maybe_gunzip(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


# A raster decoder takes a file's bytes and gives its strips: row, x0, y0, dx,
# dy and the values from west to east.
Strip = tuple[int, float, float, float, float, np.ndarray]
RasterDecoder = Callable[[bytes], Iterable[Strip]]


def npz_raster_decoder(data: bytes) -> Iterator[Strip]:
    """A raster stored as NumPy ``.npz``, gzipped or not: either one grid
    (``values`` with two axes, ``x0``, ``y0``, ``dx``, ``dy``) or a mosaic of
    strips (``row``, ``place`` with x0, y0, dx and dy, ``first`` and flat
    ``values``)."""
    z = np.load(io.BytesIO(_maybe_gunzip(data)))
    values = z["values"]
    if "place" in z.files:
        first = z["first"]
        for i, (row, place) in enumerate(zip(z["row"].tolist(), z["place"].tolist(), strict=True)):
            yield row, *place, values[first[i] : first[i + 1]]
    else:
        place = [float(z[name]) for name in ("x0", "y0", "dx", "dy")]
        for row in range(len(values)):
            yield row, *place, values[row]


def geotiff_raster_decoder(data: bytes) -> Iterator[Strip]:
    """Band 1 of a GeoTIFF (optionally gzipped); needs rasterio on the workers."""
    from rasterio.io import MemoryFile

    with MemoryFile(_maybe_gunzip(data)) as mem, mem.open() as src:
        t = src.transform
        for row, values in enumerate(src.read(1)):
            yield row, float(t.c), float(t.f), float(t.a), float(-t.e), values


def load_rasters(
    spark: SparkSession, pattern: str, start: str, end: str, decoder: RasterDecoder = npz_raster_decoder
) -> DataFrame:
    """Strips of the monthly rasters from ``start`` to ``end`` (the days of both
    dates do not matter), with ``path`` and ``error``.

    The month stands in a file's name.  Files outside the period are never
    opened.  A file that cannot be decoded to its end gives one row with an
    ``error`` and no strip; the others are unaffected.  Pixels of -9999 or
    without a value are null.
    """
    month = F.concat(F.regexp_extract("path", RASTER_MONTH, 1), F.lit("-"), F.regexp_extract("path", RASTER_MONTH, 2))
    paths = list_files(spark, pattern).where(month.between(start[:7], end[:7]))

    def read(path: str) -> pa.RecordBatch:
        with open_shared(path) as file:
            data = file.read()
        strips, error = [], None
        try:
            strips = list(decoder(data))
        except (EOFError, KeyError, ValueError, OSError, zlib.error, zipfile.BadZipFile) as damage:
            error = f"{type(damage).__name__}: {damage}"
        n = max(len(strips), 1)
        year, number = re.search(RASTER_MONTH, path).groups()
        columns = {"path": pa.array([path] * n), "error": pa.array([error] * n, pa.string())}
        columns["fecha"] = pa.array([datetime.date(int(year), int(number), 1)] * n, pa.date32())
        rows = list(zip(*[s[:5] for s in strips], strict=True)) or [[None]] * 5
        columns["row"] = pa.array(rows[0], pa.int32())
        columns |= {name: pa.array(v, pa.float64()) for name, v in zip(("x0", "y0", "dx", "dy"), rows[1:], strict=True)}
        values = np.concatenate([np.asarray(s[5], np.float32) for s in strips]) if strips else np.zeros(0, np.float32)
        ends = np.cumsum([0, *[len(s[5]) for s in strips]] if strips else [0, 0])
        flat = pa.array(values, pa.float32(), mask=np.isnan(values) | (values == NODATA_RASTER))
        columns["vals"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(read, batch.column(0).to_pylist())

    return paths.mapInArrow(run, f"path string, error string, {STRIP_SCHEMA}")


def ingest_rasters(
    spark: SparkSession, pattern: str, start: str, end: str, decoder: RasterDecoder = npz_raster_decoder
) -> DataFrame:
    """The strips of ``load_rasters``, without the damaged files."""
    return load_rasters(spark, pattern, start, end, decoder).where("error is null").drop("path", "error")


class NpzCube:
    """A gridded cube stored as an uncompressed NumPy ``.npz`` with ``time``
    (datetime64), ``lat``, ``lon`` and one array (time, lat, lon) per variable.
    Only the steps asked for are read."""

    def __init__(self, file: BinaryIO):
        self.archive = zipfile.ZipFile(file)

    def axis(self, name: str) -> np.ndarray:
        with self.archive.open(f"{name}.npy") as member:
            return np.lib.format.read_array(member)

    def has(self, variable: str) -> bool:
        return f"{variable}.npy" in self.archive.namelist()

    def steps(self, variable: str, start: int, stop: int) -> np.ndarray:
        with self.archive.open(f"{variable}.npy") as member:
            version = np.lib.format.read_magic(member)
            header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
            shape, _, kind = header(member)
            step = int(np.prod(shape[1:])) * kind.itemsize
            member.seek(member.tell() + start * step)
            return np.frombuffer(member.read((stop - start) * step), kind).reshape(stop - start, *shape[1:])


CubeReader = Callable[[BinaryIO], NpzCube]


@contextmanager
def _unpacked(path: str) -> Iterator[BinaryIO]:
    """The file, or for ``.gz`` its contents on the task's own disk."""
    with open_shared(path) as file:
        if not path.endswith(".gz"):
            yield file
            return
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        with tempfile.TemporaryFile(dir=folder or None) as plain:
            shutil.copyfileobj(gzip.GzipFile(fileobj=file), plain)
            plain.seek(0)
            yield plain


def ingest_cubes(
    spark: SparkSession, pattern: str, variable: str, cells: int = CUBE_CELLS, reader: CubeReader = NpzCube
) -> DataFrame:
    """(path, time, lat, lon, value): one variable of all matching cube files,
    one row for each combination of their axes; missing values are null.

    A first pass reads only the axes and cuts every file into ranges of time
    steps with about ``cells`` cells.  The ranges are dealt out to the tasks,
    and each reads its own part of the file, so a file may be larger than any
    machine's memory.  Compressed files cannot be read in parts and stay with
    one task, on its disk.  A file without the variable fails the job.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _unpacked(path) as file:
                    cube = reader(file)
                    if not cube.has(variable):
                        raise ValueError(f"variable {variable!r} is absent from {path}")
                    times = len(cube.axis("time"))
                    width = max(1, cells // max(1, len(cube.axis("lat")) * len(cube.axis("lon"))))
                starts = range(0, times, width)
                if path.endswith(".gz"):
                    ranges = [(0, times)] if times else []
                else:
                    ranges = [(i, min(i + width, times)) for i in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(ranges), pa.string()), pa.array([r[0] for r in ranges], pa.int64()),
                        pa.array([r[1] for r in ranges], pa.int64()), pa.array([width] * len(ranges), pa.int64()),
                    ],
                    names=["path", "start", "stop", "width"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with _unpacked(part["path"]) as file:
                    cube = reader(file)
                    times = cube.axis("time").astype("datetime64[us]")
                    lat, lon = (g.ravel().astype(float) for g in np.meshgrid(cube.axis("lat"), cube.axis("lon"), indexing="ij"))
                    for i in range(part["start"], part["stop"], part["width"]):
                        here = times[i : min(i + part["width"], part["stop"])]
                        values = cube.steps(variable, i, i + len(here)).astype(float).ravel()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([part["path"]] * len(values), pa.string()), pa.array(np.repeat(here, len(lat))),
                                pa.array(np.tile(lat, len(here))), pa.array(np.tile(lon, len(here))),
                                pa.array(values, mask=np.isnan(values)),
                            ],
                            names=["path", "time", "lat", "lon", "value"],
                        )

    ranges = list_files(spark, pattern).mapInArrow(plan, "path string, start long, stop long, width long")
    # By number: Spark would merge the few bytes of the plan into one task.
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartition(tasks).mapInArrow(read, "path string, time timestamp_ntz, lat double, lon double, value double")
