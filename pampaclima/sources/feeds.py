"""Rain files as delivered by many hands, read into one typed table.

Every file has its own separator, date style, decimal sign and columns.  The
header tells separator and columns.  The date format is the one candidate that
reads most of the file's dates, found on its distinct dates, so a file of any
length is judged in one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampaclima.functions.columns import days_in_month, month_start, parse_decimal, trim_ws, with_repaired_coordinates
from pampaclima.sources.indices import DATE_CANDIDATES

SEPARATORS = (",", ";", "\t")
DATE_COLUMN = "Fecha"
RAIN_COLUMNS = ("Precipitacion", "Precipitacion_mm_mes")
DAILY_RAIN_COLUMN = "PRECTOTCORR"
NODATA = (-9999.0, -999.0)


def file_headers(lines: DataFrame) -> DataFrame:
    """(file, sep, names): the first separator that yields a date column, and
    the header's names; both null for a file without a readable table."""
    text = F.replace(F.col("text"), F.lit("﻿"), F.lit(""))
    first = lines.where("line_no = 1").select("file", *[
        F.transform(F.split(text, sep), trim_ws).alias(f"_{i}") for i, sep in enumerate(SEPARATORS)
    ])
    chosen = F.coalesce(*[
        F.when(F.array_contains(f"_{i}", DATE_COLUMN), F.struct(F.lit(sep).alias("sep"), F.col(f"_{i}").alias("names")))
        for i, sep in enumerate(SEPARATORS)
    ])
    files = lines.select("file").distinct()
    return files.join(first.select("file", chosen.alias("h")), "file", "left").select("file", "h.sep", "h.names")


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the readable files as (file, line_no, text, names, fields).
    Blank lines are none; empty fields are null."""
    rows = lines.where("line_no > 1").join(file_headers(lines).where("sep is not null"), "file")
    fields = F.transform(F.split("text", F.col("sep"), -1), lambda f: F.nullif(trim_ws(f), F.lit("")))
    return rows.withColumn("fields", fields).where("size(fields) > 1 or fields[0] is not null").drop("sep")


def field(*names: str) -> Column:
    """The field of the first of ``names`` that the header has."""
    places = [F.array_position("names", name).cast("int") for name in names]
    return F.get("fields", F.coalesce(*[F.when(p > 0, p) for p in places], F.lit(0)) - 1)


def _read_date(text: Column, patterns: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def with_dates(rows: DataFrame) -> DataFrame:
    """``rows`` (file, date as text) plus ``fecha``, read in the file's format:
    the candidate that reads most of its dates, the earliest one on a tie.
    Dates in another style are null."""
    counted = rows.groupBy("file", "date").agg(F.count("*").alias("_n"))
    reads = [
        F.sum(F.when(_read_date(F.col("date"), patterns).isNotNull(), F.col("_n")).otherwise(0)).alias(f"_{i}")
        for i, (_, patterns) in enumerate(DATE_CANDIDATES)
    ]
    best = F.greatest(*[F.struct(F.col(f"_{i}").alias("n"), F.lit(-i).alias("rank")) for i in range(len(reads))])
    formats = counted.groupBy("file").agg(*reads).select("file", (-best["rank"]).alias("_format"))
    dates = F.coalesce(*[
        F.when(F.col("_format") == i, _read_date(F.col("date"), patterns)) for i, (_, patterns) in enumerate(DATE_CANDIDATES)
    ])
    return rows.join(formats, "file").withColumn("fecha", dates).drop("_format")


def _number(text: Column) -> Column:
    """A plain decimal with comma or point; null for the no-data codes."""
    value = parse_decimal(F.translate(text, ",", "."))
    return F.when(~value.isin(*NODATA), value)


def typed_rain(rows: DataFrame) -> DataFrame:
    """Split lines as one typed monthly table.

    Coordinates are the requested ones, never the grid's.  Daily rates count
    only where a file has no monthly totals, times the days of the month.
    """
    read = rows.select(
        "file", "line_no", field(DATE_COLUMN).alias("date"),
        field("Latitud", "Latitud_solicitada").alias("_lat"), field("Longitud", "Longitud_solicitada").alias("_long"),
        field("DPTO").alias("dpto"), field("LOC").alias("loc"),
        F.arrays_overlap("names", F.array(*[F.lit(c) for c in RAIN_COLUMNS])).alias("_monthly"),
        _number(field(*RAIN_COLUMNS)).alias("_total"), _number(field(DAILY_RAIN_COLUMN)).alias("_rate"),
    )
    dated = with_repaired_coordinates(with_dates(read), {"latitud": ("_lat", 90.0), "longitud": ("_long", 180.0)})
    rain = F.when(F.col("_monthly"), F.col("_total")).otherwise(F.col("_rate") * days_in_month("fecha"))
    return dated.select(
        "file", F.col("line_no").cast("int").alias("line_no"), month_start("fecha").alias("fecha"),
        "latitud", "longitud", "dpto", "loc", rain.alias("precip_mm_mes"),
    )
