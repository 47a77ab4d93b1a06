"""Column expressions on hand-written values."""

import pytest
from pyspark.sql import functions as F

from pampaclima.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,limit,expected",
    [
        ("-378.930.802", 90.0, -37.89308),
        ("-58,25", 180.0, -58.25),
        ("-325", 90.0, -32.5),
        (" -26.460973\t", 90.0, -26.460973),
        ("-8.123.456", 90.0, -81.23456),
        ("abc", 90.0, None),
        ("", 90.0, None),
        ("NaN", 90.0, None),
        ("-69,839256", 180.0, -69.839256),
    ],
)
def test_repair_coordinates(spark, text, limit, expected):
    got = C.with_repaired_coordinates(
        spark.createDataFrame([(text,)], "v string"), {"r": ("v", limit)}
    ).first()["r"]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected,compat",
    [
        ("2020/21", 2021, None),
        ("2020/2021", 2021, None),
        ("1999/00", 2000, 2000 + 0),
        ("1998/99", 1999, 2099),
        ("2020", 2020, 2020),
        ("campaña", None, None),
        (" 2014/15 ", 2015, 2015),
    ],
)
def test_harvest_year(spark, text, expected, compat):
    assert one(spark, C.harvest_year(F.col("v")), text) == expected
    if compat is not None:
        assert one(spark, C.harvest_year(F.col("v"), compat=True), text) == compat


@pytest.mark.parametrize(
    "text,expected",
    [("1.234,5", 1234.5), ("1.5", 15.0), ("SD", None), ("0", 0.0), (" 12.536 ", 12536.0), ("", None)],
)
def test_parse_locale_numbers(spark, text, expected):
    assert one(spark, C.parse_locale_numbers(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("Maíz", "maiz"), ("Trigo total", "trigo_total"), (" Maní ", "mani"), ("Soja (total)", "soja_total")],
)
def test_slug_crops(spark, text, expected):
    assert one(spark, C.slug_crops(F.col("v")), text) == expected


def test_slug_compat_keeps_accent_break(spark):
    assert one(spark, C.slug_crops(F.col("v"), compat=True), "Maíz") == "ma_z"


@pytest.mark.parametrize("text,expected", [("Maíz", "MAIZ"), ("\tPeñón ", "PENON"), ("SAN SANCA", "SAN SANCA")])
def test_fold_names(spark, text, expected):
    assert one(spark, C.fold_names(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "month,season,year",
    [(12, "Verano", 2021), (1, "Verano", 2020), (3, "Otoño", 2020), (7, "Invierno", 2020), (11, "Primavera", 2020)],
)
def test_seasons(spark, month, season, year):
    d = spark.createDataFrame([(2020, month)], "y int, m int").select(F.make_date("y", "m", F.lit(1)).alias("d"))
    row = d.select(C.assign_season("d").alias("s"), C.seasonal_year("d").alias("y")).first()
    assert (row["s"], row["y"]) == (season, year)


def test_rate_to_monthly_total_leap_year(spark):
    d = spark.createDataFrame([("2024-02-01", 2.0), ("2023-02-01", 2.0)], "d string, r double")
    got = [r[0] for r in d.select(C.rate_to_monthly_total("r", F.to_date("d"))).collect()]
    assert got == [58.0, 56.0]


def test_dispersion_floor_is_null_guarded(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, 7.0), (5.0, 2.0)], "m double, s double")
    got = [r[0] for r in df.select(C.null_guarded_floor("m", "s")).collect()]
    assert got == [None, 0.0, 3.0]


def test_two_decimals_or_na(spark):
    df = spark.createDataFrame([(1234.5,), (None,), (0.005,)], "v double")
    assert [r[0] for r in df.select(C.two_decimals_or_na("v")).collect()] == ["1234.50", "NA", "0.01"]
