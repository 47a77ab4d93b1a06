"""Yield forecasts: their error, what they may know, and the stored model."""

import datetime

import pytest
from pyspark.sql import functions as F
from pampaclima.plans import forecast

SAMPLES = "dpto string, loc string, anio_cosecha int, cultivo_col string, rendimiento_kg_ha double"


def test_forecasts_know_the_season_but_no_later_harvest(spark):
    # Made-up harvests that follow the season's rain.
    rain = {y: 50.0 + 10 * (y * 7 % 5) for y in range(2005, 2025)}
    rows = [(None, loc, y, "maiz", 40.0 * r) for y, r in rain.items() for loc in "ab"] + [(None, "a", 2023, "new", 1.0)]
    samples = spark.createDataFrame(rows, SAMPLES)
    climate = spark.createDataFrame(
        [(None, loc, datetime.date(y, 1, 1), r, 20.0, None, 0.1) for y, r in rain.items() for loc in "ab"],
        "dpto string, loc string, fecha date, p_chirps_mm_mes double, t2m double, ndvi_mensual double, oni_anom double",
    )

    def run(samples):
        prepared = forecast.prepare(samples, forecast.season_climate(climate), 2022)
        found = forecast.forecast_yields(prepared, forecast.fit_correction(prepared, 2022), 2022)
        return {(r["loc"], r["anio_cosecha"], r["cultivo_col"]): r["pronostico_kg_ha"] for r in found.collect()}

    got = run(samples)
    assert got.pop(("a", 2023, "new")) is None
    assert sorted(got, key=got.get)[-1][1] == max((2022, 2023, 2024), key=rain.get)
    changed = samples.withColumn("rendimiento_kg_ha", F.when(F.col("anio_cosecha") >= 2022, 9e9).otherwise(F.col("rendimiento_kg_ha")))
    assert {k: v for k, v in run(changed).items() if k[2] == "maiz"} == got
