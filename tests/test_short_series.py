"""The drought index and its events where a locality has only a few months."""

import datetime
import math

import pytest

from pampaclima.plans import analytics, water


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Made-up rain: ten years at one locality, two months at another."""
    long = [(datetime.date(y, m, 1), 50.0 + 40 * math.sin(y * y + m)) for y in range(2010, 2020) for m in range(1, 13)]
    rows = [("CHIRPS", d, "-30", "-60", "D", "long", p, datetime.datetime(2021, 1, 1)) for d, p in long]
    rows += [("CHIRPS", d, "-31", "-60", "D", "short", p, datetime.datetime(2021, 1, 1)) for d, p in long[:2]]
    folder = tmp_path_factory.mktemp("short")
    spark.createDataFrame(
        rows, "source string, fecha date, lat_text string, long_text string, dpto string, loc string, precip_mm_mes double, loaded_at timestamp"
    ).selectExpr("*", "cast(null as double) as precip_mm_dia").write.parquet(str(folder / "rain_points.parquet"))
    return str(folder)


def test_months_without_any_accumulation_have_no_index(spark, deliveries):
    rows = analytics.standardized_precipitation_index(spark, deliveries).collect()
    short = [r for r in rows if r["loc"] == "short"]
    assert len(rows) == 122 and [(r["prob_cero"], r["spi"]) for r in short] == [(None, None)] * 2
    assert sum(r["spi"] is not None for r in rows) == 118


def test_droughts_are_found_beside_a_short_series(spark, deliveries):
    events = water.drought_events(spark, deliveries).collect()
    assert events and {r["loc"] for r in events} == {"long"}


def test_droughts_need_no_fallback_from_compiled_code(spark, deliveries):
    setting = "spark.sql.codegen.fallback"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert water.drought_events(spark, deliveries).count() > 0
    finally:
        spark.conf.set(setting, before)
