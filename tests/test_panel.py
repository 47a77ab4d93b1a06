"""The fused panel on made-up deliveries."""

import datetime

from pyspark.sql import functions as F

from pampaclima.plans import analytics, panel

MONTH = datetime.date(2020, 1, 1)
COLUMNS = (
    "source string, fecha date, lat_text string, long_text string, dpto string, loc string, loaded_at timestamp, "
    "precip_mm_mes double, precip_mm_dia double, t2m double, t2m_max double, t2m_min double, rh2m double"
)


def delivered(source, day, *values, lat="-30.5", loc="L"):
    """A row loaded on ``day`` with the leading measured ``values``."""
    return (source, MONTH, lat, "-60.5", None, loc, datetime.datetime(2021, 1, day), *values, *[None] * (6 - len(values)))


def test_a_measure_is_the_same_alone_and_in_the_full_panel(spark):
    # Ties in the load time, a later row without values, the same place in two spellings, null texts and an unknown source.
    rows = [
        delivered("CHIRPS", 1, 10.0), delivered("CHIRPS", 2, 20.0, 3.0), delivered("CHIRPS", 2, 20.0, 9.0),
        delivered("CHIRPS", 1, 50.0, lat="-30,5"), delivered("GPCC", 1, 7.0), delivered("GPCC", 3),
        delivered("NOAA", 2, 5.0, 1.0), delivered("NOAA", 2, 5.0, 2.0), delivered("NOAA", 2, None, 8.0),
        delivered("NASA", 2, None, 1.5, 20.0, 30.0, 9.0, 50.0), delivered("NASA", 2, None, 1.5, 20.0, 30.0, 10.0, 40.0),
        delivered("NASA", 2, None, 1.5, 19.0, 35.0, 11.0, 60.0), delivered("NASA", 1, 99.0, 99.0, 99.0, 99.0, 99.0, 99.0),
        delivered("CHIRPS", 1, 4.0, lat=None, loc=None), delivered("OTHER", 1, 1.0, loc="only here"),
    ]
    points = spark.createDataFrame(rows + rows[:3], COLUMNS)
    full = {tuple(r[:5]): r.asDict() for r in panel.build_rain_panel(points).collect()}
    assert len(full) == 3
    first = next(r for r in full.values() if r["loc"] == "L")
    assert [first[m] for m in panel.PANEL_MEASURES] == [35.0, None, 5.0, 2.0, 1.5, 46.5, 20.0, 30.0, 10.0, 40.0]
    for measure in panel.PANEL_MEASURES:
        alone = panel.build_rain_panel(points, [measure]).collect()
        assert {tuple(r[:5]): r[measure] for r in alone} == {k: r[measure] for k, r in full.items()}


def test_gaps_are_filled_in_places_without_names_or_coordinates(spark, tmp_path):
    def month(source, n, *values, **place):
        row = delivered(source, 1, *values, **place)
        return (row[0], datetime.date(2020, n, 1), *row[2:])

    rows = [month("GPCC", n, 10.0 * n, lat=None, loc=None) for n in range(1, 9)]
    rows += [month("CHIRPS", n, 20.0 * n, lat=None, loc=None) for n in range(1, 7)]
    rows += [month("GPCC", 7, 3.0), month("CHIRPS", 7, 6.0, lat="-30.9", loc="near"), month("NASA", 8, None, 1.0)]
    spark.createDataFrame(rows, COLUMNS).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/rain_points.parquet")
    got = {(r["loc"], r["fecha"].month): (r["valor_relleno"], r["metodo"], r["n_vecinos"]) for r in analytics.rain_gap_filling(spark, str(tmp_path)).collect()}
    assert got == {
        **{(None, n): (20.0 * n, "observed", None) for n in range(1, 7)},
        (None, 7): (140.0, "source:p_gpcc_mm_mes", None), (None, 8): (160.0, "source:p_gpcc_mm_mes", None),
        ("L", 7): (6.0, "neighbours", 1), ("near", 7): (6.0, "observed", None), ("L", 8): (None, None, None),
    }
