"""Analyses against pandas/numpy recomputations from the job's own inputs,
and properties where the result is not fixed."""

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows
from conftest import data_dir
from pampaclima.plans import analytics, panel

LOC = ["latitud", "longitud", "dpto", "loc"]
SOURCES = ["p_chirps_mm_mes", "p_gpcc_mm_mes", "p_noaa_mm_mes", "p_nasa_mm_mes"]


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def panel_pd(spark, root):
    df = panel.rain_panel(spark, root).toPandas()
    df["fecha"] = pd.to_datetime(df["fecha"])
    return df


def groups(df, keys):
    return df.groupby(keys, dropna=False, sort=False)


def pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if x.var() == 0 or y.var() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_annual_rain_trend(spark, root, panel_pd):
    long = panel_pd.melt(id_vars=["fecha", *LOC], value_vars=SOURCES, var_name="fuente", value_name="valor")
    long["anio"] = long["fecha"].dt.year
    yr = groups(long, [*LOC, "fuente", "anio"])["valor"].agg(["sum", "count"]).reset_index()
    yr = yr[yr["count"] == 12]
    rows = []
    for key, g in groups(yr, [*LOC, "fuente"]):
        if len(g) >= 3:
            slope, intercept = np.polyfit(g["anio"].astype(float), g["sum"], 1)
            rows.append((*key, len(g), slope, intercept, g["sum"].mean()))
    cols = [*LOC, "fuente", "n_years", "slope_mm_per_year", "intercept", "mean_total"]
    assert_same_rows(analytics.annual_rain_trend(spark, root), pd.DataFrame(rows, columns=cols), rel=1e-6, abs_=1e-4)


def test_rain_quantiles_rank_error(spark, root, panel_pd):
    long = panel_pd.melt(id_vars=["dpto"], value_vars=SOURCES, var_name="fuente", value_name="v").dropna(subset=["v"])
    got = analytics.rain_quantiles_by_department(spark, root).toPandas()
    vals = {tuple(None if pd.isna(x) else x for x in k): np.sort(g["v"].to_numpy())
            for k, g in groups(long, ["dpto", "fuente"])}
    assert len(got) == 9 * len(vals)
    for r in got.itertuples():
        v = vals[(None if pd.isna(r.dpto) else r.dpto, r.fuente)]
        n = len(v)
        assert r.n_values == n
        lo, hi = np.searchsorted(v, r.q_mm, "left") + 1, np.searchsorted(v, r.q_mm, "right")
        assert lo - 0.01 * n - 1 <= r.p * n <= hi + 0.01 * n + 1


def test_distinct_points_within_five_percent(spark, root):
    rp = spark.read.parquet(f"{root}/rain_points.parquet")
    from pampaclima.functions.columns import trim_ws, with_repaired_coordinates
    from pyspark.sql import functions as F

    exact = with_repaired_coordinates(rp, {"la": ("lat_text", 90.0), "lo": ("long_text", 180.0)}).groupBy(
        trim_ws("dpto").alias("dpto")
    ).agg(F.count_distinct("la", "lo").alias("p"), F.count_distinct(trim_ws("loc")).alias("l"), F.count("*").alias("n"))
    ex = {r["dpto"]: r for r in exact.collect()}
    for r in panel.distinct_points_by_department(spark, root).collect():
        e = ex[r["dpto"]]
        assert r["n_rows"] == e["n"]
        assert abs(r["n_points"] - e["p"]) <= max(1, 0.05 * e["p"])
        assert abs(r["n_localities"] - e["l"]) <= max(1, 0.05 * e["l"])


def test_spi_properties(spark, root):
    spi = analytics.standardized_precipitation_index(spark, root).toPandas()
    vals = spi["spi"].dropna()
    assert len(vals) > 0.5 * len(spi)
    assert abs(vals.mean()) < 0.2 and 0.7 < vals.std() < 1.3
    spi["m"] = pd.to_datetime(spi["fecha"]).dt.month
    for _, g in groups(spi.dropna(subset=["spi"]), [*LOC, "m"]):
        g = g.sort_values("precip_acumulada")
        assert (np.diff(g["spi"].to_numpy()) >= -1e-9).all()


def test_gap_filling_keeps_observations(spark, root, panel_pd):
    out = analytics.rain_gap_filling(spark, root).toPandas()
    assert len(out) == len(panel_pd)
    obs = out[out["valor_observado"].notna()]
    assert (obs["valor_relleno"] == obs["valor_observado"]).all() and (obs["metodo"] == "observed").all()
    miss = out[out["valor_observado"].isna()]
    filled = miss[miss["valor_relleno"].notna()]
    assert filled["metodo"].str.match(r"^(source:p_\w+|neighbours)$").all()
    assert miss[miss["valor_relleno"].isna()]["metodo"].isna().all()


def test_regions_cover_every_locality(spark, root, panel_pd):
    out = analytics.rainfall_regions(spark, root, k=3).toPandas()
    assert len(out) == len(panel_pd[LOC].drop_duplicates())
    assert set(out["region"].dropna().astype(int)) <= {0, 1, 2}


def test_missing_rain_is_filled_from_the_other_source(spark, tmp_path):
    # Made-up deliveries: the donor always reports half of the target's rain.
    import datetime

    from pampaclima.plans import analytics

    rows = [
        (source, datetime.date(2020, m, 1), "-30", "-60", "D", "L", rain / (2 if source == "GPCC" else 1), datetime.datetime(2021, 1, 1))
        for m, rain in enumerate([40.0, 60.0, 80.0, 20.0, 10.0, 30.0, 90.0, 50.0], 1) for source in ("CHIRPS", "GPCC")
        if (source, m) != ("CHIRPS", 8)
    ]
    none = {c: None for c in ("precip_mm_dia", "t2m", "t2m_max", "t2m_min", "rh2m")}
    table = spark.createDataFrame(
        rows, "source string, fecha date, lat_text string, long_text string, dpto string, loc string, precip_mm_mes double, loaded_at timestamp"
    ).selectExpr("*", *[f"cast(null as double) as {c}" for c in none])
    table.write.parquet(str(tmp_path / "rain_points.parquet"))
    august = analytics.rain_gap_filling(spark, str(tmp_path)).where("month(fecha) = 8").first()
    assert (august["valor_observado"], august["valor_relleno"], august["metodo"]) == (None, 50.0, "source:p_gpcc_mm_mes")
