"""Seasonal views of the rain panel.

The long form turns each panel row into one row per monthly rain source.
Locality totals and their summaries are two stacked aggregates, so one plan
answers every (source, seasonal year, season) selection at once; a single
selection is just a filter on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampaclima.functions.columns import (
    assign_season,
    marker_radius,
    null_guarded_floor,
    seasonal_year,
    two_decimals_or_na,
)
from pampaclima.operators.tables import long_rows

LOCALITY = ["latitud", "longitud", "dpto", "loc"]
MONTHLY_SOURCES = ["p_chirps_mm_mes", "p_gpcc_mm_mes", "p_noaa_mm_mes", "p_nasa_mm_mes"]
SELECTION = ["fuente", "anio_estacional", "estacion"]
# Rain values carry a few decimals; summing them as decimals makes totals and
# means independent of summation order, so half-even rounding is stable.
EXACT = "decimal(38,10)"


def with_seasons(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {"estacion": assign_season("fecha"), "anio_estacional": seasonal_year("fecha")}
    )


def seasonal_long(panel: DataFrame, sources: list[str] = MONTHLY_SOURCES) -> DataFrame:
    """Panel rows to (..., estacion, anio_estacional, fuente, valor), nulls kept."""
    seasoned = with_seasons(panel).select(
        "fecha", *LOCALITY, "estacion", "anio_estacional", *sources
    )
    return long_rows(seasoned, ["fecha", *LOCALITY, "estacion", "anio_estacional"], sources, "fuente", "valor")


def latest_seasonal_year(dated: DataFrame) -> Column:
    """The latest seasonal year among the dates of ``dated``, as a scalar
    subquery.  The seasonal year never decreases with the date, so it is the
    seasonal year of the latest date: one max over the ``fecha`` column."""
    return dated.select(seasonal_year(F.max("fecha"))).scalar()


def locality_totals(long: DataFrame, by: list[str]) -> DataFrame:
    """Per selection and locality: rain sum and count of non-null months.

    Selections whose values are all null keep a row with ``n_meses`` 0, so
    that the summary can still report them.
    """
    exact = F.col("valor").cast(EXACT)
    return long.groupBy(*by, *LOCALITY).agg(
        F.sum(exact).cast("double").alias("precipitacion"), F.count("valor").alias("n_meses")
    )


def seasonal_totals_of(
    panel: DataFrame,
    fuente: str = "p_chirps_mm_mes",
    estacion: str = "Verano",
    anio_estacional: int | Column | None = None,
) -> DataFrame:
    """Per locality: rain total and month count of one source for one season
    and seasonal year (a number, a column such as ``latest_seasonal_year``
    of the delivered rows, or by default the panel's latest)."""
    if anio_estacional is None:
        year = latest_seasonal_year(panel)
    elif isinstance(anio_estacional, Column):
        year = anio_estacional
    else:
        year = F.lit(anio_estacional)
    long = seasonal_long(panel, [fuente]).where(
        (F.col("estacion") == estacion) & (F.col("anio_estacional") == year)
    )
    totals = locality_totals(long, []).where(F.col("n_meses") > 0)
    return totals.select(*LOCALITY, "precipitacion", "n_meses", marker_radius("precipitacion").alias("radio"))


def summarise_totals(totals: DataFrame, by: list[str]) -> DataFrame:
    """Count, mean, extremes and CV of locality totals, rounded half to even.

    Only totals with at least one month count; an all-empty selection gives a
    row of nulls, its count included.
    """
    valid = F.col("n_meses") > 0
    tot = F.when(valid, F.col("precipitacion"))
    aggs = [
        F.count(tot).alias("_n"),
        F.avg(tot.cast(EXACT)).alias("_mean_exact"),
        F.avg(tot).alias("_mean"),
        F.max(tot).alias("_max"),
        F.min(tot).alias("_min"),
        F.stddev_samp(tot).alias("_sd"),
    ]
    out = totals.groupBy(*by).agg(*aggs) if by else totals.agg(*aggs)
    cv = F.when((F.col("_mean") != 0) & (F.col("_n") > 1), F.lit(100.0) * F.col("_sd") / F.col("_mean"))
    return out.select(
        *by,
        F.when(F.col("_n") > 0, F.col("_n")).alias("n_puntos_validos"),
        F.bround("_mean_exact", 2).cast("double").alias("promedio_mm"),
        F.bround("_max", 2).alias("maximo_mm"),
        F.bround("_min", 2).alias("minimo_mm"),
        F.bround(cv, 2).alias("coef_variacion_pct"),
    )


def summary_rows(summary: DataFrame) -> DataFrame:
    """The one-row summary as five labelled text rows."""
    pairs = [
        ("N", "n_puntos_validos"),
        ("PROM", "promedio_mm"),
        ("MAX", "maximo_mm"),
        ("MIN", "minimo_mm"),
        ("CV%", "coef_variacion_pct"),
    ]
    return summary.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("estadistico"), two_decimals_or_na(col).alias("valor"))
                    for label, col in pairs
                ]
            )
        )
    )


def seasonal_series_of(panel: DataFrame) -> DataFrame:
    """Spatial mean and SD of locality-month values per season, year and source."""
    long = seasonal_long(panel)
    agg = long.groupBy("estacion", "anio_estacional", "fuente").agg(
        F.avg("valor").alias("promedio_espacial_mm"),
        F.stddev_samp("valor").alias("sd_espacial_mm"),
        F.count("valor").alias("n_validos"),
    )
    mean, sd = F.col("promedio_espacial_mm"), F.col("sd_espacial_mm")
    return agg.select(
        "estacion",
        "anio_estacional",
        "fuente",
        "promedio_espacial_mm",
        "sd_espacial_mm",
        "n_validos",
        null_guarded_floor(mean, sd).alias("y_min"),
        F.when(sd.isNotNull(), mean + sd).alias("y_max"),
        F.make_date(F.col("anio_estacional"), F.lit(1), F.lit(1)).alias("fecha_eje"),
    )


def seasonal_report_of(panel: DataFrame) -> DataFrame:
    """The seasonal summary for every source, seasonal year and season."""
    totals = locality_totals(seasonal_long(panel), SELECTION)
    return summarise_totals(totals, SELECTION)


def seasonal_year_list_of(dated: DataFrame) -> DataFrame:
    """Distinct (seasonal year, season) among the dates of ``dated``, the
    latest summer flagged as the default.  Only ``fecha`` is read, so any
    table with the panel's dates will do."""
    dates = dated.select("fecha")
    seasoned = with_seasons(dates).select("anio_estacional", "estacion").distinct()
    latest = latest_seasonal_year(dates)
    return seasoned.select(
        "anio_estacional",
        "estacion",
        ((F.col("anio_estacional") == latest) & (F.col("estacion") == "Verano")).alias("is_default"),
    )
