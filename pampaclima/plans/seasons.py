"""Seasonal rain questions over the fused panel: totals per locality for one
selection, their summary, the time series per season and the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pampaclima.operators import seasons
from pampaclima.plans.panel import MONTHLY_SOURCES, rain_panel
from pampaclima.sources.tables import read_table


def seasonal_totals(
    spark: SparkSession,
    root: str,
    fuente: str = "p_chirps_mm_mes",
    estacion: str = "Verano",
    anio_estacional: int | None = None,
) -> DataFrame:
    """Rain total and month count per locality for one source and season
    (default: raster rain, summer of the latest seasonal year).

    Every delivered date reaches the panel, so the default year is read from
    the delivered rows' dates instead of from a second build of the panel.
    """
    year = anio_estacional
    if year is None:
        year = seasons.latest_seasonal_year(read_table(spark, root, "rain_points"))
    return seasons.seasonal_totals_of(rain_panel(spark, root, [fuente]), fuente, estacion, year)


def seasonal_summary(
    spark: SparkSession,
    root: str,
    fuente: str = "p_chirps_mm_mes",
    estacion: str = "Verano",
    anio_estacional: int | None = None,
) -> DataFrame:
    totals = seasonal_totals(spark, root, fuente, estacion, anio_estacional)
    return seasons.summarise_totals(totals, [])


def seasonal_summary_rows(
    spark: SparkSession,
    root: str,
    fuente: str = "p_chirps_mm_mes",
    estacion: str = "Verano",
    anio_estacional: int | None = None,
) -> DataFrame:
    return seasons.summary_rows(seasonal_summary(spark, root, fuente, estacion, anio_estacional))


def seasonal_series(spark: SparkSession, root: str) -> DataFrame:
    return seasons.seasonal_series_of(rain_panel(spark, root, MONTHLY_SOURCES))


def seasonal_report(spark: SparkSession, root: str) -> DataFrame:
    return seasons.seasonal_report_of(rain_panel(spark, root, MONTHLY_SOURCES))


def seasonal_year_list(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal years and seasons of the panel's dates, which are the dates
    of the delivered rows: only their ``fecha`` column is scanned."""
    return seasons.seasonal_year_list_of(read_table(spark, root, "rain_points"))
