"""Forecasts of crop yields from earlier harvests and the season's climate.

A forecast is the locality's mean yield of the crop in earlier harvests,
corrected by a regression on how far the growing season departs from the
locality's usual one.  Nothing of a forecast year but its climate up to March
enters a forecast.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.operators.keys import join_null_safe
from pampaclima.plans.analytics import climate_panel
from pampaclima.plans.crops import crop_stats
from pampaclima.plans.indices import climate_indices_wide
from pampaclima.plans.panel import rain_panel
from pampaclima.plans.payloads import ndvi_monthly
from pampaclima.session import checkpoint_root, checkpointed

FIRST_YEAR = 2022
# Season means that the correction uses: rain, temperature, vegetation, Pacific.
CLIMATE = ("p_chirps_mm_mes", "t2m", "ndvi_mensual", "oni_anom")
# Pulls the correction towards none where the harvests do not speak for one.
RIDGE = 0.5
PLACE = ["dpto", "loc"]
SERIES = ["cultivo_col", *PLACE]


def season_climate(panel: DataFrame) -> DataFrame:
    """Means of October to March per (dpto, loc) and harvest year."""
    month = F.month("fecha")
    season = panel.where(month.isin(10, 11, 12, 1, 2, 3)).withColumn(
        "anio_cosecha", (F.year("fecha") + F.when(month >= 10, 1).otherwise(0)).cast("int")
    )
    return season.groupBy(*PLACE, "anio_cosecha").agg(*[F.avg(c).alias(c) for c in CLIMATE])


def prepare(samples: DataFrame, climate: DataFrame, first_year: int) -> DataFrame:
    """``samples`` (crop, place, harvest year, yield) plus ``base``, the usual
    yield, and the season's departures from the place's earlier seasons.

    ``base`` is the mean of the place's other earlier harvests of the crop,
    else of the crop everywhere.  Unknown departures are 0.
    """
    y, early = F.col("rendimiento_kg_ha"), F.col("anio_cosecha") < first_year
    known = samples.where(early)

    def others(keys: list[str], name: str) -> DataFrame:
        return known.groupBy(*keys).agg(F.sum(y).alias(f"_s_{name}"), F.count(y).alias(f"_n_{name}"))

    def mean_without_own(name: str) -> F.Column:
        n = F.coalesce(f"_n_{name}", F.lit(0)) - early.cast("int")
        return F.when(n > 0, (F.col(f"_s_{name}") - F.when(early, y).otherwise(0.0)) / n)

    joined = join_null_safe(samples, others(SERIES, "here"), SERIES, "left")
    joined = join_null_safe(joined, others(["cultivo_col"], "crop"), ["cultivo_col"], "left")
    joined = joined.withColumn("base", F.coalesce(mean_without_own("here"), mean_without_own("crop")))
    usual = climate.where(early).groupBy(*PLACE).agg(*[F.avg(c).alias(f"_u_{c}") for c in CLIMATE])
    seasons = join_null_safe(join_null_safe(joined, climate, [*PLACE, "anio_cosecha"], "left"), usual, PLACE, "left")
    departures = [F.coalesce(F.col(c) - F.col(f"_u_{c}"), F.lit(0.0)).alias(f"d_{c}") for c in CLIMATE]
    return seasons.select(*samples.columns, "base", *departures)


def fit_correction(prepared: DataFrame, first_year: int) -> PipelineModel:
    """Regression of the relative departure from the usual yield on the
    season's departures, over the harvests before ``first_year``."""
    rows = prepared.where((F.col("anio_cosecha") < first_year) & (F.col("base") > 0))
    rows = rows.withColumn("label", F.col("rendimiento_kg_ha") / F.col("base") - 1)
    assembler = VectorAssembler(inputCols=[f"d_{c}" for c in CLIMATE], outputCol="features")
    regression = LinearRegression(regParam=RIDGE, predictionCol="correction", solver="normal")
    return PipelineModel([assembler, regression.fit(assembler.transform(rows))])


def forecast_yields(prepared: DataFrame, model: PipelineModel | None, first_year: int) -> DataFrame:
    """Forecasts of all samples from ``first_year`` on; null where the crop has
    no earlier harvest, the usual yield where there is no ``model``."""
    rows = prepared.where(F.col("anio_cosecha") >= first_year)
    rows = model.transform(rows) if model else rows.withColumn("correction", F.lit(0.0))
    # A season at worst costs the harvest, at best doubles it.
    factor = F.least(F.greatest(F.lit(1.0) + F.col("correction"), F.lit(0.0)), F.lit(2.0))
    return rows.select(*PLACE, "anio_cosecha", "cultivo_col", "rendimiento_kg_ha", (F.col("base") * factor).alias("pronostico_kg_ha"))


def yield_forecast(
    spark: SparkSession, root: str, first_year: int = FIRST_YEAR, model_folder: str | None = None
) -> DataFrame:
    """Forecasts of all harvests from ``first_year`` on, next to the observed
    yields.

    The fitted model is stored in ``model_folder``, by default a new folder
    under the shared checkpoint folder; ``PipelineModel.load`` reads it for
    later forecasts with ``forecast_yields``.
    """
    samples = crop_stats(spark, root).select(*PLACE, "anio_cosecha", "cultivo_col", "rendimiento_kg_ha")
    samples = samples.where("anio_cosecha is not null and rendimiento_kg_ha is not null")
    panel = climate_panel(rain_panel(spark, root, CLIMATE[:2]), ndvi_monthly(spark, root), climate_indices_wide(spark, root))
    prepared = checkpointed(prepare(samples, season_climate(panel), first_year))
    model = None
    if not prepared.where((F.col("anio_cosecha") < first_year) & (F.col("base") > 0)).isEmpty():
        model = fit_correction(prepared, first_year)
        model.save(model_folder or f"{checkpoint_root(spark)}/yield-model-{uuid.uuid4().hex}")
    return forecast_yields(prepared, model, first_year)
