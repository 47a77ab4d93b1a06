"""The gridded rain products against weather stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.functions.columns import days_in_month, rate_to_monthly_total
from pampaclima.plans.grids import sample_cube, sample_raster
from pampaclima.plans.payloads import station_catalog, station_monthly
from pampaclima.sources.tables import read_table

# Days with a rain reading that a month needs to count.
LEAST_DAYS = 20


def agreement(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Bias, error and correlation of ``product`` against ``station`` for each
    group; the correlation needs three months and two sides that vary."""
    gap = F.col("product") - F.col("station")
    varied = [F.max(c) > F.min(c) for c in ("product", "station")]
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("n_months"),
        F.avg("station").alias("station_mean_mm"),
        F.avg("product").alias("product_mean_mm"),
        (F.avg("product") - F.avg("station")).alias("bias_mm"),
        F.sqrt(F.avg(gap * gap)).alias("rmse_mm"),
        F.when((F.count("*") >= 3) & varied[0] & varied[1], F.corr("product", "station")).alias("r"),
    )


def station_validation(spark: SparkSession, root: str, least_days: int = LEAST_DAYS) -> DataFrame:
    """Each product's monthly rain at each station, compared with the station.

    A station's month is its mean rain of a day with a reading, for all days of
    the month.  Products are sampled once at each pair of coordinates, and all
    stations there are compared.
    """
    stations = station_catalog(spark, root).where("latitude is not null and longitude is not null").select(
        F.col("station").alias("station_id"), "name", F.col("latitude").alias("lat"), F.col("longitude").alias("long")
    )
    points = stations.select("lat", "long").distinct()
    raster = sample_raster(points, read_table(spark, root, "raster_strips"))
    month = F.to_date("time")
    series = {
        "CHIRPS": raster.select("lat", "long", "fecha", F.col("precipitacion").alias("product")),
        "GPCC": sample_cube(points, root, "gpcc").select("lat", "long", month.alias("fecha"), F.col("value").alias("product")),
        "NOAA": sample_cube(points, root, "cmap").select(
            "lat", "long", month.alias("fecha"), rate_to_monthly_total("value", month).alias("product")
        ),
    }
    products = reduce(DataFrame.unionByName, [s.withColumn("fuente", F.lit(name)) for name, s in series.items()])
    observed = station_monthly(spark, root).where(F.col("n_prcp_days") >= least_days).select(
        F.col("station").alias("station_id"), "fecha",
        (F.col("prcp_mm") / F.col("n_prcp_days") * days_in_month("fecha")).alias("station"),
    )
    pairs = stations.join(observed, "station_id").join(products, ["lat", "long", "fecha"]).where(
        "product is not null and station is not null"
    )
    return agreement(pairs, ["station_id", "name", "fuente"])
