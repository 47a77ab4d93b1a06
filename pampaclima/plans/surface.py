"""Monthly rain maps: localities interpolated to a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampaclima.plans.panel import rain_panel
from pampaclima.session import partitions_for
from pampaclima.sources.tables import read_table

EARTH_KM = 6371.0
RADIUS_KM = 50.0
NEIGHBOURS = 8
CELLS_PER_DEGREE = 10
BLOCKS_PER_DEGREE = 2
# Delivered rows for each task that meets points with cells: about a quarter of
# them are points, and each meets some eighty cells.
DELIVERED_PER_TASK = 50_000
# A point nearer than this to a cell's centre gives the cell its value.
SAME_PLACE_KM = 0.001


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = [F.sin(F.radians(a - b) / 2) for a, b in ((lat, other_lat), (lon, other_lon))]
    h = half[0] * half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1] * half[1]
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_KM)


def _centre(cell: Column) -> Column:
    return F.round((cell + 0.5) / CELLS_PER_DEGREE, 2)


def cells_in_reach(points: DataFrame, radius: float = RADIUS_KM) -> DataFrame:
    """``points`` (with lat, long) with every cell whose centre lies within
    ``radius`` km: the point's columns, row, column, distancia_km.

    A point only meets the cells of the box around it, which is as wide as the
    radius at the box's side nearest to a pole.
    """
    angle = math.degrees(radius / EARTH_KM)
    edge = F.least(F.abs("lat") + angle, F.lit(90.0))
    narrow = F.cos(F.radians(edge))
    reach = math.sin(radius / EARTH_KM)
    wide = F.when(narrow > reach, F.degrees(F.asin(F.least(reach / narrow, F.lit(1.0))))).otherwise(180.0)
    top, around = 90 * CELLS_PER_DEGREE, 360 * CELLS_PER_DEGREE

    def cell(degrees: Column) -> Column:
        return F.floor(degrees * CELLS_PER_DEGREE)

    west = cell(F.col("long") - F.col("_wide"))
    # A box around a pole ends before it meets its first column again.
    east = F.least(cell(F.col("long") + F.col("_wide")), west + (around - 1))
    boxed = (
        points.select("*", wide.alias("_wide"), F.explode(F.sequence(cell(F.col("lat") - angle), cell(F.col("lat") + angle))).alias("row"))
        .where(F.col("row").between(-top, top - 1))
        .select("*", F.explode(F.sequence(west, east)).alias("column")).drop("_wide")
        .withColumn("column", F.pmod(F.col("column") + around // 2, F.lit(around)) - around // 2)
    )
    far = distance_km(F.col("lat"), F.col("long"), _centre(F.col("row")), _centre(F.col("column")))
    return boxed.withColumn("distancia_km", far).where(F.col("distancia_km") <= radius)


def interpolate(points: DataFrame, radius: float = RADIUS_KM, neighbours: int = NEIGHBOURS, tasks: int | None = None) -> DataFrame:
    """(fecha, lat, lon, lluvia_mm, distancia_km) for every month and cell with
    a point in reach.

    ``points`` has a row per month and place (fecha, lat, long, valor); several
    rows of one month and place count as one point with their mean.  A cell
    takes the mean of its nearest ``neighbours``, those as far away as the last
    one included, weighted by 1 / distance squared.

    The points of a month and a small block of land are brought together in one
    of ``tasks`` partitions.  Each block ranks its own points first and passes
    on only the nearest of every cell, so what is exchanged depends on the
    cells, not on how many points lie close together.
    """
    tasks = tasks or points.sparkSession.sparkContext.defaultParallelism
    block = ["fecha", "_block_lat", "_block_long"]
    blocks = points.select(
        "fecha", "lat", "long", "valor", *[F.floor(F.col(c) * BLOCKS_PER_DEGREE).alias(f"_block_{c}") for c in ("lat", "long")]
    ).repartition(tasks, *block)
    # Grouped by block too, so that the rows of a place are averaged where they are.
    places = blocks.groupBy(*block, "lat", "long").agg(F.avg("valor").alias("valor"))
    near = cells_in_reach(places.select("fecha", "lat", "long", "valor"), radius)
    near = near.select("fecha", "row", "column", "distancia_km", "valor")
    order = Window.partitionBy("fecha", "row", "column").orderBy("distancia_km")
    kept = near.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") <= neighbours)
    weight = 1 / F.greatest(F.col("distancia_km"), F.lit(SAME_PLACE_KM)) ** 2
    cell = kept.groupBy("fecha", "row", "column").agg(
        (F.sum(F.col("valor") * weight) / F.sum(weight)).alias("_mean"),
        F.min("valor").alias("_low"), F.max("valor").alias("_high"),
        F.min(F.struct("distancia_km", "valor")).alias("_nearest"),
    )
    # Rounding must not carry a mean of equal values past them.
    mean = F.least(F.greatest("_mean", "_low"), F.col("_high"))
    return cell.select(
        "fecha", _centre(F.col("row")).alias("lat"), _centre(F.col("column")).alias("lon"),
        F.when(F.col("_nearest.distancia_km") < SAME_PLACE_KM, F.col("_nearest.valor")).otherwise(mean).alias("lluvia_mm"),
        F.col("_nearest.distancia_km").alias("distancia_km"),
    )


def rain_surface(spark: SparkSession, root: str, fuente: str = "p_chirps_mm_mes") -> DataFrame:
    """Monthly rain on a 0.1-degree grid, from the localities' rain."""
    tasks = partitions_for(read_table(spark, root, "rain_points"), DELIVERED_PER_TASK)
    # Rows without coordinates reach no cell.  A filter on coordinates would make
    # Spark repair them a second time where the deliveries are read.
    panel = rain_panel(spark, root, [fuente]).where(F.col(fuente).isNotNull())
    points = panel.select("fecha", F.col("latitud").alias("lat"), F.col("longitud").alias("long"), F.col(fuente).alias("valor"))
    return interpolate(points, tasks=tasks)
