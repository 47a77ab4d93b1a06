"""Water shortage: drought events and the soil's monthly water balance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampaclima.functions.columns import days_in_month
from pampaclima.plans.analytics import rain_gap_filling, standardized_precipitation_index
from pampaclima.plans.panel import LOCALITY
from pampaclima.session import checkpointed

DROUGHT = -1.0
CAPACITY_MM = 100.0


def droughts_of(index: DataFrame, severe: float = DROUGHT) -> DataFrame:
    """Longest runs of consecutive months with a negative ``spi`` that reach
    ``severe`` at least once, per locality.

    A null or missing month ends a run.  Among the negative months, the month
    number less the running count stays the same exactly while no month is
    left out, so it names the run.
    """
    month = F.year("fecha") * 12 + F.month("fecha")
    order = Window.partitionBy(*LOCALITY).orderBy("fecha")
    dry = index.where("spi < 0").withColumn("_run", month - F.row_number().over(order))
    events = dry.groupBy(*LOCALITY, "_run").agg(
        F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"), F.count("*").alias("n_months"),
        F.min("spi").alias("spi_min"), (-F.sum("spi")).alias("magnitud"),
    )
    return events.where(F.col("spi_min") <= severe).drop("_run")


def drought_events(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, depth and magnitude of every drought of every locality."""
    # Written once: the index is a long expression, read several times below.
    index = checkpointed(standardized_precipitation_index(spark, root).select("fecha", *LOCALITY, "spi"))
    return droughts_of(index)


def _day_length(latitude: Column, date: Column) -> Column:
    """Hours of daylight in the middle of the month of ``date``."""
    day = F.dayofyear(F.date_add(F.trunc(date, "month"), 14))
    declination = F.sin(day * (2 * math.pi / 365) - 1.39) * 0.409
    cosine = -F.tan(F.radians(latitude)) * F.tan(declination)
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))) * (24 / math.pi)


def water_balance_of(months: DataFrame, capacity: float = CAPACITY_MM) -> DataFrame:
    """Demand, stored water, surplus and deficit of each locality's months.

    ``months`` has one row per locality and month with rain ``p`` and mean
    temperature ``t2m``.  Demand follows Thornthwaite: the year's heat is the
    sum over the mean calendar months above zero; without any there is no
    demand.  The soil starts full.  A month without rain, latitude or a
    complete temperature year has nulls and leaves the water as it is.

    Each month needs the water of the month before, so a locality's months are
    folded in order; they are few, however many localities there are.
    """
    by_month = F.array(*[F.avg(F.when(F.month("fecha") == m, F.col("t2m"))) for m in range(1, 13)])
    grouped = months.groupBy(*LOCALITY).agg(
        by_month.alias("_year"), F.array_sort(F.collect_list(F.struct("fecha", "p", "t2m"))).alias("_months")
    )
    heat = F.aggregate("_year", F.lit(0.0), lambda s, t: s + F.when(t > 0, F.pow(t / 5, F.lit(1.514))).otherwise(0.0))
    complete = F.col("latitud").isNotNull() & ~F.exists("_year", lambda t: t.isNull())
    staged = grouped.select(*LOCALITY, "_year", "_months", F.when(complete, heat).alias("_heat"))
    i = F.col("_heat")
    staged = staged.withColumn("_a", i * i * i * 0.000000675 - i * i * 0.0000771 + i * 0.01792 + 0.49239)

    def demand(m: Column) -> Column:
        t = F.coalesce(m["t2m"], F.get("_year", F.month(m["fecha"]) - 1))
        daily = F.pow(t * 10 / F.when(i > 0, i), F.col("_a")) * 16
        whole = daily * _day_length(F.col("latitud"), m["fecha"]) / 12 * days_in_month(m["fecha"]) / 30
        return F.when(i.isNull() | m["p"].isNull(), F.lit(None).cast("double")).when((t > 0) & (i > 0), whole).otherwise(0.0)

    needs = staged.withColumn("_needs", F.transform("_months", lambda m: F.struct(m["fecha"].alias("fecha"), m["p"].alias("p"), demand(m).alias("etp"))))
    row = "struct<fecha: date, etp_mm: double, agua_mm: double, exceso_mm: double, deficit_mm: double>"

    def step(state: Column, m: Column) -> Column:
        free = state["water"] + m["p"] - m["etp"]
        held = F.when(free.isNotNull(), F.greatest(F.least(free, F.lit(capacity)), F.lit(0.0)))
        done = F.struct(
            m["fecha"].alias("fecha"), m["etp"].alias("etp_mm"), held.alias("agua_mm"),
            F.when(free.isNotNull(), F.greatest(free - capacity, F.lit(0.0))).alias("exceso_mm"),
            F.when(free.isNotNull(), F.greatest(-free, F.lit(0.0))).alias("deficit_mm"),
        )
        return F.struct(F.coalesce(held, state["water"]).alias("water"), F.array_append(state["rows"], done).alias("rows"))

    start = F.struct(F.lit(float(capacity)).alias("water"), F.array().cast(f"array<{row}>").alias("rows"))
    folded = needs.select(*LOCALITY, F.inline(F.aggregate("_needs", start, step, lambda s: s["rows"])))
    return folded.select("fecha", *LOCALITY, "etp_mm", "agua_mm", "exceso_mm", "deficit_mm")


def soil_water_balance(spark: SparkSession, root: str, capacity: float = CAPACITY_MM) -> DataFrame:
    """Monthly soil water of every locality, from the gap-filled rain."""
    months = rain_gap_filling(spark, root, keep=("t2m",)).withColumnRenamed("valor_relleno", "p")
    return water_balance_of(months.select("fecha", *LOCALITY, "p", "t2m"), capacity)
