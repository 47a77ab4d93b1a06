"""Analyses over the fused panel: anomalies, source biases, correlations,
trends, deciles, a yield-rain regression, a drought index, gap filling and
rain-regime regions.

All of them are aggregates or windows keyed by locality, department or
source, so every shuffle is on a key that spreads the data; none pairs rows
within a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampaclima.functions.columns import assign_season, trim_ws
from pampaclima.operators.keys import join_null_safe
from pampaclima.operators.stats import pearson
from pampaclima.operators.tables import long_rows
from pampaclima.plans.crops import crop_features, crop_stats
from pampaclima.plans.indices import climate_indices_wide
from pampaclima.plans.panel import LOCALITY, MONTHLY_SOURCES, rain_panel
from pampaclima.plans.payloads import ndvi_monthly
from pampaclima.session import checkpointed

DONORS = ("p_gpcc_mm_mes", "p_noaa_mm_mes", "p_nasa_mm_mes")


def _long(panel: DataFrame, sources=MONTHLY_SOURCES) -> DataFrame:
    return long_rows(panel, ["fecha", *LOCALITY], sources, "fuente", "valor")


def _month_index(c: str = "fecha") -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def monthly_rain_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly value minus the mean of the same locality, source and
    calendar month over all years."""
    long = _long(rain_panel(spark, root, MONTHLY_SOURCES)).where(F.col("valor").isNotNull())
    w = Window.partitionBy(*LOCALITY, "fuente", F.month("fecha"))
    clim = F.avg("valor").over(w)
    return long.select(
        "fecha",
        *LOCALITY,
        "fuente",
        "valor",
        clim.alias("climatologia"),
        (F.col("valor") - clim).alias("anomaly_mm"),
        F.count("valor").over(w).alias("n_years"),
    )


def source_bias_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Differences of each source against raster rain per department and season."""
    panel = rain_panel(spark, root, MONTHLY_SOURCES).withColumn("estacion", assign_season("fecha"))
    pairs = panel.unpivot(["dpto", "estacion", "p_chirps_mm_mes"], list(DONORS), "fuente", "otro").where(
        F.col("p_chirps_mm_mes").isNotNull() & F.col("otro").isNotNull()
    )
    diff = F.col("otro") - F.col("p_chirps_mm_mes")
    out = pairs.groupBy("dpto", "estacion", "fuente").agg(
        F.count("*").alias("n_pairs"),
        F.avg(diff).alias("mean_diff_mm"),
        F.avg(F.abs(diff)).alias("mean_abs_diff_mm"),
        F.sum("otro").alias("_so"),
        F.sum("p_chirps_mm_mes").alias("_sc"),
    )
    return out.select(
        "dpto", "estacion", "fuente", "n_pairs", "mean_diff_mm", "mean_abs_diff_mm",
        F.when(F.col("_sc") > 0, F.col("_so") / F.col("_sc")).alias("ratio"),
    )


def _ndvi_by_panel_key(monthly: DataFrame) -> DataFrame:
    """Monthly vegetation index on the panel key (coordinates rounded to 6
    places, names trimmed); names that trim alike are averaged so the panel
    keeps one row per key."""
    keyed = monthly.select(
        "fecha",
        F.round("lat", 6).alias("latitud"),
        F.round("long", 6).alias("longitud"),
        trim_ws("dpto").alias("dpto"),
        trim_ws("loc").alias("loc"),
        "ndvi_mensual",
    )
    return keyed.groupBy("fecha", *LOCALITY).agg(F.avg("ndvi_mensual").alias("ndvi_mensual"))


def climate_panel(panel: DataFrame, monthly_ndvi: DataFrame, wide: DataFrame) -> DataFrame:
    """The rain panel with the monthly vegetation index and every climate
    index; ``wide`` has one row per month of a bounded period and is broadcast."""
    with_ndvi = join_null_safe(panel, _ndvi_by_panel_key(monthly_ndvi), ["fecha", *LOCALITY], "left")
    return with_ndvi.join(F.broadcast(wide), "fecha", "left")


def join_panel(panel: DataFrame, monthly_ndvi: DataFrame, wide: DataFrame, features: DataFrame) -> DataFrame:
    """The climate panel with the crop features of the harvest year, which
    join on (dpto, loc, harvest year) and match at most once, as
    ``crop_features`` checks."""
    climate = climate_panel(panel, monthly_ndvi, wide).withColumn("_anio", F.year("fecha"))
    feats = features.withColumnRenamed("anio_cosecha", "_anio")
    out = join_null_safe(climate, feats, ["dpto", "loc", "_anio"], "left")
    return out.select(*panel.columns, "ndvi_mensual", *[c for c in wide.columns if c != "fecha"],
                      *[c for c in feats.columns if c not in ("dpto", "loc", "_anio")])


def full_panel(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: fused rain and weather, monthly vegetation index,
    every climate index (repeats averaged) and the annual crop features of
    the harvest year, all on the locality-by-month key."""
    return join_panel(
        rain_panel(spark, root), ndvi_monthly(spark, root), climate_indices_wide(spark, root), crop_features(spark, root)
    )


def ndvi_rain_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per locality: Pearson r of monthly vegetation index against raster rain
    of the same month (lag 0) and of the previous month (lag 1)."""
    panel = rain_panel(spark, root, ["p_chirps_mm_mes"])
    # Joined in the order of localities, not of months: the months of a place stay
    # next to each other and compress well in the exchange that follows.
    full = join_null_safe(panel, _ndvi_by_panel_key(ndvi_monthly(spark, root)), [*LOCALITY, "fecha"], "left")
    full = full.select("fecha", *LOCALITY, "ndvi_mensual", "p_chirps_mm_mes").withColumn("_m", _month_index())
    w_prev = Window.partitionBy(*LOCALITY).orderBy("_m").rangeBetween(-1, -1)
    full = full.withColumn("_rain1", F.max("p_chirps_mm_mes").over(w_prev))
    pairs = full.select(
        *LOCALITY,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("lag"), F.col("ndvi_mensual").alias("x"), F.col("p_chirps_mm_mes").alias("y")),
                F.struct(F.lit(1).alias("lag"), F.col("ndvi_mensual").alias("x"), F.col("_rain1").alias("y")),
            )
        ),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    out = pairs.groupBy(*LOCALITY, "lag").agg(F.count("*").alias("n_pairs"), pearson("x", "y").alias("r"))
    return out.where(F.col("n_pairs") >= 3)


def enso_rain_lag_correlation(
    spark: SparkSession, root: str, indice: str = "oni_anom", fuente: str = "p_chirps_mm_mes", max_lag: int = 6
) -> DataFrame:
    """Pearson r between department-mean monthly rain and an ocean index
    ``lag`` months earlier, for lags 0..max_lag."""
    dept = rain_panel(spark, root, [fuente]).groupBy("dpto", "fecha").agg(F.avg(fuente).alias("rain"))
    idx = climate_indices_wide(spark, root).select(F.col("fecha").alias("_fi"), F.col(indice).alias("idx"))
    lagged = dept.select("dpto", "rain", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"), "fecha")
    lagged = lagged.withColumn("_fi", F.add_months("fecha", -F.col("lag")))
    # One index row per month of a bounded period: a fixed-size broadcast.
    j = lagged.join(F.broadcast(idx), "_fi", "inner").where(F.col("rain").isNotNull() & F.col("idx").isNotNull())
    out = j.groupBy("dpto", "lag").agg(F.count("*").alias("n_months"), pearson("idx", "rain").alias("r"))
    return out.where(F.col("n_months") >= 3).select("dpto", F.col("lag").cast("int"), "n_months", "r")


def annual_rain_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of complete annual totals per locality and source."""
    long = _long(rain_panel(spark, root, MONTHLY_SOURCES))
    years = long.groupBy(*LOCALITY, "fuente", F.year("fecha").alias("anio")).agg(
        F.sum("valor").alias("total"), F.count("valor").alias("_n")
    ).where(F.col("_n") == 12)
    out = years.groupBy(*LOCALITY, "fuente").agg(
        F.count("*").alias("n_years"),
        F.regr_slope("total", "anio").alias("slope_mm_per_year"),
        F.regr_intercept("total", "anio").alias("intercept"),
        F.avg("total").alias("mean_total"),
    )
    return out.where(F.col("n_years") >= 3)


def rain_quantiles_by_department(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of monthly rain per department and source.

    A Greenwald-Khanna sketch per group, merged map-side; the rank error is
    at most n / accuracy, well inside one percent of n.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    long = _long(rain_panel(spark, root, MONTHLY_SOURCES)).where(F.col("valor").isNotNull())
    agg = long.groupBy("dpto", "fuente").agg(
        F.percentile_approx("valor", probs, accuracy).alias("_q"), F.count("*").alias("n_values")
    )
    out = agg.select("dpto", "fuente", "n_values", F.posexplode("_q").alias("_i", "q_mm"))
    p = F.element_at(F.array(*[F.lit(x) for x in probs]), F.col("_i") + 1)
    return out.select("dpto", "fuente", p.alias("p"), "q_mm", "n_values")


def yield_rain_regression(spark: SparkSession, root: str, min_samples: int = 10) -> DataFrame:
    """Per crop: least-squares line of yield on October-March raster rain.

    Growing-season rain is the sum of six non-null months ending in March of
    the harvest year; locality-years with several rain rows use their mean.
    """
    panel = rain_panel(spark, root, ["p_chirps_mm_mes"])
    m = F.month("fecha")
    season = panel.where(m.isin(10, 11, 12, 1, 2, 3)).withColumn(
        "anio_cosecha", (F.year("fecha") + F.when(m >= 10, 1).otherwise(0)).cast("int")
    )
    per_point = season.groupBy(*LOCALITY, "anio_cosecha").agg(
        F.sum("p_chirps_mm_mes").alias("_rain"), F.count("p_chirps_mm_mes").alias("_n")
    ).where(F.col("_n") == 6)
    rain = per_point.groupBy("dpto", "loc", "anio_cosecha").agg(F.avg("_rain").alias("rain"))
    stats = crop_stats(spark, root).where(F.col("rendimiento_kg_ha").isNotNull())
    samples = join_null_safe(stats, rain, ["dpto", "loc", "anio_cosecha"], "inner")
    out = samples.groupBy("cultivo_col").agg(
        F.count("*").alias("n"),
        F.regr_slope("rendimiento_kg_ha", "rain").alias("slope_kg_ha_per_mm"),
        F.regr_intercept("rendimiento_kg_ha", "rain").alias("intercept_kg_ha"),
        F.regr_r2("rendimiento_kg_ha", "rain").alias("r2"),
    )
    return out.where(F.col("n") >= min_samples)


def _normal_cdf(z: Column) -> Column:
    """Standard normal CDF (Abramowitz and Stegun 26.2.17, error < 7.5e-8)."""
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.2316419) * a)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.lit(1.0) - F.exp(-a * a / 2) / math.sqrt(2 * math.pi) * poly
    return F.when(z >= 0, upper).otherwise(F.lit(1.0) - upper)


def _normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF (Abramowitz and Stegun 26.2.23, error
    < 4.5e-4), the approximation customary for the drought index."""
    def tail(q: Column) -> Column:
        t = F.sqrt(F.log(F.lit(1.0) / (q * q)))
        return t - (2.515517 + t * (0.802853 + t * 0.010328)) / (1 + t * (1.432788 + t * (0.189269 + t * 0.001308)))

    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(p <= 0.5, -tail(p))
        .otherwise(tail(F.lit(1.0) - p))
    )


def standardized_precipitation_index(
    spark: SparkSession,
    root: str,
    fuente: str = "p_chirps_mm_mes",
    escala: int = 3,
    min_fit: int = 8,
) -> DataFrame:
    """Drought index of rain accumulated over ``escala`` months.

    Per locality and calendar month a gamma distribution is fitted to the
    positive accumulations (Thom's maximum-likelihood approximation), zero
    accumulations enter as a point mass, and the cumulative probability is
    mapped to a standard normal deviate.  The gamma CDF uses the
    Wilson-Hilferty cube-root transform, so the whole job stays in built-in
    expressions.  Accumulations need all ``escala`` months; a calendar month
    needs ``min_fit`` positive values to be fitted, else the index is null.
    """
    panel = rain_panel(spark, root, [fuente]).withColumnRenamed(fuente, "p")
    panel = panel.withColumn("_m", _month_index())
    w_acc = Window.partitionBy(*LOCALITY).orderBy("_m").rangeBetween(-(escala - 1), 0)
    acc = panel.withColumns({"_sum": F.sum("p").over(w_acc), "_cnt": F.count("p").over(w_acc)})
    acc = acc.withColumn("precip_acumulada", F.when(F.col("_cnt") == escala, F.col("_sum")))
    w_fit = Window.partitionBy(*LOCALITY, F.month("fecha"))
    x = F.col("precip_acumulada")
    pos = F.when(x > 0, x)
    fit = acc.withColumns(
        {
            "_n": F.count(x).over(w_fit),
            "_n0": F.count(F.when(x == 0, x)).over(w_fit),
            "_np": F.count(pos).over(w_fit),
            "_mean": F.avg(pos).over(w_fit),
            "_mlog": F.avg(F.log(pos)).over(w_fit),
        }
    )
    a_stat = F.log("_mean") - F.col("_mlog")
    alpha = F.when(
        (F.col("_np") >= min_fit) & (a_stat > 0),
        (F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(4.0) * a_stat / 3)) / (F.lit(4.0) * a_stat),
    )
    fit = fit.withColumn("alpha", alpha).withColumn("beta", F.col("_mean") / F.col("alpha"))
    # A calendar month without any accumulation has no share of zeros.
    fit = fit.withColumn("prob_cero", F.when(F.col("_n") > 0, F.col("_n0") / F.col("_n")))
    k = F.lit(1.0) / (F.lit(9.0) * F.col("alpha"))
    z_gamma = (F.pow(x / (F.col("alpha") * F.col("beta")), F.lit(1.0 / 3)) - (F.lit(1.0) - k)) / F.sqrt(k)
    # Each step is a column of its own: nested, they repeat each other and outgrow what Spark compiles.
    fit = fit.withColumn("_z", z_gamma)
    fit = fit.withColumn("_g", F.when(x > 0, _normal_cdf(F.col("_z"))).otherwise(F.lit(0.0)))
    fit = fit.withColumn("_h", F.col("prob_cero") + (F.lit(1.0) - F.col("prob_cero")) * F.col("_g"))
    spi = F.when(x.isNull() | F.col("alpha").isNull(), F.lit(None).cast("double")).when(
        (F.col("prob_cero") == 0) & (x > 0), F.col("_z")
    ).otherwise(_normal_quantile(F.col("_h")))
    return fit.select(
        "fecha", *LOCALITY, F.lit(fuente).alias("fuente"), F.lit(escala).alias("escala"),
        "precip_acumulada", "alpha", "beta", "prob_cero", spi.alias("spi"),
    )


def rain_gap_filling(
    spark: SparkSession,
    root: str,
    target: str = "p_chirps_mm_mes",
    donors: tuple[str, ...] = DONORS,
    min_pairs: int = 6,
    cell_deg: float = 0.5,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Fill missing monthly rain of one source.

    First from another source at the same locality and month, scaled by the
    locality's ratio of target to donor totals over months where both exist
    (donors tried in order; at least ``min_pairs`` shared months).  Otherwise
    from the mean observed target rain, that month, at the other localities
    within the 3 x 3 block of ``cell_deg`` cells around the locality.  The
    neighbourhood is an aggregate per cell and month, shifted to the eight
    neighbouring cells, so no pairs of localities are formed.

    The panel columns used are checkpointed once: the ratios, the
    neighbourhood aggregate and the rows themselves all read them, and each
    would otherwise rebuild the panel from the delivered rows.  Only the rows
    without a value are joined with ratios and neighbours; observed rows pass
    unchanged and are not exchanged.  ``keep`` names other panel measures to
    carry along.
    """
    panel = checkpointed(rain_panel(spark, root, [target, *donors, *keep]))
    t = F.col(target)

    def ratio(d: str) -> Column:
        both = t.isNotNull() & F.col(d).isNotNull()
        total, donated = F.sum(F.when(both, t)), F.sum(F.when(both, F.col(d)))
        return F.when((F.count(F.when(both, t)) >= min_pairs) & (donated > 0), total / donated)

    ratios = panel.groupBy(*LOCALITY).agg(*[ratio(d).alias(f"_r_{d}") for d in donors])
    by_source = F.coalesce(*[F.col(d) * F.col(f"_r_{d}") for d in donors])
    source_used = F.coalesce(
        *[F.when(F.col(d).isNotNull() & F.col(f"_r_{d}").isNotNull(), F.lit(f"source:{d}")) for d in donors]
    )
    cell = {
        "_bx": F.floor(F.col("longitud") / cell_deg).cast("long"),
        "_by": F.floor(F.col("latitud") / cell_deg).cast("long"),
    }
    present = panel.where(t.isNotNull())
    observed = present.withColumns(cell).groupBy("_bx", "_by", "fecha").agg(F.sum(t).alias("_s"), F.count(t).alias("_c"))
    shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = observed.select("*", F.explode(shifts).alias("_sh")).select(
        (F.col("_bx") + F.col("_sh.i")).alias("_bx"), (F.col("_by") + F.col("_sh.j")).alias("_by"), "fecha", "_s", "_c"
    )
    block = spread.groupBy("_bx", "_by", "fecha").agg(F.sum("_s").alias("_ns"), F.sum("_c").alias("_nc"))
    gaps = join_null_safe(panel.where(t.isNull()), ratios, LOCALITY, "left").withColumns(cell)
    gaps = gaps.join(block, ["_bx", "_by", "fecha"], "left")
    neigh = F.when(F.col("_nc") > 0, F.col("_ns") / F.col("_nc"))
    method = F.when(by_source.isNotNull(), source_used).when(neigh.isNotNull(), F.lit("neighbours"))

    def rows(df: DataFrame, filled: Column, metodo: Column, n_vecinos: Column) -> DataFrame:
        return df.select(
            "fecha", *LOCALITY, F.lit(target).alias("fuente"), t.alias("valor_observado"), filled.alias("valor_relleno"),
            metodo.alias("metodo"), n_vecinos.alias("n_vecinos"), *keep,
        )

    return rows(present, t, F.lit("observed"), F.lit(None).cast("long")).unionByName(
        rows(gaps, F.coalesce(by_source, neigh), method, F.when(by_source.isNull() & neigh.isNotNull(), F.col("_nc")))
    )


def rainfall_regions(
    spark: SparkSession, root: str, fuente: str = "p_chirps_mm_mes", k: int = 4, seed: int = 7
) -> DataFrame:
    """Group localities by the shape of their mean annual rain cycle.

    Features are the twelve calendar-month means as shares of the annual
    mean total; Spark ML k-means clusters them.  Localities lacking any
    calendar month keep a null region.

    The climatology (one row per locality) is checkpointed once: the fit
    passes over it many times and the assignment reads it again, and none
    of those passes should rebuild the panel.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    panel = rain_panel(spark, root, [fuente])
    clim = panel.groupBy(*LOCALITY).agg(
        *[F.avg(F.when(F.month("fecha") == mth, F.col(fuente))).alias(f"m{mth:02d}") for mth in range(1, 13)]
    )
    months = [f"m{mth:02d}" for mth in range(1, 13)]
    annual = sum((F.col(c) for c in months[1:]), F.col(months[0]))
    clim = checkpointed(clim.withColumn("precip_anual_mm", annual))
    complete = clim.where(F.col("precip_anual_mm").isNotNull() & (F.col("precip_anual_mm") > 0))
    shares = complete.select(*LOCALITY, "precip_anual_mm", *[(F.col(c) / F.col("precip_anual_mm")).alias(c) for c in months])
    vec = VectorAssembler(inputCols=months, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region").fit(vec)
    assigned = model.transform(vec).select(*LOCALITY, "region")
    peak = F.array_position(
        F.array(*[F.col(c) for c in months]), F.array_max(F.array(*[F.col(c) for c in months]))
    ).cast("int")
    base = clim.select(*LOCALITY, "precip_anual_mm", peak.alias("mes_pico"))
    out = join_null_safe(base, assigned, LOCALITY, "left")
    return out.select(*LOCALITY, F.col("region").cast("int").alias("region"), "precip_anual_mm", "mes_pico")
