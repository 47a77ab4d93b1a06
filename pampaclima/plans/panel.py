"""The fused locality-by-month rain panel and its audits.

``rain_points`` holds every line delivered by the four rain feeds, including
exact repeats and later re-deliveries.  The panel keeps the current version
of each delivered row, repairs the coordinate text, trims names and fuses
the sources on (fecha, latitud, longitud, dpto, loc).

Plan shape: only the columns that a job needs are read, the panel key is
derived where the row is read, and the rows are exchanged once, by locality.
The latest-version reduction, the fusion and whatever a job does per locality
afterwards all find their rows in one partition.  A locality has a few rows
per source and month, so no partition depends on a hot key, and the number of
partitions grows with the delivered rows, so no task holds more of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampaclima.functions.columns import (
    days_in_month,
    trim_ws,
    with_repaired_coordinates,
)
from pampaclima.operators.keys import latest_version
from pampaclima.operators.stats import exact_quantiles
from pampaclima.session import checkpointed, partitions_for
from pampaclima.sources.tables import read_table

DELIVERY_KEY = ["source", "fecha", "lat_text", "long_text", "dpto", "loc"]
VERSION_ORDER = ["loaded_at", "precip_mm_mes", "precip_mm_dia"]
PANEL_KEY = ["fecha", "latitud", "longitud", "dpto", "loc"]
LOCALITY = ["latitud", "longitud", "dpto", "loc"]
WEATHER = ["t2m", "t2m_max", "t2m_min", "rh2m"]
MONTHLY_SOURCES = ["p_chirps_mm_mes", "p_gpcc_mm_mes", "p_noaa_mm_mes", "p_nasa_mm_mes"]
PANEL_MEASURES = [
    "p_chirps_mm_mes",
    "p_gpcc_mm_mes",
    "p_noaa_mm_mes",
    "p_noaa_mm_dia",
    "p_nasa_mm_dia",
    "p_nasa_mm_mes",
    *WEATHER,
]
# The source of each panel measure and the delivered column that holds it.
ORIGINS = {
    "p_chirps_mm_mes": ("CHIRPS", "precip_mm_mes"),
    "p_gpcc_mm_mes": ("GPCC", "precip_mm_mes"),
    "p_noaa_mm_mes": ("NOAA", "precip_mm_mes"),
    "p_noaa_mm_dia": ("NOAA", "precip_mm_dia"),
    "p_nasa_mm_dia": ("NASA", "precip_mm_dia"),
    "p_nasa_mm_mes": ("NASA", "precip_mm_dia"),
    **{c: ("NASA", c) for c in WEATHER},
}


def with_repaired_keys(rows: DataFrame) -> DataFrame:
    """Add the panel key: repaired coordinates and trimmed names."""
    keyed = with_repaired_coordinates(rows, {"latitud": ("lat_text", 90.0), "longitud": ("long_text", 180.0)})
    return keyed.withColumns({"_dpto": trim_ws("dpto"), "_loc": trim_ws("loc")})


def current_deliveries(rain_points: DataFrame) -> DataFrame:
    """Current version of every delivered row (latest ``loaded_at``; ties to
    the larger monthly total, then the larger daily rate)."""
    return latest_version(rain_points, DELIVERY_KEY, VERSION_ORDER)


def _values_for(measures: Sequence[str]) -> dict[str, Column]:
    """The delivered values that ``measures`` depend on, null in other rows.

    Versions are compared column by column, so those after the last one asked
    for of a source cannot change which value is current.
    """
    order = [*VERSION_ORDER, *WEATHER]
    sources = {c: {s for s, last in (ORIGINS[m] for m in measures) if order.index(last) >= i} for i, c in enumerate(order)}
    # The first column stays, as a version needs something to be compared by.
    return {c: F.when(F.col("source").isin(sorted(s)), F.col(c)) for c, s in sources.items() if s or c == order[0]}


def conformed_sources(rain_points: DataFrame, measures: Sequence[str] = tuple(PANEL_MEASURES)) -> DataFrame:
    """Current deliveries of every source with the panel key, laid out by
    locality.  Only values that ``measures`` depend on are exchanged."""
    place = ["latitud", "longitud", "_dpto", "_loc"]
    values = _values_for(measures)
    keyed = with_repaired_keys(rain_points.select(*DELIVERY_KEY, *[v.alias(c) for c, v in values.items()]))
    keyed = keyed.repartition(partitions_for(rain_points), *place)
    return latest_version(keyed, [*place, *DELIVERY_KEY], list(values))


def fuse_sources(conformed: DataFrame, measures: Sequence[str] = tuple(PANEL_MEASURES)) -> DataFrame:
    """One row per panel key; each measure is the mean of its source's
    non-null values for that key."""

    def mean_of(measure: str) -> Column:
        source, column = ORIGINS[measure]
        mean = F.avg(F.when(F.col("source") == source, F.col(column)))
        return mean * days_in_month("fecha") if measure == "p_nasa_mm_mes" else mean

    fused = conformed.groupBy("fecha", "latitud", "longitud", "_dpto", "_loc").agg(
        F.count("*").alias("_n"), *[mean_of(m).alias(m) for m in measures]
    )
    return fused.select(
        "fecha", "latitud", "longitud", F.col("_dpto").alias("dpto"), F.col("_loc").alias("loc"), *measures
    )


def build_rain_panel(rain_points: DataFrame, measures: Sequence[str] = tuple(PANEL_MEASURES)) -> DataFrame:
    return fuse_sources(conformed_sources(rain_points, measures), measures)


def rain_panel(spark: SparkSession, root: str, measures: Sequence[str] = tuple(PANEL_MEASURES)) -> DataFrame:
    """Locality-by-month table of the four rain sources and NASA weather, or of
    the ``measures`` asked for; every key of any source keeps its row."""
    return build_rain_panel(read_table(spark, root, "rain_points"), measures)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Non-null monthly totals per rain source in the fused panel."""
    panel = rain_panel(spark, root, MONTHLY_SOURCES)
    counts = panel.agg(*[F.count(c).alias(c) for c in MONTHLY_SOURCES])
    order = ["p_chirps_mm_mes", "p_noaa_mm_mes", "p_gpcc_mm_mes", "p_nasa_mm_mes"]
    return counts.unpivot([], order, "variable", "no_nulos")


def panel_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each conformed source and of the fused panel, as one table;
    a source without rows counts 0.

    The conformed rows are reused by both branches, so Spark plans the
    exchange once and reads it twice.
    """
    conformed = conformed_sources(read_table(spark, root, "rain_points"), [])
    stages = ["chirps", "gpcc", "noaa", "nasa"]
    per_source = conformed.agg(*[F.count_if(F.lower("source") == s).alias(s) for s in stages]).unpivot(
        [], stages, "stage", "n_rows"
    )
    fused = fuse_sources(conformed, []).agg(F.lit("fused").alias("stage"), F.count("*").alias("n_rows"))
    return per_source.unionByName(fused)


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Range, exact quartiles, mean and missing count of every panel measure.

    Two aggregations read the panel, so it is checkpointed once instead of
    being rebuilt from the delivered rows for each.
    """
    panel = checkpointed(rain_panel(spark, root))
    long = panel.unpivot(PANEL_KEY, PANEL_MEASURES, "column_name", "value")
    basic = long.groupBy("column_name").agg(
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
    )
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    wide = quart.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    out = basic.join(wide, "column_name", "left")
    return out.select("column_name", "min", "q1", "median", "mean", "q3", "max", "n_missing")


def repaired_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct coordinate text with its recovered value."""
    rp = read_table(spark, root, "rain_points")

    def texts(axis: str, limit: float) -> DataFrame:
        found = rp.select(F.lit(axis).alias("axis"), F.col(f"{axis}_text").alias("text")).distinct()
        return with_repaired_coordinates(found, {"value": ("text", limit)})

    return texts("lat", 90.0).unionByName(texts("long", 180.0))


def rain_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source and load day: rows, exact repeats and re-delivered keys.

    Exact repeats: a group of k identical rows adds k - 1, credited to the
    load day of the group (identical rows share ``loaded_at``).  Revisions: a
    row whose key was already delivered with an earlier ``loaded_at``; found
    with a per-key minimum, not by pairing rows.
    """
    rp = read_table(spark, root, "rain_points")
    # Exchanged once, by key: identical rows and all versions of a key meet there.
    keyed = rp.repartition(partitions_for(rp), *DELIVERY_KEY)
    exact = keyed.groupBy(*rp.columns).agg(F.count("*").alias("_k"))
    marked = exact.withColumn("_first", F.min("loaded_at").over(Window.partitionBy(*DELIVERY_KEY)))
    per_day = marked.groupBy("source", F.to_date("loaded_at").alias("load_day")).agg(
        F.sum("_k").alias("n_rows"),
        F.sum(F.col("_k") - 1).alias("n_exact_repeats"),
        F.sum(F.when(F.col("loaded_at") > F.col("_first"), F.col("_k")).otherwise(0)).alias(
            "n_revisions"
        ),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("fecha"))).alias("max_lag_days"),
    )
    return per_day.select(
        "source",
        "load_day",
        "n_rows",
        "n_exact_repeats",
        "n_revisions",
        F.col("max_lag_days").cast("int"),
    )


def distinct_points_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct points and localities per trimmed department.

    HyperLogLog++ sketches with 1% relative standard deviation (16k registers,
    about 12 KB per department), so each estimate is within 5% of the exact
    count with far more than 95% confidence, and small counts are all but
    exact; the sketches merge map-side.

    Rows repeat each point's texts for every month and source, so the
    distinct (dpto, loc, coordinate texts) are counted first in a map-side
    hash aggregation and the coordinate repair runs once per distinct text,
    not once per delivered row.  The sketches ignore repeats and the row
    count is the sum of the per-text counts.
    """
    rp = read_table(spark, root, "rain_points")
    texts = rp.groupBy("dpto", "loc", "lat_text", "long_text").agg(F.count("*").alias("_n"))
    repaired = with_repaired_coordinates(
        texts, {"latitud": ("lat_text", 90.0), "longitud": ("long_text", 180.0)}
    )
    keyed = repaired.select(
        trim_ws("dpto").alias("dpto"), "latitud", "longitud", trim_ws("loc").alias("loc"), "_n"
    )
    return keyed.groupBy("dpto").agg(
        F.approx_count_distinct(F.struct("latitud", "longitud"), 0.01).alias("n_points"),
        F.approx_count_distinct("loc", 0.01).alias("n_localities"),
        F.sum("_n").alias("n_rows"),
    )
