"""The full refresh: every product table rebuilt from the raw inputs and
stored, with what was set aside on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.plans import analytics, anchored, crops, grids, indices, panel, payloads
from pampaclima.session import checkpoint_root
from pampaclima.sources.payloads import split_payloads
from pampaclima.sources.store import ProductStore
from pampaclima.sources.tables import read_table

# The products a refresh reports, in the order they are built.
PRODUCTS = (
    "raster_point_series", "gpcc_point_series", "cmap_point_series", "weather_point_series",
    "ndvi_composites", "ndvi_monthly", "crop_yields_by_department", "crop_yields_by_locality",
    "climate_indices_long", "climate_indices_wide", "anchored_panel", "full_panel",
)


def refresh_products(spark: SparkSession, root: str, store: ProductStore) -> DataFrame:
    """Rebuild all products of the inputs in ``root`` and switch ``store`` over.

    Beside the products it stores ``rejected_payloads`` (with their reason),
    ``ndvi_rejected_points`` (points without composites because a batch was
    rejected) and ``unmatched_crop_names``.  Tables that others build on are
    read back as stored, not computed again.
    """
    run = store.refresh()
    run.write("raster_point_series", grids.raster_point_series(spark, root))
    run.write("gpcc_point_series", grids.gpcc_point_series(spark, root))
    run.write("cmap_point_series", grids.cmap_point_series(spark, root))

    run.write("rejected_payloads", split_payloads(read_table(spark, root, "point_payloads"))[1])
    run.write("weather_point_series", payloads.weather_point_series(spark, root))
    run.write("ndvi_rejected_points", payloads.ndvi_rejected_points(spark, root))
    composites = run.write("ndvi_composites", payloads.ndvi_composites(spark, root))
    monthly = run.write("ndvi_monthly", payloads.monthly_of(composites))

    run.write("unmatched_crop_names", crops.unmatched_crop_names(spark, root))
    run.write("crop_yields_by_department", crops.crop_yields_by_department(spark, root))
    run.write("crop_yields_by_locality", crops.crop_yields_by_locality(spark, root))

    run.write("climate_indices_long", indices.climate_indices_long(spark, root))
    wide = run.write("climate_indices_wide", indices.climate_indices_wide(spark, root))

    first = indices.climate_indices_wide_first(spark, root)
    matches = anchored.anchor_matches(read_table(spark, root, "rain_points"), monthly, first)
    run.write("anchored_panel", matches, multiply=list(anchored.MATCHES))
    joined = analytics.join_panel(panel.rain_panel(spark, root), monthly, wide, crops.crop_features(spark, root))
    run.write("full_panel", joined, by_year=True)
    return run.publish()


def data_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh the products and report them: rows, first and last ``fecha``.

    ``store`` is the folder of the product store, by default ``products`` in
    the shared checkpoint folder.
    """
    manifest = refresh_products(spark, root, ProductStore(spark, store or f"{checkpoint_root(spark)}/products"))
    report = manifest.where(F.col("table_name").isin(list(PRODUCTS)))
    return report.select("table_name", "n_rows", "first_fecha", "last_fecha")
