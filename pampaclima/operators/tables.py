"""Small table operators shared by the feeds: provenance tags, no-data
masks, period, year and box filters, season selection and dropping rows
with missing keys.  Filters are plain predicates on columns, so they reach
the Parquet scan as pushed filters when applied to a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampaclima.functions.columns import unwrap_longitude

# No-data codes of the feeds: equal to the code, or at most the limit.
NODATA_EQUAL = {"raster": -9999.0, "weather": -999.0, "ndvi": -3000.0}
NODATA_AT_MOST = {"index": -900.0}


def tag_provenance(df: DataFrame, **constants: str) -> DataFrame:
    """Constant source, URL, product or band columns."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def mask_sentinels(col: str | Column, feed: str) -> Column:
    """The value with the feed's no-data code turned into null (NaN too)."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.when(~F.isnan(c), c)
    if feed in NODATA_EQUAL:
        return F.when(c != NODATA_EQUAL[feed], c)
    return F.when(c > NODATA_AT_MOST[feed], c)


def filter_period(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows with ``col`` inside [start, end]; start after end is an error."""
    if start > end:
        raise ValueError(f"period starts after it ends: {start} > {end}")
    return df.where(F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def filter_years(df: DataFrame, col: str, first: int, last: int) -> DataFrame:
    """Rows whose date falls in the inclusive year range; null dates fall out.
    Written as a range of two date literals so it pushes down to the scan."""
    return df.where(
        F.col(col).between(F.make_date(F.lit(first), F.lit(1), F.lit(1)), F.make_date(F.lit(last), F.lit(12), F.lit(31)))
    )


def filter_bbox(
    cells: DataFrame, lat_bounds: tuple[float, float], lon_bounds: tuple[float, float], grid_max_lon: Column | None = None
) -> DataFrame:
    """Cells inside an inclusive box, bounds in any order; on a 0..360 grid
    (``grid_max_lon`` above 180) cell longitudes are compared on -180..180."""
    la, lb = sorted(lat_bounds)
    oa, ob = sorted(lon_bounds)
    lon = unwrap_longitude("lon", grid_max_lon) if grid_max_lon is not None else F.col("lon")
    return cells.where(F.col("lat").between(la, lb) & lon.between(oa, ob))


def filter_season(df: DataFrame, estacion: str, anio_estacional: int | None = None) -> DataFrame:
    """Rows of one season, optionally of one seasonal year."""
    cond = F.col("estacion") == estacion
    if anio_estacional is not None:
        cond = cond & (F.col("anio_estacional") == anio_estacional)
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols`` removed."""
    return df.dropna(subset=list(cols))


def long_rows(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """One row per row of ``df`` and column of ``columns``: its name and value.

    The same rows as ``DataFrame.unpivot``, which forgets how its input is laid
    out; here rows of one place stay together and need no second exchange.
    """
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns]
    return df.select(*ids, F.inline(F.array(*pairs)))
