"""Jobs that load delivered files into stored tables and set aside what they
cannot read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampaclima.plans.grids import PERIOD
from pampaclima.session import checkpoint_root
from pampaclima.sources import feeds, files
from pampaclima.sources.store import ProductStore
from pampaclima.sources.tables import read_table


def feed_file_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All delivered rain files as one typed monthly table.

    Stores ``rain_feed``, ``rejected_lines`` (more fields than the header) and
    ``unreadable_files`` (no table with a date column) in ``store``, by default
    ``feeds`` in the shared checkpoint folder.
    """
    lines = read_table(spark, root, "feed_lines")
    rows = feeds.split_lines(lines)
    fits = F.size("fields") <= F.size("names")
    run = ProductStore(spark, store or f"{checkpoint_root(spark)}/feeds").refresh()
    stored = run.write("rain_feed", feeds.typed_rain(rows.where(fits)))
    run.write("rejected_lines", rows.where(~fits).select("file", "line_no", "text"))
    run.write("unreadable_files", feeds.file_headers(lines).where("sep is null").select("file"))
    run.publish()
    return stored


def raster_archive(
    spark: SparkSession, pattern: str, store: str, start: str = PERIOD[0], end: str = PERIOD[1],
    decoder: files.RasterDecoder = files.npz_raster_decoder,
) -> DataFrame:
    """The strips of an archive's monthly rasters in the period.

    Each file is decoded once; ``store`` keeps the result as ``rasters`` and
    the files that could not be read as ``damaged_rasters``.
    """
    run = ProductStore(spark, store).refresh()
    loaded = run.write("rasters", files.load_rasters(spark, pattern, start, end, decoder))
    run.write("damaged_rasters", loaded.where("error is not null").select("path", "fecha", "error"))
    run.publish()
    return loaded.where("error is null").drop("path", "error")
