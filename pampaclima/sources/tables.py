"""Reading the stored input tables.

Each input is a Parquet dataset named after the table under one root folder.
Reads are lazy: column pruning and filters written later in a job reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
