"""Read the business tables of a folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` below ``folder``.

    Column pruning and filters applied later reach the Parquet scan, so
    callers select only what they use and never pre-load a table.
    """
    return spark.read.parquet(table_path(folder, name))
