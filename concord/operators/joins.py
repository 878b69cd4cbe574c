"""Joins with lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, table: DataFrame, key: str, value: str, default: str,
           out: str | None = None) -> DataFrame:
    """Left-join a unique-key lookup table; unmatched rows take ``default``.

    Spark broadcasts the table when its measured size allows and shuffles
    otherwise.
    """
    entries = table.select(F.col(key).alias("__k"), F.col(value).alias("__v"))
    joined = df.join(entries, df[key] == entries["__k"], "left")
    return joined.withColumn(out or value, F.coalesce(F.col("__v"), F.lit(default))).drop("__k", "__v")
