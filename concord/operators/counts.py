"""Row counts per system, side by side, and their agreement.

All counts come from one pass over a system-tagged frame: one conditional
count per system in a single global aggregate, so the scan is shared and a
system without rows counts 0 instead of vanishing (as it would after a
group-by).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_columns(systems: Sequence[str], column: str = "system",
                  suffix: str = "_count") -> list[Column]:
    return [F.count_if(F.col(column) == F.lit(name)).alias(f"{name}{suffix}")
            for name in systems]


def counts_wide(df: DataFrame, systems: Sequence[str], column: str = "system") -> DataFrame:
    """One row with a ``<system>_count`` column per system, in the given order."""
    return df.agg(*count_columns(systems, column))


def counts_long(df: DataFrame, systems: Sequence[str], column: str = "system") -> DataFrame:
    """One row per listed system: ``system, n``; an empty system gives 0."""
    wide = df.agg(*[F.count_if(F.col(column) == F.lit(s)).alias(f"c{i}")
                    for i, s in enumerate(systems)])
    pairs = F.array(*[F.struct(F.lit(s).alias("system"), F.col(f"c{i}").alias("n"))
                      for i, s in enumerate(systems)])
    return wide.select(F.inline(pairs))


def distinct_count_of(columns: Sequence[str]) -> Column:
    """Number of distinct values among the given (non-NULL) count columns."""
    return F.size(F.array_distinct(F.array(*[F.col(c) for c in columns])))
