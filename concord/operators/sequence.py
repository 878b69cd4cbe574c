"""Positions within a group, computed without gathering the group.

A ``row_number`` window partitioned by the group sends each whole group to
one task.  The position is instead a running count over range-partitioned
keys (``operators.prefix.running_total``), so a large group spans many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators.prefix import running_total


def position_within(df: DataFrame, group: str, order: str, out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its ``group`` when
    ordered by ``order``.  (group, order) must be unique."""
    ones = df.select(group, order, F.lit(1).alias("_one"))
    counted = running_total(ones, group, [order], "_one", "_pos", partitions)
    positions = counted.select(F.col(group).alias("_group"), F.col(order).alias("_order"),
                               F.col("_pos").cast("int").alias(out))
    return (df.join(positions, (F.col(group) == F.col("_group")) & (F.col(order) == F.col("_order")))
              .drop("_group", "_order"))
