"""Carry the last known value forward within a group, without gathering it.

Rows are range-partitioned on (group, order), so a long history spans many
tasks.  Each task carries values through its own slice; the last value of every
earlier slice of the group, one small row per task and group, fills the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.session import ensure_checkpoint_dir


def carry_forward(df: DataFrame, group: str, order: Sequence[str], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the row's ``group`` up to and
    including this row, in ``order`` order; NULL before the first.

    Rows equal in ``order`` lie in one task; among them the order is open.
    The slices are checkpointed, as a range exchange that is run again may
    choose other bounds.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(n, group, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.withColumn("_own", F.last(value, ignorenulls=True).over(inside))
    key = F.struct(*order)
    ends = rows.groupBy("_slice", group).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), key)).alias("_end"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(F.col("_slice").alias("_at"), F.col(group).alias("_group"),
                         F.last("_end", ignorenulls=True).over(before).alias("_start"))
    same = (F.col("_slice") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))
    return (carried.join(starts, same).withColumn(out, F.coalesce("_own", "_start"))
                   .drop("_slice", "_own", "_at", "_group", "_start"))
