"""Running totals within a group, computed without gathering the group.

Rows are range-partitioned on (group, order), so a large group spans many
tasks.  Each task sums its own slice of a group (a window over one task's
slice, bounded by the partition size); the slices' totals, one small row
per task and group, give every slice its offset.  The partitioned keys are
checkpointed first: a recomputed range exchange may sample different
bounds, and the slice totals must describe the same slices as the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from concord.session import ensure_checkpoint_dir


def running_total(df: DataFrame, group: str, order: Sequence[str], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group``
    up to and including this one, in ``order`` order.  ``(group, *order)``
    must be unique.  Only ``group``, ``order``, ``value`` and ``out`` are kept.
    ``value`` may be a struct of numbers; ``out`` then holds the sum of each.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (df.select(group, *order, value)
              .repartitionByRange(n, group, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    kind = keys.schema[value].dataType
    fields = [f"{value}.{name}" for name in kind.names] if isinstance(kind, StructType) else [value]

    def combine(columns: list[Column]) -> Column:
        return F.struct(*[c.alias(n) for c, n in zip(columns, kind.names)]) if len(fields) > 1 else columns[0]

    upto = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = keys.select("*", *[F.sum(f).over(upto).alias(f"_local{i}") for i, f in enumerate(fields)])
    slices = keys.groupBy("_pid", group).agg(*[F.sum(f).alias(f"_slice{i}") for i, f in enumerate(fields)])
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", group, *[F.coalesce(F.sum(f"_slice{i}").over(before), F.lit(0)).alias(f"_offset{i}")
                                             for i in range(len(fields))])
    totals = combine([F.col(f"_offset{i}") + F.col(f"_local{i}") for i in range(len(fields))])
    return local.join(offsets, ["_pid", group]).select(group, *order, value, totals.alias(out))
