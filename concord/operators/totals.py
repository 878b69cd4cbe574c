"""Per-day totals of two systems side by side, from one system-tagged frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.functions.dates import calendar_day


def daily_totals(df: DataFrame, ts: str = "transaction_date", amount: str = "amount",
                 by: tuple[str, ...] = ("system",)) -> DataFrame:
    """``SUM(amount)`` per group and calendar day of ``ts``.

    NULL amounts are ignored (an all-NULL group sums to NULL), repeated rows
    count, NULL timestamps form their own NULL-date group, and days without
    rows are absent rather than zero.
    """
    return (df.groupBy(*[F.col(c) for c in by], calendar_day(ts).alias("date"))
              .agg(F.sum(amount).alias("daily_revenue")))


def paired_daily_totals(df: DataFrame, base: str, other: str, side: str = "system",
                        ts: str = "transaction_date", amount: str = "amount") -> DataFrame:
    """Per calendar day: row counts and amount totals of the two sides.

    Columns: ``date, n_base, n_other, total_base, total_other``.  One
    aggregation over both systems (a partial aggregate on every task, then a
    shuffle of one row per day and task), so skewed accounts or days never
    concentrate raw rows in one task.  A side's total is NULL when it has no
    rows that day or only NULL amounts; ``n_*`` tells the two apart.
    """
    is_base = F.col(side) == F.lit(base)
    is_other = F.col(side) == F.lit(other)
    return (df.filter(F.col(side).isin(base, other))
              .groupBy(calendar_day(ts).alias("date"))
              .agg(F.count_if(is_base).alias("n_base"),
                   F.count_if(is_other).alias("n_other"),
                   F.sum(F.when(is_base, F.col(amount))).alias("total_base"),
                   F.sum(F.when(is_other, F.col(amount))).alias("total_other")))
