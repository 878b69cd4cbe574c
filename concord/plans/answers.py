"""The standard checks on answers that each database has worked out itself.

Only counts, daily totals and low-stock rows leave the databases; the raw
tables stay where they are.  Answers are compared as given.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.plans import checks
from concord.plans.suite import Check, run_suite
from concord.sources.systems import tag_systems

Answers = Mapping[str, Callable[[], DataFrame]]  # by system, fetched when its check runs


def count_answers_check(counts: Answers) -> checks.CheckResult:
    """``counts`` gives one row with the column ``customer_count`` per system."""
    found = tag_systems({system: fetch().select("customer_count") for system, fetch in counts.items()})
    answer = {system: F.max(F.when(F.col("system") == system, F.col("customer_count"))) for system in counts}
    wide = found.agg(*[F.coalesce(count, F.raise_error(F.lit(f"no count from {system}"))).cast("long")
                       .alias(f"{system}_count") for system, count in answer.items()])
    return checks.judge_counts(wide, list(counts))


def revenue_answers_check(revenue: Answers, base: str, other: str, pct=1) -> checks.CheckResult:
    """``revenue`` gives ``date, daily_revenue`` per system, a row per day."""
    left, right = (revenue[system]().select(F.to_date("date").alias("date"), F.lit(1).alias(f"n_{side}"),
                                            F.col("daily_revenue").alias(f"total_{side}"))
                   for system, side in ((base, "base"), (other, "other")))
    daily = left.join(right, "date", "full").fillna(0, ["n_base", "n_other"])
    return checks.judge_daily_totals(daily, base, other, pct)


def stock_answers_check(stock: Answers, left: str, right: str) -> checks.CheckResult:
    """``stock`` gives the low-stock rows per system: ``product_id,
    product_name, current_stock, last_updated``."""
    return checks.reconcile_rows(tag_systems({system: stock[system]() for system in (left, right)}), left, right)


def validate_answers(spark: SparkSession, counts: Answers, revenue: Answers, stock: Answers) -> DataFrame:
    """The three checks' verdicts.  An answer that can't be had makes only its
    own check ERROR."""
    return run_suite(spark, [
        Check("customer_data", lambda: count_answers_check(counts)),
        Check("revenue_data", lambda: revenue_answers_check(revenue, "postgres", "snowflake")),
        Check("inventory_levels", lambda: stock_answers_check(stock, "postgres", "oracle"),
              checks.INVENTORY_ERROR_PREFIX),
    ]).report
