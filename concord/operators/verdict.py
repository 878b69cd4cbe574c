"""Verdicts: turn compared rows and a discrepancy flag into a status row.

A check's summary is one row of ``validation_status, message,
compared_count, discrepancy_count``.  ``FAILED`` when any discrepancy is
found, ``PASSED`` otherwise, and ``ERROR`` (counts NULL) when the check could
not be evaluated.  Summaries are built lazily from aggregates so only one
row ever reaches the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSED, FAILED, ERROR = "PASSED", "FAILED", "ERROR"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("validation_status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("compared_count", T.LongType()),
    T.StructField("discrepancy_count", T.LongType()),
])


class CheckResult(NamedTuple):
    """A check's one-row summary and its discrepancy rows (lazy frames).

    ``record`` is what to store of the discrepancies where the rows themselves
    could be far more than the table has: they can be formed from it again.
    """
    summary: DataFrame
    details: DataFrame | None = None
    record: DataFrame | None = None


def status_message(n: Column, fail_template: str, pass_message: str) -> tuple[Column, Column]:
    """Status and message from a discrepancy count column.

    ``fail_template`` holds one ``%d`` for the count.
    """
    status = F.when(n > 0, F.lit(FAILED)).otherwise(F.lit(PASSED))
    message = F.when(n > 0, F.format_string(fail_template, n)).otherwise(F.lit(pass_message))
    return status, message


def verdict(compared: DataFrame, is_discrepant: Column, fail_template: str,
            pass_message: str) -> DataFrame:
    """One summary row over ``compared``: its row count and flagged rows.

    A NULL flag is not a discrepancy.  No rows at all gives PASSED, 0, 0.
    """
    counts = compared.agg(F.count(F.lit(1)).alias("compared_count"),
                          F.count_if(F.coalesce(is_discrepant, F.lit(False))).alias("discrepancy_count"))
    status, message = status_message(F.col("discrepancy_count"), fail_template, pass_message)
    return counts.select(status.alias("validation_status"), message.alias("message"),
                         "compared_count", "discrepancy_count")


def error_summary(spark: SparkSession, message: str) -> DataFrame:
    """The ERROR row: status, message, NULL counts."""
    return spark.createDataFrame([(ERROR, message, None, None)], SUMMARY_SCHEMA)


def error_text(exc: BaseException) -> str:
    """The whole text of an error, or its class when it has none."""
    return str(exc).strip() or exc.__class__.__name__
