"""Run the validation suite on every micro-batch of arriving transactions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concord.functions.dates import calendar_day, timestamp_lit
from concord.plans import checks
from concord.plans.suite import Check, run_suite
from concord.sources.versions import read_batch_before, write_batch
from concord.streaming.common import start


def arrived_suite(spark: SparkSession, totals: DataFrame, tables_dir: str, as_of=checks.DEFAULT_AS_OF) -> list[Check]:
    """The standard suite over the transactions that have arrived so far.

    Revenue is judged on ``totals`` (``system, transaction_date, amount``, one
    row per system and day), customers and stock on their tables.
    """
    return [
        Check("customer_data", lambda: checks.customer_check(spark, tables_dir, as_of)),
        Check("revenue_data", lambda: checks.reconcile_daily_totals(totals, "postgres", "snowflake", as_of)),
        Check("inventory_levels", lambda: checks.inventory_check(spark, tables_dir), checks.INVENTORY_ERROR_PREFIX),
    ]


def append_verdicts(spark: SparkSession, tables_dir: str, table: str,
                    as_of=checks.DEFAULT_AS_OF) -> Callable[[DataFrame, int], None]:
    """A batch writer: add the batch's transactions to the daily totals of those
    that arrived before, evaluate the suite and write its report rows.

    Each batch writes the totals up to it (``<table>_totals``), so the next one
    reads a single small table, however long the stream has run.  Totals and
    report rows of a batch that is run again count once.
    """
    totals_path = f"{table.rstrip('/')}_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(batch_id).cast("long").alias("batch_id")
        rows = batch.select("system", calendar_day("transaction_date").cast("timestamp_ntz").alias("transaction_date"), "amount")
        before = read_batch_before(spark, totals_path, batch_id)
        arrived = rows if before is None else rows.unionByName(before)
        totals = arrived.groupBy("system", "transaction_date").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
        totals = write_batch(totals, totals_path, batch_id)
        report = run_suite(spark, arrived_suite(spark, totals, tables_dir, as_of)).report
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        write_batch(report.select("*", timestamp_lit(stamp).alias("run_at"), own), table, batch_id)
    return write


def start_validation_suite(ledger: DataFrame, tables_dir: str, table: str, checkpoint: str,
                           as_of=checks.DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Append the suite's verdict rows, with batch id and run time, to
    ``table`` for every batch of ``ledger``."""
    spark = ledger.sparkSession
    return start(ledger, append_verdicts(spark, tables_dir, table, as_of), checkpoint, "append",
                 available_now, name="validation_suite")
