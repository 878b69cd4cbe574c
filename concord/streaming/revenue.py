"""Daily revenue of two systems and their tolerance verdict, kept current
as ledger rows arrive (late rows included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concord.functions.compare import beyond_tolerance
from concord.functions.dates import calendar_day, ntz_micros
from concord.sources.versions import read_version, write_version
from concord.streaming.common import start


def daily_totals_stream(ledger: DataFrame, base: str = "postgres",
                        other: str = "snowflake") -> DataFrame:
    """Running per-day totals of the two systems.

    No watermark: a day's state is one small row, so every day stays open
    and a row posted weeks late still updates its day.
    """
    is_b, is_o = F.col("system") == base, F.col("system") == other
    return (ledger.filter(F.col("transaction_date").isNotNull() & F.col("system").isin(base, other))
                  .groupBy(calendar_day("transaction_date").alias("date"))
                  .agg(F.sum(F.when(is_b, F.col("amount"))).alias("daily_revenue_pg"),
                       F.sum(F.when(is_o, F.col("amount"))).alias("daily_revenue_sf")))


def start_revenue_reconcile(ledger: DataFrame, sink: str, checkpoint: str,
                            base: str = "postgres", other: str = "snowflake",
                            available_now: bool = True,
                            allowed_lateness: str | None = None) -> StreamingQuery:
    """Keep the per-day totals table at ``sink`` current.

    By default every day stays open (complete output, nothing dropped).
    With ``allowed_lateness`` (for example "3 days") the stream keeps state
    only for days within that much of the newest transaction time seen:
    older days are final, their state is dropped, and rows arriving for them
    later are dropped too.  Changed days are then upserted into the sink.
    """
    if allowed_lateness is None:
        totals = daily_totals_stream(ledger, base, other)
        return start(totals, lambda batch, batch_id: write_version(batch, sink), checkpoint, "complete", available_now,
                     name="revenue_reconcile")
    is_b, is_o = F.col("system") == base, F.col("system") == other
    # watermarks need a zoned timestamp: the wall time read as UTC, built
    # from its calendar parts so the session zone plays no part
    event_time = F.timestamp_micros(ntz_micros("transaction_date")).alias("event_time")
    windowed = (ledger.filter(F.col("transaction_date").isNotNull()
                              & F.col("system").isin(base, other))
                      .select(event_time, "system", "amount")
                      .withWatermark("event_time", allowed_lateness)
                      .groupBy(F.window("event_time", "1 day"))
                      .agg(F.sum(F.when(is_b, F.col("amount"))).alias("daily_revenue_pg"),
                           F.sum(F.when(is_o, F.col("amount"))).alias("daily_revenue_sf")))
    epoch_day = (F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int")
    days = windowed.select(F.date_from_unix_date(epoch_day).alias("date"),
                           "daily_revenue_pg", "daily_revenue_sf")
    return start(days, upsert_days(days.sparkSession, sink), checkpoint, "update", available_now,
                 name="revenue_reconcile")


def upsert_days(spark: SparkSession, sink: str):
    """A batch writer replacing the sink's rows for the days in the batch.

    The merged rows become a new version of the sink, so a batch that fails
    leaves the old rows in place; a re-run batch writes the same rows again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        current = read_version(spark, sink)
        if current is not None:
            batch = current.join(batch.select("date"), "date", "left_anti").unionByName(batch)
        write_version(batch, sink)
    return write


def revenue_verdicts(spark: SparkSession, sink: str, pct=1) -> DataFrame:
    """The per-day totals with their verdict: NULL when a side has no total."""
    totals = read_version(spark, sink)
    rule = beyond_tolerance("daily_revenue_pg", "daily_revenue_sf", pct)
    return totals.select("date", "daily_revenue_pg", "daily_revenue_sf", rule.alias("discrepant"))
