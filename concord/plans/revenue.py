"""Ledger jobs: daily series, their alignment and tolerance, date flags,
late postings, restatements and per-account totals.

All read ``ledger_entries`` (one row per transaction copy, tagged with the
system holding it).  Each job is one scan with the filter and columns pushed
into it, and at most one aggregation whose partial step runs on every task,
so a busy account or day never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.compare import beyond_tolerance, flagged, percent_difference
from concord.functions.dates import calendar_day, midnight_days_back, months_back, timestamp_lit
from concord.operators.totals import daily_totals, paired_daily_totals
from concord.plans.checks import DEFAULT_AS_OF
from concord.sources.tables import read_table



def zero():
    return F.lit(Decimal("0.00"))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_entries")


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per system and calendar day over the whole table."""
    df = ledger(spark, tables_dir).select("system", "transaction_date", "amount")
    return daily_totals(df)


def aligned_daily_series(spark: SparkSession, tables_dir: str, base: str = "postgres",
                         other: str = "snowflake") -> DataFrame:
    """Days present in both systems, with both totals (NULL date pairs with
    NULL date).  Columns ``date, daily_revenue_pg, daily_revenue_sf``."""
    df = ledger(spark, tables_dir).select("system", "transaction_date", "amount")
    daily = paired_daily_totals(df, base, other)
    return (daily.filter((F.col("n_base") > 0) & (F.col("n_other") > 0))
                 .select("date", F.col("total_base").alias("daily_revenue_pg"),
                         F.col("total_other").alias("daily_revenue_sf")))


def join_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align postgres and snowflake daily revenue on date (inner)."""
    return aligned_daily_series(spark, tables_dir)


def percent_difference_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage difference of snowflake from postgres for every shared day."""
    return aligned_daily_series(spark, tables_dir).withColumn(
        "diff_percentage", percent_difference("daily_revenue_pg", "daily_revenue_sf"))


def filter_tolerance(spark: SparkSession, tables_dir: str, pct=1) -> DataFrame:
    """Shared days whose totals differ by more than ``pct`` % of postgres."""
    aligned = aligned_daily_series(spark, tables_dir)
    return aligned.filter(flagged(beyond_tolerance("daily_revenue_pg", "daily_revenue_sf", pct)))


def filter_trailing_days(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         days: int = 7) -> DataFrame:
    """Every ledger row at or after midnight of ``as_of - days``; no upper
    bound.  The cutoff is a literal, so it reaches the Parquet scan."""
    return ledger(spark, tables_dir).filter(
        F.col("transaction_date") >= midnight_days_back(as_of, days))


def date_functions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ledger row: its calendar day and the trailing week / month flags."""
    df = ledger(spark, tables_dir)
    day = calendar_day("transaction_date")
    return df.select("entry_id", "system", day.alias("day"),
                     (F.col("transaction_date") >= midnight_days_back(as_of, 7)).alias("in_week"),
                     (day >= months_back(as_of, 1)).alias("in_month"))


def late_postings(spark: SparkSession, tables_dir: str, grace_days: int = 1) -> DataFrame:
    """Rows posted more than ``grace_days`` calendar days after their
    transaction day, counted and summed per system and transaction day."""
    df = ledger(spark, tables_dir).select("system", "transaction_date", "posted_at", "amount")
    day = calendar_day("transaction_date")
    late = df.filter(F.col("transaction_date").isNotNull()
                     & (F.datediff(calendar_day("posted_at"), day) > grace_days))
    return (late.groupBy("system", day.alias("date"))
                .agg(F.count(F.lit(1)).alias("late_rows"), F.sum("amount").alias("late_amount")))


def revenue_restatements(spark: SparkSession, tables_dir: str,
                         known_at: dt.datetime = dt.datetime(2026, 9, 30)) -> DataFrame:
    """Daily totals as known at ``known_at`` against the final totals, where
    late postings changed them."""
    df = ledger(spark, tables_dir).select("system", "transaction_date", "posted_at", "amount")
    known = F.col("posted_at") < timestamp_lit(known_at)
    totals = (df.filter(F.col("transaction_date").isNotNull())
                .groupBy("system", calendar_day("transaction_date").alias("date"))
                .agg(F.coalesce(F.sum(F.when(known, F.col("amount"))), zero()).alias("total_known"),
                     F.coalesce(F.sum("amount"), zero()).alias("total_final")))
    return totals.filter(F.col("total_known") != F.col("total_final"))


def account_revenue_reconcile(spark: SparkSession, tables_dir: str, base: str = "postgres",
                              other: str = "snowflake") -> DataFrame:
    """Accounts whose whole-period totals differ between the two systems.

    One aggregation by account with conditional sums: the busiest account is
    pre-summed on every task before the shuffle, so it costs no more than
    any other key.
    """
    df = ledger(spark, tables_dir).select("system", "account_id", "amount")
    totals = (df.filter(F.col("system").isin(base, other))
                .groupBy("account_id")
                .agg(F.coalesce(F.sum(F.when(F.col("system") == base, F.col("amount"))), zero())
                      .alias("total_pg"),
                     F.coalesce(F.sum(F.when(F.col("system") == other, F.col("amount"))), zero())
                      .alias("total_sf")))
    return (totals.withColumn("difference", F.col("total_sf") - F.col("total_pg"))
                  .filter(F.col("difference") != 0))


def account_daily_reconcile(spark: SparkSession, tables_dir: str, base: str = "postgres",
                            other: str = "snowflake") -> DataFrame:
    """Per account and transaction day, the totals of the two systems where
    they differ (a side without amounts totals 0).

    Narrows a failed daily revenue check down to the accounts behind it.
    One aggregation keyed by account and day; the busy account is pre-summed
    on every task.
    """
    df = ledger(spark, tables_dir).select("system", "account_id", "transaction_date", "amount")
    totals = (df.filter(F.col("system").isin(base, other) & F.col("transaction_date").isNotNull())
                .groupBy("account_id", calendar_day("transaction_date").alias("date"))
                .agg(F.coalesce(F.sum(F.when(F.col("system") == base, F.col("amount"))), zero())
                      .alias("total_pg"),
                     F.coalesce(F.sum(F.when(F.col("system") == other, F.col("amount"))), zero())
                      .alias("total_sf")))
    return (totals.withColumn("difference", F.col("total_sf") - F.col("total_pg"))
                  .filter(F.col("difference") != 0))


# DuckDB statements of the expected results, over the tables as views.

DAILY_SERIES_SQL = """
WITH d AS (
  SELECT CAST(transaction_date AS DATE) AS date,
         count(*) FILTER (WHERE system = 'postgres') AS n_pg,
         count(*) FILTER (WHERE system = 'snowflake') AS n_sf,
         sum(amount) FILTER (WHERE system = 'postgres') AS daily_revenue_pg,
         sum(amount) FILTER (WHERE system = 'snowflake') AS daily_revenue_sf
  FROM ledger_entries GROUP BY 1)
SELECT date, daily_revenue_pg, daily_revenue_sf FROM d WHERE n_pg > 0 AND n_sf > 0
"""

DAILY_REVENUE_SQL = """
SELECT system, CAST(transaction_date AS DATE) AS date, sum(amount) AS daily_revenue
FROM ledger_entries GROUP BY 1, 2
"""

PERCENT_DIFFERENCE_SQL = f"""
SELECT *, CASE WHEN daily_revenue_pg <> 0 THEN
       abs(CAST(daily_revenue_pg - daily_revenue_sf AS DOUBLE) / CAST(daily_revenue_pg AS DOUBLE)) * 100
       END AS diff_percentage
FROM ({DAILY_SERIES_SQL}) s
"""

FILTER_TOLERANCE_SQL = f"""
SELECT * FROM ({DAILY_SERIES_SQL}) s
WHERE abs(daily_revenue_pg - daily_revenue_sf) * 100 > abs(daily_revenue_pg)
"""

FILTER_TRAILING_DAYS_SQL = """
SELECT * FROM ledger_entries WHERE transaction_date >= TIMESTAMP '2026-09-23 00:00:00'
"""

DATE_FUNCTIONS_SQL = """
SELECT entry_id, system, CAST(transaction_date AS DATE) AS day,
       transaction_date >= TIMESTAMP '2026-09-23 00:00:00' AS in_week,
       CAST(transaction_date AS DATE) >= DATE '2026-08-30' AS in_month
FROM ledger_entries
"""

LATE_POSTINGS_SQL = """
SELECT system, CAST(transaction_date AS DATE) AS date, count(*) AS late_rows,
       sum(amount) AS late_amount
FROM ledger_entries
WHERE transaction_date IS NOT NULL
  AND CAST(posted_at AS DATE) - CAST(transaction_date AS DATE) > 1
GROUP BY 1, 2
"""

REVENUE_RESTATEMENTS_SQL = """
SELECT * FROM (
  SELECT system, CAST(transaction_date AS DATE) AS date,
         coalesce(sum(amount) FILTER (WHERE posted_at < TIMESTAMP '2026-09-30 00:00:00'), 0) AS total_known,
         coalesce(sum(amount), 0) AS total_final
  FROM ledger_entries WHERE transaction_date IS NOT NULL GROUP BY 1, 2) t
WHERE total_known <> total_final
"""

ACCOUNT_REVENUE_RECONCILE_SQL = """
SELECT * FROM (
  SELECT account_id,
         coalesce(sum(amount) FILTER (WHERE system = 'postgres'), 0) AS total_pg,
         coalesce(sum(amount) FILTER (WHERE system = 'snowflake'), 0) AS total_sf,
         coalesce(sum(amount) FILTER (WHERE system = 'snowflake'), 0)
           - coalesce(sum(amount) FILTER (WHERE system = 'postgres'), 0) AS difference
  FROM ledger_entries WHERE system IN ('postgres', 'snowflake') GROUP BY 1) t
WHERE difference <> 0
"""

ACCOUNT_DAILY_RECONCILE_SQL = """
SELECT * FROM (
  SELECT account_id, CAST(transaction_date AS DATE) AS date,
         coalesce(sum(amount) FILTER (WHERE system = 'postgres'), 0) AS total_pg,
         coalesce(sum(amount) FILTER (WHERE system = 'snowflake'), 0) AS total_sf,
         coalesce(sum(amount) FILTER (WHERE system = 'snowflake'), 0)
           - coalesce(sum(amount) FILTER (WHERE system = 'postgres'), 0) AS difference
  FROM ledger_entries
  WHERE system IN ('postgres', 'snowflake') AND transaction_date IS NOT NULL
  GROUP BY 1, 2) t
WHERE difference <> 0
"""


REVENUE_GAP_CAUSES_SQL = """
WITH g AS (
    SELECT CAST(transaction_date AS DATE) AS date, entry_id,
           coalesce(sum(amount) FILTER (WHERE system = 'postgres'), 0) AS pg,
           coalesce(sum(amount) FILTER (WHERE system = 'snowflake'), 0) AS sf,
           count(*) FILTER (WHERE system = 'postgres') AS n_pg,
           count(*) FILTER (WHERE system = 'snowflake') AS n_sf
    FROM ledger_entries GROUP BY 1, 2)
SELECT date, CASE WHEN n_sf = 0 THEN 'missing' WHEN n_pg = 0 THEN 'extra'
                  WHEN n_pg <> n_sf THEN 'repeated' ELSE 'amount' END AS cause,
       count(*) AS entries, sum(sf - pg) AS difference
FROM g WHERE pg <> sf GROUP BY 1, 2
"""


def revenue_gap_causes(spark: SparkSession, tables_dir: str, base: str = "postgres",
                       other: str = "snowflake") -> DataFrame:
    """Each day's revenue difference split by cause.

    A transaction's rows of one day are summed per system; where the sums
    differ, the other system lacks it (``missing``), only the other has it
    (``extra``), holds it a different number of times (``repeated``), or holds
    another ``amount``.  The differences of a date add up to the whole gap of
    that date.  Rows without a transaction date form a date of their own.
    """
    is_b, is_o = F.col("system") == base, F.col("system") == other
    zero = F.lit(0).cast("decimal(28,2)")
    entries = (read_table(spark, tables_dir, "ledger_entries")
               .groupBy(calendar_day("transaction_date").alias("date"), "entry_id")
               .agg(F.coalesce(F.sum(F.when(is_b, F.col("amount"))), zero).alias("base_total"),
                    F.coalesce(F.sum(F.when(is_o, F.col("amount"))), zero).alias("other_total"),
                    F.count_if(is_b).alias("n_base"), F.count_if(is_o).alias("n_other"))
               .filter(F.col("base_total") != F.col("other_total")))
    cause = (F.when(F.col("n_other") == 0, "missing").when(F.col("n_base") == 0, "extra")
              .when(F.col("n_base") != F.col("n_other"), "repeated").otherwise("amount"))
    return (entries.groupBy("date", cause.alias("cause"))
                   .agg(F.count("*").alias("entries"),
                        F.sum(F.col("other_total") - F.col("base_total")).cast("decimal(29,2)").alias("difference")))
