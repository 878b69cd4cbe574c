"""Check-processing operations: routing outgoing items, scanning batch
outcomes and error lines, daily summaries per route, retries and
processing-time percentiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.functions.dates import calendar_day, ntz_micros, timestamp_lit
from concord.operators.joins import lookup
from concord.sources.tables import read_table


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "check_items")


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "routes")


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scan_attempts")


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scan_batches")


def route_items(spark: SparkSession, tables_dir: str, default_route: str = "default") -> DataFrame:
    """Every distinct outgoing item with the route of its payor routing
    number (exact text match), else ``default_route``."""
    distinct = items(spark, tables_dir).select("item_id", "routing_number").distinct()
    return lookup(distinct, routes(spark, tables_dir), "routing_number", "route", default_route)


def unrouted_routing_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payor routing numbers of outgoing items that no route lists, so they
    take the default route: per number, distinct items and their amount.

    Items are reduced to (routing number, count, amount) before the
    anti-join with the routes table, so the join sees one row per number.
    """
    distinct = items(spark, tables_dir).select("item_id", "routing_number", "amount").distinct()
    per_number = distinct.groupBy("routing_number").agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount").alias("total_amount"))
    listed = routes(spark, tables_dir).select("routing_number")
    return per_number.join(listed, "routing_number", "left_anti")


def route_volume_daily(spark: SparkSession, tables_dir: str,
                       default_route: str = "default") -> DataFrame:
    """Outgoing item count and amount per business date and route."""
    distinct = (items(spark, tables_dir)
                .select("item_id", "business_date", "routing_number", "amount").distinct())
    routed = lookup(distinct, routes(spark, tables_dir), "routing_number", "route", default_route)
    return (routed.groupBy("business_date", "route")
                  .agg(F.count(F.lit(1)).alias("items"), F.sum("amount").alias("total_amount")))


def succeeded(c: str = "success") -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: ``completed`` or ``no_checks``, successes and failures.

    Attempts are summed per batch first (partial aggregation on each task),
    then joined to the batch list, so a busy batch is never gathered raw.
    """
    per_batch = (attempts(spark, tables_dir).select("batch_id", "success")
                 .groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(succeeded()).alias("ok")))
    joined = batches(spark, tables_dir).select("batch_id").join(per_batch, "batch_id", "left")
    return joined.select(
        "batch_id",
        F.when(F.col("n").isNull(), F.lit("no_checks")).otherwise(F.lit("completed")).alias("status"),
        F.coalesce(F.col("ok"), F.lit(0)).cast("long").alias("processed"),
        F.coalesce(F.col("n") - F.col("ok"), F.lit(0)).cast("long").alias("errors"))


def batch_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``Check {item_id}: {error}`` line per failed attempt of a known batch."""
    failed = attempts(spark, tables_dir).filter(~succeeded())
    known = failed.join(batches(spark, tables_dir).select("batch_id"), "batch_id", "left_semi")
    line = F.concat(F.lit("Check "), F.coalesce(F.col("item_id").cast("string"), F.lit("")),
                    F.lit(": "), F.coalesce(F.col("error"), F.lit("")))
    return known.select("attempt_id", "batch_id", line.alias("line"))


def clean_route(c: str = "route") -> Column:
    """Route label trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(c)))


def daily_operations_from(df: DataFrame) -> DataFrame:
    """The daily summary per (day, route) of a frame of scanning attempts."""
    ok = succeeded()
    grouped = (df.filter(F.col("ts").isNotNull())
                 .groupBy(calendar_day("ts").alias("day"), clean_route().alias("route"))
                 .agg(F.count(F.lit(1)).alias("received"),
                      F.count_if(ok).alias("processed"),
                      F.avg(F.when(ok, F.col("processing_ms"))).alias("avg_processing_ms"),
                      F.max(F.when(ok, F.col("ts"))).alias("last_processed_at"),
                      F.sum(F.when(ok, F.col("amount"))).alias("total_amount")))
    return grouped.select(
        "day", "route", "received", "processed",
        (F.col("received") - F.col("processed")).alias("errors"),
        (F.col("processed") / F.col("received")).alias("success_rate"),
        "avg_processing_ms", "last_processed_at", "total_amount")


def daily_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and route: received, processed, errors, success rate, mean
    processing time, last processed time and amount of successes."""
    df = attempts(spark, tables_dir).select("ts", "route", "success", "processing_ms", "amount")
    return daily_operations_from(df)


def operations_restatements(spark: SparkSession, tables_dir: str,
                            known_at: dt.datetime = dt.datetime(2026, 9, 30)) -> DataFrame:
    """Daily summary figures that changed after a reporting cutoff because
    attempts were logged late.

    Per day of ``ts`` and cleaned route (as in the daily summary): received
    and processed counted over attempts logged before ``known_at`` and over
    all attempts.  One row per group whose figures differ.  One aggregation
    with conditional counts.
    """
    df = (attempts(spark, tables_dir).select("ts", "logged_at", "route", "success")
          .filter(F.col("ts").isNotNull()))
    known = F.col("logged_at") < timestamp_lit(known_at)
    grouped = (df.groupBy(calendar_day("ts").alias("day"), clean_route().alias("route"))
                 .agg(F.count_if(known).alias("received_known"),
                      F.count(F.lit(1)).alias("received_final"),
                      F.count_if(known & succeeded()).alias("processed_known"),
                      F.count_if(succeeded()).alias("processed_final")))
    return grouped.filter((F.col("received_known") != F.col("received_final"))
                          | (F.col("processed_known") != F.col("processed_final")))


def item_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scanned item: attempts, first and last time, success, failures."""
    df = (attempts(spark, tables_dir).select("item_id", "ts", "success")
          .filter(F.col("item_id").isNotNull()))
    per_item = df.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count_if(succeeded()).alias("ok"))
    return per_item.select("item_id", "attempts", "first_ts", "last_ts",
                           (F.col("ok") > 0).alias("succeeded"),
                           (F.col("attempts") - F.col("ok")).alias("failures"))


def processing_time_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful processing time
    per day and route.  ``percentile_approx`` keeps a bounded sketch per
    group (rank error 1/accuracy of n) and merges sketches across tasks."""
    df = (attempts(spark, tables_dir).select("ts", "route", "success", "processing_ms")
          .filter(F.col("ts").isNotNull() & succeeded() & F.col("processing_ms").isNotNull()))
    q = F.percentile_approx("processing_ms", [0.5, 0.95], accuracy)
    grouped = (df.groupBy(calendar_day("ts").alias("day"), clean_route().alias("route"))
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return grouped.select("day", "route", "n", F.col("q")[0].cast("long").alias("p50_ms"),
                          F.col("q")[1].cast("long").alias("p95_ms"))


def item_rescans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing items stored more than once (rescans), per file and item,
    with the number of copies and the first and last capture time.

    Copies are counted with one aggregation by file and item; the outgoing
    jobs send each item once, so this shows how much rescanning they absorb.
    """
    per_item = (items(spark, tables_dir).select("file_id", "item_id", "captured_at")
                .groupBy("file_id", "item_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("captured_at").alias("first_captured"),
                     F.max("captured_at").alias("last_captured")))
    return per_item.filter(F.col("copies") > 1)


def scanning_pauses(spark: SparkSession, tables_dir: str, min_pause_minutes: int = 5) -> DataFrame:
    """Periods of at least ``min_pause_minutes`` in which a route saw no attempt.

    Time is cut into slots as long as the shortest pause, so no pause fits inside
    one: the first and last attempt of each slot are all that is shuffled, and a
    route's window holds one row a slot, however many attempts there were.
    """
    width = min_pause_minutes * 60_000_000
    at = ntz_micros("ts")
    slots = (attempts(spark, tables_dir).filter("ts IS NOT NULL AND route IS NOT NULL")
             .groupBy(F.lower(F.trim("route")).alias("route"), F.floor(at / width).alias("slot"))
             .agg(F.min(F.struct(at.alias("at"), F.col("ts"))).alias("first"), F.max(F.struct(at.alias("at"), F.col("ts"))).alias("last")))
    before = F.lag("last").over(Window.partitionBy("route").orderBy("slot"))
    length = F.col("first.at") - F.col("before.at")
    return (slots.withColumn("before", before).filter(length >= width)
                 .select("route", F.col("before.ts").alias("paused_from"), F.col("first.ts").alias("resumed_at"),
                         F.floor(length / 1_000_000).alias("seconds")))


ROUTE_ITEMS_SQL = """
SELECT i.item_id, i.routing_number, coalesce(r.route, 'default')
FROM (SELECT DISTINCT item_id, routing_number FROM check_items) i
LEFT JOIN routes r ON r.routing_number = i.routing_number
"""

ROUTE_VOLUME_DAILY_SQL = """
SELECT business_date, coalesce(r.route, 'default') AS route, count(*), sum(amount)
FROM (SELECT DISTINCT item_id, business_date, routing_number, amount FROM check_items) i
LEFT JOIN routes r ON r.routing_number = i.routing_number
GROUP BY 1, 2
"""

BATCH_OUTCOMES_SQL = """
SELECT b.batch_id, CASE WHEN count(a.attempt_id) = 0 THEN 'no_checks' ELSE 'completed' END,
       count(a.attempt_id) FILTER (WHERE a.success),
       count(a.attempt_id) FILTER (WHERE a.success IS NOT TRUE)
FROM scan_batches b LEFT JOIN scan_attempts a ON a.batch_id = b.batch_id
GROUP BY 1
"""

BATCH_ERROR_LINES_SQL = """
SELECT attempt_id, batch_id,
       'Check ' || coalesce(CAST(item_id AS VARCHAR), '') || ': ' || coalesce(error, '')
FROM scan_attempts
WHERE success IS NOT TRUE AND batch_id IN (SELECT batch_id FROM scan_batches)
"""

DAILY_OPERATIONS_SQL = """
SELECT CAST(ts AS DATE) AS day, lower(trim(route, ' ')) AS route, count(*) AS received,
       count(*) FILTER (WHERE success) AS processed,
       count(*) - count(*) FILTER (WHERE success) AS errors,
       (count(*) FILTER (WHERE success)) / count(*) AS success_rate,
       avg(processing_ms) FILTER (WHERE success), max(ts) FILTER (WHERE success),
       sum(amount) FILTER (WHERE success)
FROM scan_attempts WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ITEM_RETRY_SUMMARY_SQL = """
SELECT item_id, count(*), min(ts), max(ts), count(*) FILTER (WHERE success) > 0,
       count(*) FILTER (WHERE success IS NOT TRUE)
FROM scan_attempts WHERE item_id IS NOT NULL GROUP BY 1
"""

ITEM_RESCANS_SQL = """
SELECT file_id, item_id, count(*), min(captured_at), max(captured_at)
FROM check_items GROUP BY 1, 2 HAVING count(*) > 1
"""

OPERATIONS_RESTATEMENTS_SQL = """
SELECT * FROM (
  SELECT CAST(ts AS DATE) AS day, lower(trim(route, ' ')) AS route,
         count(*) FILTER (WHERE logged_at < TIMESTAMP '2026-09-30 00:00:00') AS received_known,
         count(*) AS received_final,
         count(*) FILTER (WHERE logged_at < TIMESTAMP '2026-09-30 00:00:00' AND success)
           AS processed_known,
         count(*) FILTER (WHERE success) AS processed_final
  FROM scan_attempts WHERE ts IS NOT NULL GROUP BY 1, 2) t
WHERE received_known <> received_final OR processed_known <> processed_final
"""

UNROUTED_ROUTING_NUMBERS_SQL = """
SELECT routing_number, count(*), sum(amount)
FROM (SELECT DISTINCT item_id, routing_number, amount FROM check_items) i
WHERE routing_number NOT IN (SELECT routing_number FROM routes)
GROUP BY 1
"""

SCANNING_PAUSES_SQL = """
WITH a AS (SELECT DISTINCT lower(trim(route, ' ')) AS route, ts FROM scan_attempts WHERE ts IS NOT NULL AND route IS NOT NULL),
     n AS (SELECT route, ts, lead(ts) OVER (PARTITION BY route ORDER BY ts) AS next FROM a)
SELECT route, ts, next, (epoch_us(next) - epoch_us(ts)) // 1000000
FROM n WHERE next >= ts + INTERVAL 5 MINUTE
"""
