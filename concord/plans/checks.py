"""The three reconciliation checks and the user-defined check.

* customer counts: the count of customers created in the trailing month must
  be equal in every system;
* daily revenue: each recent day's total in one system must lie within a
  tolerance of the baseline system's total;
* inventory: products below their reorder point in two systems must hold
  equal stock.

Each check is written against generic system-tagged frames (``reconcile_*``)
and a preset binds it to the business tables and the usual defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.compare import (beyond_tolerance, differs, flagged, nan_to_null,
                                      percent_difference)
from concord.functions.dates import midnight_days_back, months_back, to_pydate
from concord.operators.align import align
from concord.operators.counts import counts_wide, distinct_count_of
from concord.operators.totals import paired_daily_totals
from concord.operators.verdict import (ERROR, FAILED, PASSED, SUMMARY_SCHEMA, CheckResult,
                                       error_text, status_message, verdict)
from concord.session import ensure_checkpoint_dir
from concord.sources.systems import KNOWN_SYSTEMS, check_system_names
from concord.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 9, 30)

CUSTOMER_PASS = "Customer counts match across all systems"
CUSTOMER_FAIL = "Customer counts do not match across systems"
REVENUE_PASS = "Revenue data matches within {pct}% tolerance across systems"
REVENUE_FAIL = "Found %d days with revenue discrepancy > {pct}%%"
INVENTORY_PASS = "Inventory levels match across systems"
INVENTORY_FAIL = "Found %d products with inventory discrepancies"
ERROR_PREFIX = "Error during validation: "
INVENTORY_ERROR_PREFIX = "Error during inventory validation: "

SHORT_NAMES = {"postgres": "pg", "snowflake": "sf", "oracle": "oracle", "teradata": "td"}


def suffix_for(system: str) -> str:
    return "_" + SHORT_NAMES.get(system, system)


def written_once(df: DataFrame, once: bool) -> DataFrame:
    """``df``, checkpointed if several results are to be made from it."""
    if not once:
        return df
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# --------------------------------------------------------------------------
# customer counts


def reconcile_counts(df: DataFrame, systems: Sequence[str], column: str = "system") -> CheckResult:
    """All systems must hold the same number of rows of ``df``.

    Summary: the standard four columns followed by one ``<system>_count``
    column per system.  ``compared_count`` is the number of systems and
    ``discrepancy_count`` the number of distinct counts minus one.
    """
    return judge_counts(counts_wide(df, systems, column), systems)


def judge_counts(wide: DataFrame, systems: Sequence[str]) -> CheckResult:
    """The verdict on one row of ``<system>_count`` columns, wherever the
    counts were made."""
    names = [f"{s}_count" for s in systems]
    distinct = distinct_count_of(names)
    equal = distinct == 1
    summary = wide.select(
        F.when(equal, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("validation_status"),
        F.when(equal, F.lit(CUSTOMER_PASS)).otherwise(F.lit(CUSTOMER_FAIL)).alias("message"),
        F.lit(len(systems)).cast("long").alias("compared_count"),
        (distinct - 1).cast("long").alias("discrepancy_count"),
        *names)
    return CheckResult(summary, wide)


def recent_customers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     months: int = 1, systems: Sequence[str] = KNOWN_SYSTEMS) -> DataFrame:
    names = check_system_names(systems)
    df = read_table(spark, tables_dir, "customer_extracts")
    return df.filter(F.col("system").isin(names)
                     & (F.col("created_date") >= months_back(as_of, months)))


def customer_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   systems: Sequence[str] = KNOWN_SYSTEMS, once: bool = False) -> CheckResult:
    recent = recent_customers(spark, tables_dir, as_of, 1, systems)
    return judge_counts(written_once(counts_wide(recent.select("system"), list(systems), "system"), once), systems)


# --------------------------------------------------------------------------
# daily revenue


def reconcile_daily_totals(df: DataFrame, base: str, other: str, as_of=DEFAULT_AS_OF,
                           days: int | None = 7, pct=1, side: str = "system",
                           ts: str = "transaction_date", amount: str = "amount",
                           value_name: str = "daily_revenue",
                           on_empty: str = "error", once: bool = False) -> CheckResult:
    """Recent daily totals of ``other`` must be within ``pct`` % of ``base``.

    Rows at or after midnight of ``as_of - days`` are kept (no upper bound,
    so ``days`` = 7 spans eight dates plus any future-dated rows); with
    ``days`` None every row counts.  Days on one side only are not
    compared.  Either side without rows gives ERROR, or with ``on_empty``
    "pass" an empty comparison that passes.  With ``once`` the totals are
    written first, so that summary and details share one pass over ``df``.
    """
    recent = df.filter(F.col(ts) >= midnight_days_back(as_of, days)) if days is not None else df
    window = ""
    if days is not None:
        since = to_pydate(as_of) - dt.timedelta(days=days)
        window = f" at or after {since.isoformat()} 00:00:00"
    totals = written_once(paired_daily_totals(recent, base, other, side, ts, amount), once)
    return judge_daily_totals(totals, base, other, pct, value_name, on_empty, window)


def judge_daily_totals(daily: DataFrame, base: str, other: str, pct=1, value_name: str = "daily_revenue",
                       on_empty: str = "error", window: str = "") -> CheckResult:
    """The verdict on daily totals, wherever they were summed.

    ``daily`` has one row per day: ``date``, ``n_base`` and ``n_other`` (0
    where a side lacks the day), ``total_base`` and ``total_other``.
    ``window`` ends the message about a side without rows.
    """
    if on_empty not in ("error", "pass"):
        raise ValueError("on_empty must be 'error' or 'pass'")
    daily = nan_to_null(daily, ["total_base", "total_other"])
    both = (F.col("n_base") > 0) & (F.col("n_other") > 0)
    rule = flagged(beyond_tolerance("total_base", "total_other", pct))
    bsuf, osuf = suffix_for(base), suffix_for(other)
    details = (daily.filter(both & rule)
                    .select("date",
                            F.col("total_base").alias(value_name + bsuf),
                            F.col("total_other").alias(value_name + osuf),
                            percent_difference("total_base", "total_other").alias("diff_percentage"))
                    .orderBy("date"))
    counts = daily.agg(F.coalesce(F.sum("n_base"), F.lit(0)).alias("rows_base"),
                       F.coalesce(F.sum("n_other"), F.lit(0)).alias("rows_other"),
                       F.count_if(both).alias("compared"),
                       F.count_if(both & rule).alias("flagged"))
    empty_base = F.col("rows_base") == 0
    empty_other = F.col("rows_other") == 0
    is_error = (empty_base | empty_other) if on_empty == "error" else F.lit(False)
    empty_side = F.when(empty_base, F.lit(base)).otherwise(F.lit(other))
    error_message = F.concat(F.lit(ERROR_PREFIX + "no rows in "), empty_side, F.lit(window))
    status, message = status_message(F.col("flagged"), REVENUE_FAIL.format(pct=pct),
                                     REVENUE_PASS.format(pct=pct))
    summary = counts.select(
        F.when(is_error, F.lit(ERROR)).otherwise(status).alias("validation_status"),
        F.when(is_error, error_message).otherwise(message).alias("message"),
        F.when(~is_error, F.col("compared")).cast("long").alias("compared_count"),
        F.when(~is_error, F.col("flagged")).cast("long").alias("discrepancy_count"))
    return CheckResult(summary, details)


def revenue_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  baseline: str = "postgres", other: str = "snowflake", pct=1,
                  days: int = 7, once: bool = False) -> CheckResult:
    check_system_names([baseline, other])
    ledger = read_table(spark, tables_dir, "ledger_entries").select(
        "system", "transaction_date", "amount")
    return reconcile_daily_totals(ledger, baseline, other, as_of, days, pct, once=once)


# --------------------------------------------------------------------------
# inventory


def below_threshold(df: DataFrame, value: str = "current_stock",
                    threshold: str = "reorder_point") -> DataFrame:
    """Rows with ``value < threshold``, strictly; a NULL in either drops."""
    return df.filter(F.col(value) < F.col(threshold))


def pair_counts(tagged: DataFrame, keys: Sequence[str], value: str, left: str, right: str,
                side: str = "system") -> DataFrame:
    """Count key-matched pairs and value-mismatched pairs without forming them.

    For each key, pairs = n_left * n_right and equal pairs = sum over values
    of n_left(value) * n_right(value).  Two small aggregations replace the
    quadratic self-join, so a product with many snapshot rows on each side
    costs its row count, not its pair count.  Keys group NULL with NULL; a
    NULL value never equals anything, so such pairs count as mismatched.
    Columns: ``rows_left, rows_right, pairs, mismatched``.
    """
    rows = tagged.filter(F.col(side).isin(left, right)).withColumn("copies", F.lit(1))
    return added_up(pairs_per_key(rows, keys, value, left, right, side))


def added_up(per_key: DataFrame) -> DataFrame:
    return per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                         for c in ("rows_left", "rows_right", "pairs", "mismatched")])


def pairs_per_key(rows: DataFrame, keys: Sequence[str], value: str, left: str, right: str,
                  side: str = "system") -> DataFrame:
    """The counts of ``pair_counts`` for each key; a row of ``rows`` stands for
    ``copies`` rows."""
    held = {s: F.coalesce(F.sum(F.when(F.col(side) == s, F.col("copies"))), F.lit(0)) for s in (left, right)}
    by_value = rows.groupBy(*keys, value).agg(held[left].alias("cl"), held[right].alias("cr"))
    same = F.when(F.col(value).isNotNull(), F.col("cl") * F.col("cr")).otherwise(F.lit(0))
    by_key = by_value.groupBy(*keys).agg(F.sum("cl").alias("rows_left"), F.sum("cr").alias("rows_right"),
                                         F.sum(same).alias("equal"))
    pairs = F.col("rows_left") * F.col("rows_right")
    return by_key.select(*keys, "rows_left", "rows_right", pairs.alias("pairs"), (pairs - F.col("equal")).alias("mismatched"))


INVENTORY_KEYS = ("product_id", "product_name")


def reconcile_rows(df: DataFrame, left: str, right: str, keys: Sequence[str] = INVENTORY_KEYS,
                   value: str = "current_stock", carry: Sequence[str] = ("last_updated",),
                   side: str = "system", error_prefix: str = INVENTORY_ERROR_PREFIX,
                   fail_template: str = INVENTORY_FAIL,
                   pass_message: str = INVENTORY_PASS, on_empty: str = "error",
                   salt: int = 1, once: bool = False) -> CheckResult:
    """Rows of two systems paired on ``keys`` must agree on ``value``.

    Every matching pair counts (repeated keys multiply); ``carry`` columns
    ride along into the details but are not compared.  Either side without
    rows gives ERROR, or with ``on_empty`` "pass" an empty comparison.
    ``salt`` spreads the pairing of each key over that many tasks (see
    ``operators.align``).

    The record holds the distinct rows of every key with a discrepancy and how
    many ``copies`` of each there are, so its size follows the table's and not
    the number of pairs; ``discrepancies_of_record`` forms the pairs.  With
    ``once`` the distinct rows are written first and serve all three results.
    """
    if on_empty not in ("error", "pass"):
        raise ValueError("on_empty must be 'error' or 'pass'")
    keys = list(keys)
    cols = [*keys, value, *carry]
    rows = written_once(df.filter(F.col(side).isin(left, right)).groupBy(side, *cols).agg(F.count("*").alias("copies")), once)
    per_key = pairs_per_key(rows, keys, value, left, right, side)
    counts = added_up(per_key) if once else pair_counts(df.select(*keys, value, side), keys, value, left, right, side)
    is_error = (((F.col("rows_left") == 0) | (F.col("rows_right") == 0)) if on_empty == "error"
                else F.lit(False))
    empty_side = F.when(F.col("rows_left") == 0, F.lit(left)).otherwise(F.lit(right))
    status, message = status_message(F.col("mismatched"), fail_template, pass_message)
    summary = counts.select(
        F.when(is_error, F.lit(ERROR)).otherwise(status).alias("validation_status"),
        F.when(is_error, F.concat(F.lit(error_prefix + "no rows to compare in "), empty_side))
         .otherwise(message).alias("message"),
        F.when(~is_error, F.col("pairs")).cast("long").alias("compared_count"),
        F.when(~is_error, F.col("mismatched")).cast("long").alias("discrepancy_count"))
    lsuf, rsuf = suffix_for(left), suffix_for(right)
    pairs = align(df.filter(F.col(side) == left).select(*cols),
                  df.filter(F.col(side) == right).select(*cols), keys, (lsuf, rsuf), salt=salt)
    details = pairs.filter(differs(value + lsuf, value + rsuf)).select(
        *keys, value + lsuf, *[c + lsuf for c in carry], value + rsuf, *[c + rsuf for c in carry])
    differing = per_key.filter("mismatched > 0").select(*[F.col(k).alias(f"_{k}") for k in keys])
    record = rows.join(differing, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")
    return CheckResult(summary, details, record)


def discrepancies_of_record(record: DataFrame, left: str = "postgres", right: str = "oracle",
                            keys: Sequence[str] = INVENTORY_KEYS, value: str = "current_stock",
                            carry: Sequence[str] = ("last_updated",), side: str = "system") -> DataFrame:
    """The discrepancy rows of ``reconcile_rows``, formed from its record."""
    rows = record.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return reconcile_rows(rows, left, right, keys, value, carry, side).details


def inventory_check(spark: SparkSession, tables_dir: str, left: str = "postgres",
                    right: str = "oracle", once: bool = False) -> CheckResult:
    check_system_names([left, right])
    stock = read_table(spark, tables_dir, "stock_snapshots")
    low = below_threshold(stock.filter(F.col("system").isin(left, right)))
    return reconcile_rows(low.select("system", *INVENTORY_KEYS, "current_stock", "last_updated"),
                          left, right, once=once)


# --------------------------------------------------------------------------
# user-defined checks


def custom_check(df: DataFrame, violation: Column,
                 fail_template: str = "Found %d rows violating the condition",
                 pass_message: str = "No rows violate the condition") -> CheckResult:
    """A caller-defined rule: rows where ``violation`` is true are discrepancies.

    ``compared_count`` counts every row examined; a NULL condition is not a
    violation.  The violating rows are the details.
    """
    summary = verdict(df, violation, fail_template, pass_message)
    return CheckResult(summary, df.filter(F.coalesce(violation, F.lit(False))))


# --------------------------------------------------------------------------
# evaluation


def evaluate_summary(spark: SparkSession, build: Callable[[], CheckResult],
                     schema: T.StructType, error_prefix: str = ERROR_PREFIX) -> DataFrame:
    """Build and evaluate one check's summary; a failure becomes its ERROR row.

    Errors surface lazily (a bad file fails only at an action), so the one
    summary row is computed inside the ``try``.
    """
    try:
        rows = build().summary.select(*schema.fieldNames()).collect()
        if len(rows) != 1:
            raise RuntimeError(f"summary has {len(rows)} rows")
        values = [tuple(rows[0])]
    except Exception as exc:  # any failure of a check is reported, not raised
        values = [tuple(ERROR if f.name == "validation_status"
                        else error_prefix + error_text(exc) if f.name == "message"
                        else None for f in schema.fields)]
    return spark.createDataFrame(values, schema)


CUSTOMER_SCHEMA = T.StructType([
    *[T.StructField(f"{s}_count", T.LongType()) for s in KNOWN_SYSTEMS],
    T.StructField("validation_status", T.StringType()),
    T.StructField("message", T.StringType()),
])


def validate_customers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Verdict: customers created in the trailing month, counted per system,
    must be equal in postgres, oracle, teradata and snowflake."""
    return evaluate_summary(spark, lambda: customer_check(spark, tables_dir, as_of),
                            CUSTOMER_SCHEMA)


def validate_revenue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     baseline: str = "postgres", other: str = "snowflake", pct=1) -> DataFrame:
    """Verdict: recent daily revenue of ``other`` within ``pct`` % of ``baseline``."""
    return evaluate_summary(spark, lambda: revenue_check(spark, tables_dir, as_of, baseline,
                                                         other, pct), SUMMARY_SCHEMA)


def revenue_discrepancies(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          baseline: str = "postgres", other: str = "snowflake",
                          pct=1) -> DataFrame:
    """The recent days failing the revenue tolerance, in date order."""
    return revenue_check(spark, tables_dir, as_of, baseline, other, pct).details


def validate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict: low-stock products of postgres and oracle hold equal stock."""
    return evaluate_summary(spark, lambda: inventory_check(spark, tables_dir), SUMMARY_SCHEMA,
                            INVENTORY_ERROR_PREFIX)


def inventory_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every low-stock product pair whose stock differs, with both sides."""
    return inventory_check(spark, tables_dir).details


def negative_stock_check(spark: SparkSession, tables_dir: str) -> CheckResult:
    stock = read_table(spark, tables_dir, "stock_snapshots")
    return custom_check(stock, F.col("current_stock") < 0,
                        "Found %d snapshot rows with negative stock",
                        "No snapshot row has negative stock")


CUSTOM_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()), *SUMMARY_SCHEMA.fields])


def negative_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-defined check instance: snapshot rows with negative stock."""
    summary = evaluate_summary(spark, lambda: negative_stock_check(spark, tables_dir),
                               SUMMARY_SCHEMA)
    return summary.select(F.lit("negative_stock").alias("check_name"), "*")


# DuckDB statements of the expected results, over the tables as views.

VALIDATE_CUSTOMERS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE system = 'postgres') AS postgres_count,
         count(*) FILTER (WHERE system = 'oracle') AS oracle_count,
         count(*) FILTER (WHERE system = 'teradata') AS teradata_count,
         count(*) FILTER (WHERE system = 'snowflake') AS snowflake_count
  FROM customer_extracts WHERE created_date >= DATE '2026-08-30')
SELECT *,
  CASE WHEN postgres_count = oracle_count AND oracle_count = teradata_count
            AND teradata_count = snowflake_count THEN 'PASSED' ELSE 'FAILED' END,
  CASE WHEN postgres_count = oracle_count AND oracle_count = teradata_count
            AND teradata_count = snowflake_count
       THEN 'Customer counts match across all systems'
       ELSE 'Customer counts do not match across systems' END
FROM c
"""

REVENUE_DAYS_SQL = """
WITH d AS (
  SELECT CAST(transaction_date AS DATE) AS date,
         count(*) FILTER (WHERE system = 'postgres') AS n_pg,
         count(*) FILTER (WHERE system = 'snowflake') AS n_sf,
         sum(amount) FILTER (WHERE system = 'postgres') AS pg,
         sum(amount) FILTER (WHERE system = 'snowflake') AS sf
  FROM ledger_entries WHERE transaction_date >= TIMESTAMP '2026-09-23 00:00:00'
  GROUP BY 1)
"""

VALIDATE_REVENUE_SQL = REVENUE_DAYS_SQL + """
, c AS (
  SELECT coalesce(sum(n_pg), 0) AS rows_pg, coalesce(sum(n_sf), 0) AS rows_sf,
         count(*) FILTER (WHERE n_pg > 0 AND n_sf > 0) AS compared,
         count(*) FILTER (WHERE n_pg > 0 AND n_sf > 0 AND abs(pg - sf) * 100 > abs(pg)) AS flagged
  FROM d)
SELECT CASE WHEN rows_pg = 0 OR rows_sf = 0 THEN 'ERROR'
            WHEN flagged > 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN rows_pg = 0 OR rows_sf = 0 THEN
                 'Error during validation: no rows in '
                 || CASE WHEN rows_pg = 0 THEN 'postgres' ELSE 'snowflake' END
                 || ' at or after 2026-09-23 00:00:00'
            WHEN flagged > 0 THEN 'Found ' || flagged || ' days with revenue discrepancy > 1%'
            ELSE 'Revenue data matches within 1% tolerance across systems' END,
       CASE WHEN rows_pg > 0 AND rows_sf > 0 THEN compared END,
       CASE WHEN rows_pg > 0 AND rows_sf > 0 THEN flagged END
FROM c
"""

REVENUE_DISCREPANCIES_SQL = REVENUE_DAYS_SQL + """
SELECT date, pg AS daily_revenue_pg, sf AS daily_revenue_sf,
       CASE WHEN pg <> 0 THEN abs(CAST(pg - sf AS DOUBLE) / CAST(pg AS DOUBLE)) * 100 END
FROM d WHERE n_pg > 0 AND n_sf > 0 AND abs(pg - sf) * 100 > abs(pg)
ORDER BY date
"""

LOW_STOCK_PAIRS_SQL = """
WITH l AS (SELECT * FROM stock_snapshots
           WHERE system = 'postgres' AND current_stock < reorder_point),
     r AS (SELECT * FROM stock_snapshots
           WHERE system = 'oracle' AND current_stock < reorder_point),
     p AS (SELECT l.product_id, l.product_name,
                  l.current_stock AS current_stock_pg, l.last_updated AS last_updated_pg,
                  r.current_stock AS current_stock_oracle, r.last_updated AS last_updated_oracle
           FROM l JOIN r ON l.product_id IS NOT DISTINCT FROM r.product_id
                        AND l.product_name IS NOT DISTINCT FROM r.product_name)
"""

INVENTORY_DISCREPANCIES_SQL = LOW_STOCK_PAIRS_SQL + """
SELECT * FROM p WHERE current_stock_pg IS DISTINCT FROM current_stock_oracle
"""

VALIDATE_INVENTORY_SQL = LOW_STOCK_PAIRS_SQL + """
, c AS (SELECT (SELECT count(*) FROM l) AS nl, (SELECT count(*) FROM r) AS nr,
               (SELECT count(*) FROM p) AS compared,
               (SELECT count(*) FROM p WHERE current_stock_pg <> current_stock_oracle) AS flagged)
SELECT CASE WHEN nl = 0 OR nr = 0 THEN 'ERROR' WHEN flagged > 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN nl = 0 OR nr = 0 THEN 'Error during inventory validation: no rows to compare in '
                 || CASE WHEN nl = 0 THEN 'postgres' ELSE 'oracle' END
            WHEN flagged > 0 THEN 'Found ' || flagged || ' products with inventory discrepancies'
            ELSE 'Inventory levels match across systems' END,
       CASE WHEN nl > 0 AND nr > 0 THEN compared END,
       CASE WHEN nl > 0 AND nr > 0 THEN flagged END
FROM c
"""

NEGATIVE_STOCK_SQL = """
SELECT 'negative_stock',
       CASE WHEN count(*) FILTER (WHERE current_stock < 0) > 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN count(*) FILTER (WHERE current_stock < 0) > 0
            THEN 'Found ' || count(*) FILTER (WHERE current_stock < 0)
                 || ' snapshot rows with negative stock'
            ELSE 'No snapshot row has negative stock' END,
       count(*), count(*) FILTER (WHERE current_stock < 0)
FROM stock_snapshots
"""
