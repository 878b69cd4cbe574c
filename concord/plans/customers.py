"""Customer-table jobs across the four systems: trailing-month filter,
per-system counts, their history over a quarter, per-day differences,
presence of each customer, and approximate distinct counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.functions.dates import date_lit, months_back, to_pydate
from concord.operators.counts import counts_long, counts_wide, distinct_count_of
from concord.plans.checks import DEFAULT_AS_OF, recent_customers
from concord.session import output_folder
from concord.sources.systems import KNOWN_SYSTEMS
from concord.sources.tables import read_table
from concord.sources.versions import write_version


def extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_extracts")


def filter_trailing_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          months: int = 1) -> DataFrame:
    """Customer rows created on or after ``as_of`` moved back ``months``
    calendar months (day clamped to month end); no upper bound."""
    return extracts(spark, tables_dir).filter(F.col("created_date") >= months_back(as_of, months))


def count_by_system(spark: SparkSession, tables_dir: str,
                    systems: Sequence[str] = KNOWN_SYSTEMS) -> DataFrame:
    """Rows per listed system; a listed system without rows counts 0."""
    return counts_long(extracts(spark, tables_dir).select("system"), list(systems))


def counts_side_by_side(spark: SparkSession, tables_dir: str,
                        systems: Sequence[str] = KNOWN_SYSTEMS) -> DataFrame:
    """One row with a ``<system>_count`` column per system."""
    return counts_wide(extracts(spark, tables_dir).select("system"), list(systems))


def counts_all_equal(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the four trailing-month counts are all equal (no tolerance)."""
    names = [f"{s}_count" for s in KNOWN_SYSTEMS]
    wide = counts_wide(recent_customers(spark, tables_dir, as_of).select("system"), KNOWN_SYSTEMS)
    distinct = distinct_count_of(names)
    return wide.select((distinct == 1).alias("all_equal"), distinct.cast("long").alias("distinct_counts"))


def customer_count_history(spark: SparkSession, tables_dir: str,
                           start=dt.date(2026, 7, 1), end=dt.date(2026, 9, 30),
                           systems: Sequence[str] = KNOWN_SYSTEMS) -> DataFrame:
    """The customer count check replayed for every ``as_of`` in [start, end].

    Rows are first reduced to counts per system and creation date (at most
    one row per calendar day and system).  Each ``as_of`` becomes a marker
    at its cutoff date in every system; a running sum per system from the
    newest date down gives, at each marker, the rows created on or after
    that cutoff.  No row is copied per date, and the window is partitioned
    by system.
    """
    systems = list(systems)
    as_ofs = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("as_of"))
    per_day = (extracts(spark, tables_dir)
               .filter(F.col("system").isin(systems) & F.col("created_date").isNotNull())
               .groupBy("system", F.col("created_date").alias("d"))
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("as_of", F.lit(None).cast("date")))
    markers = (as_ofs.select("as_of", F.explode(F.array(*[F.lit(s) for s in systems])).alias("system"))
                     .select("system", months_back(F.col("as_of"), 1).alias("d"),
                             F.lit(0).cast("long").alias("n"), "as_of"))
    w = (Window.partitionBy("system").orderBy(F.col("d").desc(), F.col("as_of").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (per_day.unionByName(markers)
               .select("system", "as_of", F.sum("n").over(w).alias("n"))
               .filter(F.col("as_of").isNotNull()))
    wide = running.groupBy("as_of").pivot("system", systems).agg(F.first("n"))
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("long").alias(f"{s}_count") for s in systems]
    out = wide.select("as_of", *cols)
    equal = distinct_count_of([f"{s}_count" for s in systems]) == 1
    return out.withColumn("validation_status",
                          F.when(equal, F.lit("PASSED")).otherwise(F.lit("FAILED")))


def customer_daily_reconcile(spark: SparkSession, tables_dir: str,
                             systems: Sequence[str] = KNOWN_SYSTEMS) -> DataFrame:
    """Creation dates on which the systems hold different numbers of rows."""
    systems = list(systems)
    names = [f"{s}_count" for s in systems]
    per_day = (extracts(spark, tables_dir)
               .filter(F.col("created_date").isNotNull())
               .groupBy("created_date")
               .agg(*[F.count_if(F.col("system") == s).alias(f"{s}_count") for s in systems]))
    return per_day.filter(distinct_count_of(names) > 1)


def customer_presence_matrix(spark: SparkSession, tables_dir: str,
                             systems: Sequence[str] = KNOWN_SYSTEMS) -> DataFrame:
    """Customers missing from at least one system, with a flag per system."""
    systems = list(systems)
    flags = [f"in_{s}" for s in systems]
    present = (extracts(spark, tables_dir).select("customer_id", "system")
               .groupBy("customer_id")
               .agg(*[F.bool_or(F.col("system") == s).alias(f"in_{s}") for s in systems]))
    present = present.select("customer_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f)
                                              for f in flags])
    n = sum((F.col(f).cast("int") for f in flags[1:]), F.col(flags[0]).cast("int"))
    return present.withColumn("systems", n).filter(F.col("systems") < len(systems))


def approx_distinct_customers(spark: SparkSession, tables_dir: str, lg_k: int = 18,
                              exact_below: int = 1000) -> DataFrame:
    """Distinct customers per system, estimated with HyperLogLog sketches.

    Each task builds a compact DataSketches HLL sketch per system (2^lg_k
    registers, about 0.2 % standard error at the default) and sketches merge
    across tasks, so no customer id is shuffled.  Systems whose estimate
    could lie under ``exact_below`` are counted exactly in a second pass:
    their ids are few, so the partial de-duplication on each task leaves
    little to shuffle.
    """
    ids = extracts(spark, tables_dir).select("system", "customer_id")
    est = ids.groupBy("system").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("estimate"))
    margin = int(exact_below * 1.05) + 1
    small = est.filter(F.col("estimate") < margin).select("system")
    # one row per system, however many customers there are
    exact = (ids.join(F.broadcast(small), "system", "left_semi")
                .groupBy("system").agg(F.count_distinct("customer_id").alias("exact")))
    return (est.join(F.broadcast(exact), "system", "left")
               .select("system", F.coalesce("exact", "estimate").cast("long")
                       .alias("approx_customers")))


def customer_value_diff(spark: SparkSession, tables_dir: str, baseline: str = "postgres",
                        others: Sequence[str] = ("oracle", "teradata", "snowflake")) -> DataFrame:
    """Customer records that differ from the baseline system, value by value.

    Each system's current record of a customer is its latest extract
    (newest ``extracted_at``; ties to the earlier creation date, then the
    smaller status).  For every customer held by the baseline and another
    system, one row per differing column: ``created_date`` as a date string
    and ``status`` trimmed and lower-cased (so case and padding alone do not
    count), NULL equal to NULL.  One aggregation by customer picks every
    system's current record at once.
    """
    from concord.operators.latest import latest_per_side

    systems = [baseline, *others]
    df = (extracts(spark, tables_dir).filter(F.col("system").isin(systems))
          .withColumn("status_norm", F.lower(F.trim(F.col("status")))))
    cur = latest_per_side(df, "customer_id", "system", systems, "extracted_at",
                          ("created_date", "status_norm"), ("created_date", "status_norm"))
    entries = []
    for other in others:
        for column, text in (("created_date", lambda c: c.cast("string")),
                             ("status", lambda c: c)):
            field = "created_date" if column == "created_date" else "status_norm"
            b, o = F.col(f"{baseline}.{field}"), F.col(f"{other}.{field}")
            entries.append(F.when(
                F.col(baseline).isNotNull() & F.col(other).isNotNull() & ~b.eqNullSafe(o),
                F.struct(F.lit(other).alias("system"), F.lit(column).alias("column_name"),
                         text(b).alias("value_baseline"), text(o).alias("value_other"))))
    return cur.select("customer_id", F.inline(F.array_compact(F.array(*entries))))


def change_point(differences: list[int], min_side: int = 7, strength: int = 12) -> tuple[int, float, float] | None:
    """The cut that best divides a series into two levels, with their means;
    None if the levels differ no more than noise would.

    ``differences`` is cut where the squared deviations from the mean of each
    side are smallest.  The gain over a single mean must exceed ``strength``
    times the mean squared deviation left.  Fractions keep ties exact.
    """
    n, total = len(differences), sum(differences)
    gains, sum_before = {}, 0
    for cut, value in enumerate(differences[:n - min_side], 1):
        sum_before += value
        if cut >= min_side:
            gains[cut] = Fraction((n * sum_before - cut * total) ** 2, n * cut * (n - cut))
    if not gains:
        return None
    cut = max(gains, key=lambda c: (gains[c], -c))
    left = sum(x * x for x in differences) - Fraction(total * total, n) - gains[cut]
    if gains[cut] * (n - 2) <= strength * left:
        return None
    before = sum(differences[:cut])
    return cut, before / cut, (total - before) / (n - cut)


def customer_drift_start(spark: SparkSession, tables_dir: str, start: dt.date | str = "2026-07-01",
                         end: dt.date | str = "2026-09-30", baseline: str = "postgres",
                         others: Sequence[str] = ("oracle", "teradata", "snowflake")) -> DataFrame:
    """The day from which a system's new customers per day lastingly depart from
    the baseline's, with the mean difference before and after; NULLs if none.

    The rows are counted per day in one aggregation; only these counts, one a
    day of the period and system, are searched for the change.
    """
    first, last = to_pydate(start), to_pydate(end)
    days = (last - first).days + 1
    rows = extracts(spark, tables_dir).filter(F.col("created_date").between(date_lit(first), date_lit(last)))
    held = [F.count_if(F.col("system") == s).alias(s) for s in (baseline, *others)]
    counts = rows.groupBy("created_date").agg(*held)
    every = spark.range(days).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("created_date"))
    per_system = every.join(counts, "created_date", "left").select("created_date", F.inline(F.array(
        *[F.struct(F.lit(s).alias("system"), (F.coalesce(s, F.lit(0)) - F.coalesce(baseline, F.lit(0))).alias("difference"))
          for s in others])))

    def find(days_of_system: pd.DataFrame) -> pd.DataFrame:
        ordered = days_of_system.sort_values("created_date")
        found = change_point([int(x) for x in ordered["difference"]])
        change = (ordered["created_date"].iloc[found[0]], *found[1:]) if found else (None, None, None)
        return pd.DataFrame([(ordered["system"].iloc[0], *change)], columns=["system", "changed_on", "mean_before", "mean_after"])

    return per_system.groupBy("system").applyInPandas(
        find, "system string, changed_on date, mean_before double, mean_after double")


def customer_repair(spark: SparkSession, tables_dir: str, systems: Sequence[str] = KNOWN_SYSTEMS,
                    output_path: str | None = None) -> DataFrame:
    """The changes after which every system holds every customer once, created on
    the agreed date.

    The agreed date is the one that most systems hold, of several the earliest.
    A system without the customer gets an ``insert``; one whose rows are not
    exactly one with that date has them give way to one row (``replace``).  The
    changes are written as a table (``output_path``, by default a folder per
    input below the checkpoint root) and read back from it.
    """
    rows = extracts(spark, tables_dir).filter(F.col("system").isin(list(systems)))
    own = {s: F.col("system") == s for s in systems}
    by_date = rows.groupBy("customer_id", "created_date").agg(
        F.max("status").alias("status"),
        *[F.count_if(own[s]).alias(f"rows_{s}") for s in systems],
        *[F.max(F.when(own[s], F.col("status"))).alias(f"status_{s}") for s in systems])
    holders = sum((F.when(F.col(f"rows_{s}") > 0, 1).otherwise(0) for s in systems), F.lit(0))
    dated = F.when(F.col("created_date").isNotNull(), F.struct((-holders).alias("fewer"), F.col("created_date").alias("date")))
    per_customer = by_date.groupBy("customer_id").agg(
        F.min(dated)["date"].alias("agreed"), F.max("status").alias("status"),
        *[F.sum(f"rows_{s}").alias(f"rows_{s}") for s in systems],
        *[F.max(f"status_{s}").alias(f"status_{s}") for s in systems],
        *[F.max(F.when(F.col(f"rows_{s}") > 0, F.col("created_date"))).alias(f"date_{s}") for s in systems])
    per_system = per_customer.select("customer_id", "agreed", F.col("status").alias("any_status"), F.inline(F.array(
        *[F.struct(F.lit(s).alias("system"), F.col(f"rows_{s}").alias("rows"), F.col(f"status_{s}").alias("status"),
                   F.col(f"date_{s}").alias("date")) for s in systems])))
    right = (F.col("rows") == 1) & F.col("date").eqNullSafe(F.col("agreed"))
    missing = F.col("rows") == 0
    changes = per_system.filter(~right).select(
        "system", "customer_id", F.when(missing, "insert").otherwise("replace").alias("action"),
        F.col("agreed").alias("created_date"), F.when(missing, F.col("any_status")).otherwise(F.col("status")).alias("status"))
    return write_version(changes, output_path or output_folder(spark, "customer_repair", tables_dir))


FILTER_TRAILING_MONTH_SQL = """
SELECT * FROM customer_extracts WHERE created_date >= DATE '2026-08-30'
"""

COUNT_BY_SYSTEM_SQL = """
SELECT s.system, count(c.system) AS n
FROM (VALUES ('postgres'), ('oracle'), ('teradata'), ('snowflake')) s(system)
LEFT JOIN customer_extracts c ON c.system = s.system
GROUP BY 1
"""

COUNTS_SIDE_BY_SIDE_SQL = """
SELECT count(*) FILTER (WHERE system = 'postgres'), count(*) FILTER (WHERE system = 'oracle'),
       count(*) FILTER (WHERE system = 'teradata'), count(*) FILTER (WHERE system = 'snowflake')
FROM customer_extracts
"""

COUNTS_ALL_EQUAL_SQL = """
WITH c AS (SELECT system, count(*) AS n FROM customer_extracts
           WHERE created_date >= DATE '2026-08-30' GROUP BY 1),
     s AS (SELECT s.system, coalesce(c.n, 0) AS n
           FROM (VALUES ('postgres'), ('oracle'), ('teradata'), ('snowflake')) s(system)
           LEFT JOIN c USING (system))
SELECT count(DISTINCT n) = 1, count(DISTINCT n) FROM s
"""

CUSTOMER_COUNT_HISTORY_SQL = """
WITH a AS (SELECT CAST(d AS DATE) AS as_of
           FROM generate_series(DATE '2026-07-01', DATE '2026-09-30', INTERVAL 1 DAY) t(d)),
     c AS (
  SELECT a.as_of,
         count(x.system) FILTER (WHERE x.system = 'postgres') AS postgres_count,
         count(x.system) FILTER (WHERE x.system = 'oracle') AS oracle_count,
         count(x.system) FILTER (WHERE x.system = 'teradata') AS teradata_count,
         count(x.system) FILTER (WHERE x.system = 'snowflake') AS snowflake_count
  FROM a LEFT JOIN customer_extracts x
    ON x.created_date >= CAST(a.as_of - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1)
SELECT *, CASE WHEN postgres_count = oracle_count AND oracle_count = teradata_count
                    AND teradata_count = snowflake_count THEN 'PASSED' ELSE 'FAILED' END
FROM c
"""

CUSTOMER_DAILY_RECONCILE_SQL = """
SELECT * FROM (
  SELECT created_date,
         count(*) FILTER (WHERE system = 'postgres') AS p,
         count(*) FILTER (WHERE system = 'oracle') AS o,
         count(*) FILTER (WHERE system = 'teradata') AS t,
         count(*) FILTER (WHERE system = 'snowflake') AS s
  FROM customer_extracts WHERE created_date IS NOT NULL GROUP BY 1) c
WHERE NOT (p = o AND o = t AND t = s)
"""

CUSTOMER_PRESENCE_MATRIX_SQL = """
SELECT * FROM (
  SELECT customer_id,
         bool_or(system = 'postgres') AS in_postgres, bool_or(system = 'oracle') AS in_oracle,
         bool_or(system = 'teradata') AS in_teradata, bool_or(system = 'snowflake') AS in_snowflake,
         CAST(bool_or(system = 'postgres') AS INT) + CAST(bool_or(system = 'oracle') AS INT)
           + CAST(bool_or(system = 'teradata') AS INT) + CAST(bool_or(system = 'snowflake') AS INT)
           AS systems
  FROM customer_extracts GROUP BY 1) p
WHERE systems < 4
"""

MULTI_SYSTEM_SCAN_SQL = """
SELECT system, customer_id, created_date, extracted_at, status FROM customer_extracts
WHERE system IN ('postgres', 'oracle', 'teradata', 'snowflake')
"""

CUSTOMER_VALUE_DIFF_SQL = """
WITH c AS (
  SELECT customer_id, system, created_date, lower(trim(status)) AS status_norm,
         row_number() OVER (PARTITION BY customer_id, system
             ORDER BY extracted_at DESC NULLS LAST, created_date ASC NULLS LAST,
                      lower(trim(status)) ASC NULLS LAST) AS rn
  FROM customer_extracts),
     cur AS (SELECT * FROM c WHERE rn = 1),
     b AS (SELECT * FROM cur WHERE system = 'postgres'),
     o AS (SELECT * FROM cur WHERE system IN ('oracle', 'teradata', 'snowflake'))
SELECT b.customer_id, o.system, 'created_date', CAST(b.created_date AS VARCHAR),
       CAST(o.created_date AS VARCHAR)
FROM b JOIN o USING (customer_id) WHERE b.created_date IS DISTINCT FROM o.created_date
UNION ALL
SELECT b.customer_id, o.system, 'status', b.status_norm, o.status_norm
FROM b JOIN o USING (customer_id) WHERE b.status_norm IS DISTINCT FROM o.status_norm
"""

CUSTOMER_REPAIR_SQL = """
WITH e AS (SELECT * FROM customer_extracts WHERE system IN ('postgres', 'oracle', 'teradata', 'snowflake')),
     v AS (SELECT customer_id, created_date, count(DISTINCT system) AS n FROM e WHERE created_date IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT c.customer_id, (SELECT created_date FROM v WHERE v.customer_id = c.customer_id
                                  ORDER BY n DESC, created_date LIMIT 1) AS agreed
           FROM (SELECT DISTINCT customer_id FROM e) c),
     h AS (SELECT s.system, a.customer_id, a.agreed, count(e.customer_id) AS n, max(e.created_date) AS d
           FROM a CROSS JOIN (SELECT unnest(['postgres', 'oracle', 'teradata', 'snowflake']) AS system) s
           LEFT JOIN e ON e.system = s.system AND e.customer_id = a.customer_id GROUP BY 1, 2, 3)
SELECT system, customer_id, CASE WHEN n = 0 THEN 'insert' ELSE 'replace' END, agreed
FROM h WHERE n <> 1 OR d IS DISTINCT FROM agreed
"""
