"""Keyed transaction jobs over ``ledger_entries``: record-by-record match,
one-sided ids, repeated ids, busy accounts and a sampled amount check.

Every job aggregates by key with partial aggregation on each task, so a key
held by a third of the rows is pre-reduced where it is read rather than
gathered raw into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.session import output_folder
from concord.sources.tables import read_table
from concord.sources.versions import write_version

LEDGER_COLUMNS = ("entry_id", "system", "account_id", "transaction_date", "amount", "posted_at",
                  "memo")


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_entries")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows once (NULL equal to NULL in every column)."""
    return df.distinct()


def by_entry(df: DataFrame) -> DataFrame:
    """Lay rows out by transaction id once, for all aggregations that follow."""
    return df.repartition("entry_id")


def transaction_match(spark: SparkSession, tables_dir: str, base: str = "postgres",
                      other: str = "snowflake", output_path: str | None = None,
                      write: bool = True) -> DataFrame:
    """Per transaction id: missing on a side, conflicting copies, or values
    that differ.  Matched ids are absent.

    Rows are first reduced to distinct rows (copies loaded twice count
    once), then one aggregation per id counts each side's distinct rows and
    keeps each side's values; with exactly one row per side the values are
    compared NULL-safely.  The result is written as the discrepancy table
    (``output_path``, by default a folder per input below the checkpoint
    root) and read back from it; ``write=False`` returns it unwritten.
    """
    wanted = ledger(spark, tables_dir).select(*LEDGER_COLUMNS).filter(F.col("system").isin(base, other))
    rows = distinct_rows(by_entry(wanted))
    is_b, is_o = F.col("system") == base, F.col("system") == other

    def one(side, c):
        return F.max(F.when(side, F.col(c)))

    per_id = rows.groupBy("entry_id").agg(
        F.count_if(is_b).alias("nb"), F.count_if(is_o).alias("no"),
        one(is_b, "account_id").alias("acct_b"), one(is_o, "account_id").alias("acct_o"),
        one(is_b, "transaction_date").alias("ts_b"), one(is_o, "transaction_date").alias("ts_o"),
        one(is_b, "amount").alias("amt_b"), one(is_o, "amount").alias("amt_o"))
    single = (F.col("nb") == 1) & (F.col("no") == 1)
    same = (F.col("acct_b").eqNullSafe(F.col("acct_o")) & F.col("ts_b").eqNullSafe(F.col("ts_o"))
            & F.col("amt_b").eqNullSafe(F.col("amt_o")))
    status = (F.when(F.col("no") == 0, F.lit(f"{base}_only"))
               .when(F.col("nb") == 0, F.lit(f"{other}_only"))
               .when((F.col("nb") > 1) | (F.col("no") > 1), F.lit("conflict"))
               .when(~same, F.lit("value_differs")))
    out = (per_id.withColumn("status", status).filter(F.col("status").isNotNull())
                 .select("entry_id", "status",
                         F.when(F.col("nb") == 1, F.col("amt_b")).alias("amount_pg"),
                         F.when(F.col("no") == 1, F.col("amt_o")).alias("amount_sf"),
                         F.when(F.col("nb") == 1, F.col("ts_b")).alias("transaction_date_pg"),
                         F.when(F.col("no") == 1, F.col("ts_o")).alias("transaction_date_sf")))
    if not write:
        return out
    return write_version(out, output_path or output_folder(spark, "transaction_match", tables_dir))


def key_coverage_check(spark: SparkSession, tables_dir: str, base: str = "postgres",
                       other: str = "snowflake") -> DataFrame:
    """Ids present in only one of the two systems, with their row count."""
    df = ledger(spark, tables_dir).select("entry_id", "system")
    per_id = df.groupBy("entry_id").agg(F.count_if(F.col("system") == base).alias("nb"),
                                        F.count_if(F.col("system") == other).alias("no"))
    one_sided = per_id.filter((F.col("nb") > 0) != (F.col("no") > 0))
    return one_sided.select(
        "entry_id",
        F.when(F.col("nb") > 0, F.lit(f"{base}_only")).otherwise(F.lit(f"{other}_only")).alias("side"),
        F.greatest("nb", "no").alias("rows"))


def duplicate_keys_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once within a system: row count and how many
    distinct rows they form (1 means exact copies).

    Two aggregations: identical rows collapse with a count first, then the
    counts roll up per system and id.
    """
    df = by_entry(ledger(spark, tables_dir).select(*LEDGER_COLUMNS))
    copies = df.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = copies.groupBy("system", "entry_id").agg(F.sum("copies").alias("rows"),
                                                      F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.filter(F.col("rows") > 1)


def approx_account_heavy_hitters(spark: SparkSession, tables_dir: str,
                                 min_share: float = 0.01) -> DataFrame:
    """Per system, accounts carrying at least ``min_share`` of its rows.

    Counts are exact: the aggregation by (system, account) pre-sums on every
    task, so the busiest account adds one partial row per task.  The share
    is the account's rows over the system's rows, the total coming from the
    same counts (a per-system aggregate joined back).
    """
    df = ledger(spark, tables_dir).select("system", "account_id")
    per_acct = df.groupBy("system", "account_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_acct.groupBy("system").agg(F.sum("n").alias("total"))
    # the totals have one row per system, however many accounts there are
    shares = per_acct.join(F.broadcast(totals), "system").select(
        "system", "account_id", (F.col("n") / F.col("total")).alias("share"))
    return shares.filter(F.col("share") >= min_share)


def sampled_transaction_check(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                              seed: int = 7, base: str = "postgres",
                              other: str = "snowflake") -> DataFrame:
    """Estimate the share of ids whose amount differs between the systems
    from a random sample of ids, with a 95 % Wilson interval.

    Sampling is by a seeded hash of the id, so both systems' copies of an id
    are kept or dropped together and a rerun draws the same sample.  Only
    ids present in both systems are compared; an id agrees when every
    non-NULL amount on both sides is the same single value (tracked as a
    per-side minimum and maximum, constant state however many copies).
    """
    threshold = int(fraction * 2 ** 31)
    # xxhash64 over (entry_id, seed): the seed is hashed after the id, so a
    # different seed draws an independent sample
    bucket = F.pmod(F.xxhash64(F.col("entry_id"), F.lit(seed).cast("long")), F.lit(2 ** 31))
    df = (ledger(spark, tables_dir).select("entry_id", "system", "amount")
          .filter(F.col("system").isin(base, other) & (bucket < threshold)))
    is_b, is_o = F.col("system") == base, F.col("system") == other
    per_id = df.groupBy("entry_id").agg(
        F.count_if(is_b).alias("nb"), F.count_if(is_o).alias("no"),
        F.min(F.when(is_b, F.col("amount"))).alias("lo_b"),
        F.max(F.when(is_b, F.col("amount"))).alias("hi_b"),
        F.min(F.when(is_o, F.col("amount"))).alias("lo_o"),
        F.max(F.when(is_o, F.col("amount"))).alias("hi_o"))
    agree = (F.col("lo_b").eqNullSafe(F.col("hi_b")) & F.col("lo_o").eqNullSafe(F.col("hi_o"))
             & F.col("lo_b").eqNullSafe(F.col("lo_o")))
    both = per_id.filter((F.col("nb") > 0) & (F.col("no") > 0))
    stats = both.agg(F.count(F.lit(1)).alias("sampled_ids"),
                     F.count_if(~agree).alias("differing_ids"))
    n, k = F.col("sampled_ids").cast("double"), F.col("differing_ids").cast("double")
    z = 1.959963984540054
    p = k / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return stats.select(
        F.lit(fraction).alias("fraction"), "sampled_ids", "differing_ids",
        F.when(n > 0, p).alias("differing_rate"),
        F.when(n > 0, F.greatest(centre - half, F.lit(0.0))).alias("rate_low"),
        F.when(n > 0, F.least(centre + half, F.lit(1.0))).alias("rate_high"))


def wilson_interval(k: int, n: int, z: float = 1.959963984540054) -> tuple[float, float]:
    """Plain-Python Wilson interval, used to check the Spark expression."""
    if n == 0:
        return (math.nan, math.nan)
    p = k / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return max(centre - half, 0.0), min(centre + half, 1.0)


TRANSACTION_MATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_entries WHERE system IN ('postgres', 'snowflake')),
     g AS (
  SELECT entry_id,
         count(*) FILTER (WHERE system = 'postgres') AS nb,
         count(*) FILTER (WHERE system = 'snowflake') AS no,
         max(account_id) FILTER (WHERE system = 'postgres') AS ab,
         max(account_id) FILTER (WHERE system = 'snowflake') AS ao,
         max(transaction_date) FILTER (WHERE system = 'postgres') AS tb,
         max(transaction_date) FILTER (WHERE system = 'snowflake') AS tso,
         max(amount) FILTER (WHERE system = 'postgres') AS mb,
         max(amount) FILTER (WHERE system = 'snowflake') AS mo
  FROM d GROUP BY 1),
     s AS (
  SELECT *, CASE WHEN no = 0 THEN 'postgres_only' WHEN nb = 0 THEN 'snowflake_only'
                 WHEN nb > 1 OR no > 1 THEN 'conflict'
                 WHEN ab IS DISTINCT FROM ao OR tb IS DISTINCT FROM tso
                      OR mb IS DISTINCT FROM mo THEN 'value_differs' END AS status
  FROM g)
SELECT entry_id, status, CASE WHEN nb = 1 THEN mb END, CASE WHEN no = 1 THEN mo END,
       CASE WHEN nb = 1 THEN tb END, CASE WHEN no = 1 THEN tso END
FROM s WHERE status IS NOT NULL
"""

KEY_COVERAGE_SQL = """
SELECT entry_id, CASE WHEN nb > 0 THEN 'postgres_only' ELSE 'snowflake_only' END,
       greatest(nb, no)
FROM (SELECT entry_id, count(*) FILTER (WHERE system = 'postgres') AS nb,
             count(*) FILTER (WHERE system = 'snowflake') AS no
      FROM ledger_entries GROUP BY 1) t
WHERE (nb > 0) <> (no > 0)
"""

DUPLICATE_KEYS_SQL = """
SELECT system, entry_id, sum(c) AS rows, count(*) AS distinct_rows
FROM (SELECT entry_id, system, account_id, transaction_date, amount, posted_at, memo,
             count(*) AS c
      FROM ledger_entries GROUP BY ALL) t
GROUP BY 1, 2 HAVING sum(c) > 1
"""

HEAVY_HITTERS_SQL = """
SELECT system, account_id, n / sum(n) OVER (PARTITION BY system) AS share
FROM (SELECT system, account_id, count(*) AS n FROM ledger_entries GROUP BY 1, 2) t
QUALIFY n / sum(n) OVER (PARTITION BY system) >= 0.01
"""


def ledger_repair(spark: SparkSession, tables_dir: str, base: str = "postgres", other: str = "snowflake",
                  output_path: str | None = None) -> DataFrame:
    """The inserts and deletes that make ``other`` hold what ``base`` holds.

    Rows are alike when id, account, time and amount are equal (NULL equal to
    NULL).  Each combination held a different number of times gives one row:
    ``insert`` or ``delete``, and in ``copies`` how often.  Inserts carry
    ``posted_at`` and ``memo`` of one of the baseline's rows.  The changes are
    written as a table (``output_path``, by default a folder per input below
    the checkpoint root) and read back from it.
    """
    key = ["entry_id", "account_id", "transaction_date", "amount"]
    is_b = F.col("system") == base
    rest = F.struct(F.col("posted_at"), F.col("memo"))
    changes = (ledger(spark, tables_dir).filter(F.col("system").isin(base, other)).groupBy(*key)
               .agg(F.sum(F.when(is_b, 1).otherwise(-1)).cast("long").alias("more"),
                    F.min(F.when(is_b, rest)).alias("rest")).filter("more <> 0"))
    insert = F.col("more") > 0
    out = changes.select(F.when(insert, "insert").otherwise("delete").alias("action"), *key,
                         F.abs("more").alias("copies"), F.when(insert, F.col("rest.posted_at")).alias("posted_at"),
                         F.when(insert, F.col("rest.memo")).alias("memo"))
    return write_version(out, output_path or output_folder(spark, "ledger_repair", tables_dir))
