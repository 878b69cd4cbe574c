"""Where the two ledgers depart from each other, and transactions that were
loaded again under another id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.functions.dates import ntz_micros
from concord.operators.difference import compare_ids, difference_ranges
from concord.plans.transactions import ledger
from concord.session import ensure_checkpoint_dir

COMPARED = ("account_id", "transaction_date", "amount")


def ledger_difference_ranges(spark: SparkSession, tables_dir: str, base: str = "postgres",
                             other: str = "snowflake") -> DataFrame:
    """Ranges of transaction ids on which the two systems hold different rows.

    A range is a longest run of differing ids; an id on which the systems agree
    ends it, a number that neither uses does not.  It tells where to look or
    what to load again after a failed revenue check.  The systems exchange sums
    of hashes, never rows (see ``operators.difference``).
    """
    rows = ledger(spark, tables_dir).select("entry_id", "system", *COMPARED)
    compared = compare_ids(rows.filter(F.col("system") == base), rows.filter(F.col("system") == other), "entry_id", COMPARED)
    return difference_ranges(compared).withColumnsRenamed({"rows_left": "rows_pg", "rows_right": "rows_sf"})


def one_sided(spark: SparkSession, tables_dir: str, base: str, other: str) -> DataFrame:
    """Ids that one system alone holds, with one known account, time and amount."""
    rows = ledger(spark, tables_dir).filter(F.col("system").isin(base, other))
    same = F.lit(True)
    for c in COMPARED:
        same = same & (F.col(f"low_{c}") == F.col(f"high_{c}")) & (F.col(f"known_{c}") == F.col("rows"))
    per_id = rows.groupBy("entry_id").agg(
        F.min("system").alias("system"), F.max("system").alias("last_system"), F.count("*").alias("rows"),
        *[f(c).alias(f"{name}_{c}") for c in COMPARED for name, f in (("low", F.min), ("high", F.max), ("known", F.count))])
    return per_id.filter((F.col("system") == F.col("last_system")) & same).select(
        "entry_id", "system", *[F.col(f"low_{c}").alias(c) for c in COMPARED])


def closest_pairs(rows: DataFrame, base: str, other: str, max_gap_micros: int) -> DataFrame:
    """Rows of the two systems that are each other's closest partner.

    For each row the nearest ones of the other system, before and after it, are
    running extremes over the rows of its account and amount in time order.
    """
    def nearest(sign: int) -> Column:
        """The closest row of the other system that is not later (sign 1) or
        not earlier (-1), ties to the smaller id."""
        order = Window.partitionBy("account_id", "amount").orderBy(F.col("at") * sign).rangeBetween(Window.unboundedPreceding, 0)
        place = F.struct((F.col("at") * sign).alias("at"), (-F.col("entry_id")).alias("id"))
        found = {s: F.max(F.when(F.col("system") == s, place)).over(order) for s in (base, other)}
        there = F.when(F.col("system") == base, found[other]).otherwise(found[base])
        gap = F.col("at") * sign - there["at"]
        return F.when(gap <= max_gap_micros, F.struct(gap.alias("gap"), (-there["id"]).alias("id")))

    best = rows.select("entry_id", "system", nearest(1).alias("earlier"), nearest(-1).alias("later")).select(
        "entry_id", "system", F.least("earlier", "later").alias("best")).filter("best IS NOT NULL")
    is_base = F.col("system") == base
    pair = best.select(F.when(is_base, F.col("entry_id")).otherwise(F.col("best.id")).alias("entry_id_pg"),
                       F.when(is_base, F.col("best.id")).otherwise(F.col("entry_id")).alias("entry_id_sf"))
    return pair.groupBy("entry_id_pg", "entry_id_sf").count().filter("count = 2").drop("count")


def reloaded_transactions(spark: SparkSession, tables_dir: str, base: str = "postgres", other: str = "snowflake",
                          max_gap_hours: float = 24) -> DataFrame:
    """Pairs of transactions, each held by one system only, that look like one
    transaction loaded under two ids.

    Both have the same account and amount and lie at most ``max_gap_hours``
    apart.  The closest pair of all is taken first, ties going to the smaller
    ids, then the closest of the rest.  Rows that are each other's closest
    partner are such pairs whatever happens elsewhere, so each pass takes all
    of them at once and few passes are needed.
    """
    ensure_checkpoint_dir(spark)
    candidates = one_sided(spark, tables_dir, base, other).withColumn("at", ntz_micros("transaction_date")).checkpoint()
    left, taken = candidates, None
    while True:
        found = closest_pairs(left, base, other, int(max_gap_hours * 3_600_000_000)).checkpoint()
        taken = found if taken is None else taken.unionByName(found)
        if found.isEmpty():
            break
        used = found.select(F.explode(F.array("entry_id_pg", "entry_id_sf")).alias("entry_id"))
        left = left.join(used, "entry_id", "left_anti").checkpoint()
    pg = candidates.select(F.col("entry_id").alias("entry_id_pg"), "account_id", "amount",
                           F.col("transaction_date").alias("transaction_date_pg"))
    sf = candidates.select(F.col("entry_id").alias("entry_id_sf"), F.col("transaction_date").alias("transaction_date_sf"))
    return taken.join(pg, "entry_id_pg").join(sf, "entry_id_sf").select(
        "entry_id_pg", "entry_id_sf", "account_id", "amount", "transaction_date_pg", "transaction_date_sf")


DIFFERENCE_RANGES_SQL = """
WITH r AS (SELECT entry_id, count(*) FILTER (WHERE system = 'postgres') AS p,
                  count(*) FILTER (WHERE system = 'snowflake') AS s
           FROM ledger_entries WHERE system IN ('postgres', 'snowflake')
           GROUP BY entry_id, account_id, transaction_date, amount),
     i AS (SELECT entry_id, bool_or(p <> s) AS differs, sum(p) AS p, sum(s) AS s FROM r GROUP BY 1),
     g AS (SELECT *, count(*) FILTER (WHERE NOT differs) OVER (ORDER BY entry_id) AS run FROM i)
SELECT min(entry_id), max(entry_id), count(*), sum(p), sum(s) FROM g WHERE differs GROUP BY run
"""
