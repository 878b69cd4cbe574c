"""Inventory jobs over ``stock_snapshots`` (postgres and oracle copies,
older snapshots kept beside the current one)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.compare import differs
from concord.functions.dates import micros_text
from concord.operators.align import align
from concord.operators.carry import carry_forward
from concord.operators.latest import latest_per_side, latest_rows
from concord.operators.verdict import verdict
from concord.plans.checks import (INVENTORY_FAIL, INVENTORY_KEYS, INVENTORY_PASS, below_threshold,
                                  inventory_check, pair_counts)
from concord.session import output_folder
from concord.sources.tables import read_table
from concord.sources.versions import read_version, replace_table, write_version

SNAPSHOT_KEYS = ("system", "product_id")
SNAPSHOT_TIES = ("current_stock", "reorder_point", "product_name")
SNAPSHOT_PAYLOAD = ("product_name", "current_stock", "reorder_point", "last_updated")

PAIR_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("current_stock_pg", T.LongType()),
    T.StructField("last_updated_pg", T.TimestampNTZType()),
    T.StructField("current_stock_oracle", T.LongType()),
    T.StructField("last_updated_oracle", T.TimestampNTZType()),
])


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_snapshots")


def filter_low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows with stock strictly below the reorder point."""
    return below_threshold(snapshots(spark, tables_dir)).select(
        "system", "product_id", "product_name", "current_stock", "last_updated")


def composite_pairs(stock: DataFrame, left: str = "postgres", right: str = "oracle",
                    salt: int = 1) -> DataFrame:
    cols = ["product_id", "product_name", "current_stock", "last_updated"]
    return align(stock.filter(F.col("system") == left).select(*cols),
                 stock.filter(F.col("system") == right).select(*cols),
                 INVENTORY_KEYS, ("_pg", "_oracle"), salt=salt).select(*PAIR_SCHEMA.fieldNames())


def join_composite_key(spark: SparkSession, tables_dir: str, salt: int = 1) -> DataFrame:
    """Every postgres row paired with every oracle row of equal id and name
    (NULL matching NULL, names compared exactly)."""
    return composite_pairs(snapshots(spark, tables_dir), salt=salt)


def filter_mismatch(spark: SparkSession, tables_dir: str, salt: int = 1) -> DataFrame:
    """Composite-key pairs whose stock differs, a NULL counting as different."""
    pairs = composite_pairs(snapshots(spark, tables_dir), salt=salt)
    return pairs.filter(differs("current_stock_pg", "current_stock_oracle"))


def discrepancy_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard verdict over all composite-key pairs and the mismatch rule.

    Counted without forming the pairs (see ``pair_counts``).
    """
    stock = snapshots(spark, tables_dir).select("system", *INVENTORY_KEYS, "current_stock")
    counts = pair_counts(stock, INVENTORY_KEYS, "current_stock", "postgres", "oracle")
    return verdict_from_counts(counts)


def verdict_from_counts(counts: DataFrame) -> DataFrame:
    n = F.col("mismatched")
    return counts.select(
        F.when(n > 0, F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("validation_status"),
        F.when(n > 0, F.format_string(INVENTORY_FAIL, n)).otherwise(F.lit(INVENTORY_PASS))
         .alias("message"),
        F.col("pairs").cast("long").alias("compared_count"),
        n.cast("long").alias("discrepancy_count"))


def discrepancy_verdict_by_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brute-force form of ``discrepancy_verdict`` (forms every pair)."""
    pairs = composite_pairs(snapshots(spark, tables_dir))
    return verdict(pairs, differs("current_stock_pg", "current_stock_oracle"),
                   INVENTORY_FAIL, INVENTORY_PASS)


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row per system and product: newest ``last_updated`` (NULL
    oldest), ties to the smaller stock, reorder point, then name."""
    stock = snapshots(spark, tables_dir)
    return latest_rows(stock, SNAPSHOT_KEYS, "last_updated", SNAPSHOT_TIES, SNAPSHOT_PAYLOAD)


def latest_stock_snapshot(spark: SparkSession, tables_dir: str,
                          table_path: str | None = None) -> DataFrame:
    """Merge the snapshots into the current-stock table and return it.

    The table (``table_path``, by default a folder per input below the
    checkpoint root) keeps one row per system and product; merging the same
    snapshots again leaves it unchanged.
    """
    path = table_path or output_folder(spark, "current_stock", tables_dir)
    return merge_current_stock(spark, snapshots(spark, tables_dir), path)


def merge_current_stock(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge snapshot rows into the current-stock table at ``table_path``.

    The table keeps one row per system and product.  Existing rows compete
    with the updates under the same ordering, so an older snapshot never
    replaces a newer one and merging the same input twice changes nothing.
    The merged rows become a new version of the table, so a run that fails
    leaves the old rows in place.
    """
    cols = [*SNAPSHOT_KEYS, *SNAPSHOT_PAYLOAD]
    incoming = updates.select(*cols)
    current = read_version(spark, table_path)
    if current is not None:
        incoming = incoming.unionByName(current.select(*cols))
    merged = latest_rows(incoming, SNAPSHOT_KEYS, "last_updated", SNAPSHOT_TIES, SNAPSHOT_PAYLOAD)
    return write_version(merged, table_path)


def current_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    stock = snapshots(spark, tables_dir).filter(F.col("system").isin("postgres", "oracle"))
    return latest_per_side(stock, "product_id", "system", ("postgres", "oracle"),
                           "last_updated", SNAPSHOT_TIES, SNAPSHOT_PAYLOAD)


def low_stock_one_sided(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products low in exactly one of postgres and oracle (current rows)."""
    cur = current_by_system(spark, tables_dir)

    def low(side):
        return F.coalesce(F.col(f"{side}.current_stock") < F.col(f"{side}.reorder_point"),
                          F.lit(False))

    lp, lo = low("postgres"), low("oracle")
    return (cur.filter(lp != lo)
               .select("product_id",
                       F.when(lp, F.lit("postgres")).otherwise(F.lit("oracle")).alias("low_in"),
                       F.col("postgres.current_stock").alias("stock_pg"),
                       F.col("oracle.current_stock").alias("stock_oracle")))


def inventory_value_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each differing column of a product's current postgres and oracle rows,
    both values as text (NULL equal to NULL)."""
    cur = current_by_system(spark, tables_dir).filter(
        F.col("postgres").isNotNull() & F.col("oracle").isNotNull())

    def text(side, c):
        return micros_text(f"{side}.{c}") if c == "last_updated" else F.col(f"{side}.{c}").cast("string")

    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), text("postgres", c).alias("value_pg"),
                 text("oracle", c).alias("value_oracle"),
                 (~F.col(f"postgres.{c}").eqNullSafe(F.col(f"oracle.{c}"))).alias("differs"))
        for c in SNAPSHOT_PAYLOAD])
    return (cur.select("product_id", F.inline(entries))
               .filter("differs").drop("differs"))


def discrepancy_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the inventory discrepancies to a folder and read them back.

    A later run replaces the folder's rows; an empty result still reads back
    with its six columns.
    """
    path = output_path or output_folder(spark, "inventory_discrepancies", tables_dir)
    return replace_table(inventory_check(spark, tables_dir).details, path)


def stock_history_gaps(spark: SparkSession, tables_dir: str, base: str = "postgres",
                       other: str = "oracle") -> DataFrame:
    """Products whose snapshot history in ``other`` lacks snapshot times the
    baseline holds: per product, how many baseline snapshot times (distinct
    ``last_updated``, NULL excluded) the other system has no snapshot for,
    and the first and last of them.

    A lagging or partial load shows here before it changes any current
    stock.  Both sides are reduced to distinct (product, time) pairs and
    compared with an anti-join on both keys, so a product's long history is
    spread over tasks by time.
    """
    stock = snapshots(spark, tables_dir).filter(F.col("last_updated").isNotNull())
    times = stock.select("system", "product_id", "last_updated")
    have = times.filter(F.col("system") == base).select("product_id", "last_updated").distinct()
    other_times = times.filter(F.col("system") == other).select("product_id", "last_updated")
    missing = have.join(other_times, ["product_id", "last_updated"], "left_anti")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("missing_snapshots"),
        F.min("last_updated").alias("first_missing"), F.max("last_updated").alias("last_missing"))


def stock_at_snapshot_time(spark: SparkSession, tables_dir: str, base: str = "postgres",
                           other: str = "oracle") -> DataFrame:
    """Each baseline snapshot beside the stock the other system had at that moment.

    Systems take snapshots at different times; comparing their newest rows
    would report every sale in between.  The other system's stock is that of its
    latest snapshot that is not later, of equally late ones the smallest.  All
    baseline rows with a time stay, repeated ones included.  Values are carried
    forward over range partitions, so a product's history may have any length.
    """
    stock = snapshots(spark, tables_dir).filter(F.col("last_updated").isNotNull())
    known = (stock.filter(F.col("system") == other).groupBy("product_id", "last_updated")
                  .agg(F.min("current_stock").alias("stock"))
                  .select("product_id", "last_updated", F.lit(0).alias("asks"), F.lit(None).cast("long").alias("stock_pg"),
                          F.struct("last_updated", "stock").alias("held")))
    asked = stock.filter(F.col("system") == base).select(
        "product_id", "last_updated", F.lit(1).alias("asks"), F.col("current_stock").alias("stock_pg"))
    carried = carry_forward(asked.unionByName(known, allowMissingColumns=True), "product_id", ["last_updated", "asks"],
                            "held", "latest")
    return carried.filter("asks = 1").select(
        "product_id", "last_updated", "stock_pg", F.col("latest.last_updated").alias("last_updated_oracle"),
        F.col("latest.stock").alias("stock_oracle"), (F.col("latest.stock") - F.col("stock_pg")).alias("difference"))


COMPOSITE_PAIRS_SQL = """
WITH l AS (SELECT * FROM stock_snapshots WHERE system = 'postgres'),
     r AS (SELECT * FROM stock_snapshots WHERE system = 'oracle')
SELECT l.product_id, l.product_name, l.current_stock AS current_stock_pg,
       l.last_updated AS last_updated_pg, r.current_stock AS current_stock_oracle,
       r.last_updated AS last_updated_oracle
FROM l JOIN r ON l.product_id IS NOT DISTINCT FROM r.product_id
             AND l.product_name IS NOT DISTINCT FROM r.product_name
"""

FILTER_MISMATCH_SQL = f"""
SELECT * FROM ({COMPOSITE_PAIRS_SQL}) p
WHERE current_stock_pg IS NULL OR current_stock_oracle IS NULL
   OR current_stock_pg <> current_stock_oracle
"""

DISCREPANCY_VERDICT_SQL = f"""
WITH c AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE current_stock_pg IS NULL OR current_stock_oracle IS NULL
                                   OR current_stock_pg <> current_stock_oracle) AS d
           FROM ({COMPOSITE_PAIRS_SQL}) p)
SELECT CASE WHEN d > 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN d > 0 THEN 'Found ' || d || ' products with inventory discrepancies'
            ELSE 'Inventory levels match across systems' END, n, d
FROM c
"""

FILTER_LOW_STOCK_SQL = """
SELECT system, product_id, product_name, current_stock, last_updated
FROM stock_snapshots WHERE current_stock < reorder_point
"""

LATEST_STOCK_SQL = """
SELECT DISTINCT system, product_id, product_name, current_stock, reorder_point, last_updated
FROM (
  SELECT *, row_number() OVER (PARTITION BY system, product_id
      ORDER BY last_updated DESC NULLS LAST, current_stock ASC NULLS LAST,
               reorder_point ASC NULLS LAST, product_name ASC NULLS LAST) AS rn
  FROM stock_snapshots) t
WHERE rn = 1
"""

CURRENT_BY_SYSTEM_SQL = f"""
WITH cur AS ({LATEST_STOCK_SQL}),
     p AS (SELECT * FROM cur WHERE system = 'postgres'),
     o AS (SELECT * FROM cur WHERE system = 'oracle')
"""

LOW_STOCK_ONE_SIDED_SQL = CURRENT_BY_SYSTEM_SQL + """
, b AS (SELECT coalesce(p.product_id, o.product_id) AS product_id,
               coalesce(p.current_stock < p.reorder_point, false) AS lp,
               coalesce(o.current_stock < o.reorder_point, false) AS lo,
               p.current_stock AS stock_pg, o.current_stock AS stock_oracle
        FROM p FULL JOIN o ON p.product_id = o.product_id)
SELECT product_id, CASE WHEN lp THEN 'postgres' ELSE 'oracle' END, stock_pg, stock_oracle
FROM b WHERE lp <> lo
"""

INVENTORY_VALUE_DIFF_SQL = CURRENT_BY_SYSTEM_SQL + """
, j AS (SELECT p.product_id,
               p.product_name AS n1, o.product_name AS n2,
               p.current_stock AS s1, o.current_stock AS s2,
               p.reorder_point AS r1, o.reorder_point AS r2,
               p.last_updated AS t1, o.last_updated AS t2
        FROM p JOIN o ON p.product_id = o.product_id)
SELECT product_id, 'product_name', n1, n2 FROM j WHERE n1 IS DISTINCT FROM n2
UNION ALL
SELECT product_id, 'current_stock', CAST(s1 AS VARCHAR), CAST(s2 AS VARCHAR) FROM j
WHERE s1 IS DISTINCT FROM s2
UNION ALL
SELECT product_id, 'reorder_point', CAST(r1 AS VARCHAR), CAST(r2 AS VARCHAR) FROM j
WHERE r1 IS DISTINCT FROM r2
UNION ALL
SELECT product_id, 'last_updated', strftime(t1, '%Y-%m-%d %H:%M:%S.%f'),
       strftime(t2, '%Y-%m-%d %H:%M:%S.%f') FROM j
WHERE t1 IS DISTINCT FROM t2
"""

STOCK_HISTORY_GAPS_SQL = """
SELECT product_id, count(*), min(last_updated), max(last_updated)
FROM (SELECT DISTINCT product_id, last_updated FROM stock_snapshots
      WHERE system = 'postgres' AND last_updated IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM stock_snapshots o
                  WHERE o.system = 'oracle' AND o.product_id = p.product_id
                    AND o.last_updated = p.last_updated)
GROUP BY 1
"""

STOCK_AT_SNAPSHOT_TIME_SQL = """
WITH o AS (SELECT product_id, last_updated, min(current_stock) AS stock FROM stock_snapshots
           WHERE system = 'oracle' AND last_updated IS NOT NULL GROUP BY 1, 2)
SELECT p.product_id, p.last_updated, p.current_stock, o.last_updated, o.stock, o.stock - p.current_stock
FROM (SELECT * FROM stock_snapshots WHERE system = 'postgres' AND last_updated IS NOT NULL) p
ASOF LEFT JOIN o ON p.product_id = o.product_id AND p.last_updated >= o.last_updated
"""
