"""Profile the columns of each system's copy of a table, to show where copies
drift before a check is written for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.dates import micros_text
from concord.sources.tables import read_table

TABLES = ("customer_extracts", "ledger_entries", "stock_snapshots")


def as_text(value: str, kind: str) -> Column:
    return micros_text(value) if kind.startswith("timestamp") else F.col(value).cast("string")


def profile_columns(df: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """Profile ``columns``, all of type ``kind``, per value of ``system``.

    Rows are first counted per value, so a value that fills a column costs one
    row per task, and the distinct values of a column are spread over all tasks.
    Values are compared in their own type.
    """
    values = (df.select("system", *columns).unpivot("system", columns, "column_name", "value")
                .groupBy("system", "column_name", "value").agg(F.count("*").alias("n")))
    profile = values.groupBy("system", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").alias("low"), F.max("value").alias("high"))
    return profile.select("column_name", "system", "rows", "nulls", "distinct_values",
                          as_text("low", kind).alias("min_value"), as_text("high", kind).alias("max_value"))


def system_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, smallest and greatest value of every
    column of the customer, transaction and inventory tables per system."""
    profiles = []
    for name in TABLES:
        df = read_table(spark, tables_dir, name)
        by_kind: dict[str, list[str]] = {}
        for column, kind in df.dtypes:
            if column != "system":
                by_kind.setdefault(kind, []).append(column)
        profiles += [profile_columns(df, columns, kind).select(F.lit(name).alias("table_name"), "*")
                     for kind, columns in by_kind.items()]
    return reduce(DataFrame.unionByName, profiles)


COLUMN_PROFILE_SQL = """
WITH c AS (SELECT system, unnest([
             {'c': 'customer_id', 'number': customer_id::DECIMAL(38,2), 'time': NULL::TIMESTAMP, 'text': NULL::VARCHAR},
             {'c': 'created_date', 'number': NULL, 'time': created_date::TIMESTAMP, 'text': NULL},
             {'c': 'extracted_at', 'number': NULL, 'time': extracted_at, 'text': NULL},
             {'c': 'status', 'number': NULL, 'time': NULL, 'text': status}]) AS v FROM customer_extracts),
     l AS (SELECT system, unnest([
             {'c': 'entry_id', 'number': entry_id::DECIMAL(38,2), 'time': NULL::TIMESTAMP, 'text': NULL::VARCHAR},
             {'c': 'account_id', 'number': account_id, 'time': NULL, 'text': NULL},
             {'c': 'transaction_date', 'number': NULL, 'time': transaction_date, 'text': NULL},
             {'c': 'amount', 'number': amount, 'time': NULL, 'text': NULL},
             {'c': 'posted_at', 'number': NULL, 'time': posted_at, 'text': NULL},
             {'c': 'memo', 'number': NULL, 'time': NULL, 'text': memo}]) AS v FROM ledger_entries),
     s AS (SELECT system, unnest([
             {'c': 'product_id', 'number': product_id::DECIMAL(38,2), 'time': NULL::TIMESTAMP, 'text': NULL::VARCHAR},
             {'c': 'product_name', 'number': NULL, 'time': NULL, 'text': product_name},
             {'c': 'current_stock', 'number': current_stock, 'time': NULL, 'text': NULL},
             {'c': 'reorder_point', 'number': reorder_point, 'time': NULL, 'text': NULL},
             {'c': 'last_updated', 'number': NULL, 'time': last_updated, 'text': NULL}]) AS v FROM stock_snapshots),
     v AS (SELECT 'customer_extracts' AS t, system, v.* FROM c UNION ALL
           SELECT 'ledger_entries', system, v.* FROM l UNION ALL
           SELECT 'stock_snapshots', system, v.* FROM s)
SELECT t, c, system, count(*), count(*) - count(number) - count(time) - count(text),
       count(DISTINCT number) + count(DISTINCT time) + count(DISTINCT text),
       CASE WHEN c = 'amount' THEN min(number)::VARCHAR WHEN c = 'created_date' THEN min(time)::DATE::VARCHAR
            ELSE coalesce(min(number)::BIGINT::VARCHAR, strftime(min(time), '%Y-%m-%d %H:%M:%S.%f'), min(text)) END,
       CASE WHEN c = 'amount' THEN max(number)::VARCHAR WHEN c = 'created_date' THEN max(time)::DATE::VARCHAR
            ELSE coalesce(max(number)::BIGINT::VARCHAR, strftime(max(time), '%Y-%m-%d %H:%M:%S.%f'), max(text)) END
FROM v GROUP BY t, c, system
"""
