"""JDBC sources: PostgreSQL, Oracle, Teradata and Snowflake.

Connection settings come from the environment, one set per vendor.  The
password travels as a connection property, never in the URL, and is
removed from any error message.  Result labels are lower-cased on read:
Oracle, Snowflake and Teradata report unquoted names in upper case, and the
checks look columns up in lower case.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    name: str
    url: str
    driver: str
    user: str
    password: str = field(repr=False)
    extra: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"url": self.url, "driver": self.driver, "user": self.user,
                "password": self.password, **self.extra}


def _require(env: Mapping[str, str], *names: str) -> list[str]:
    missing = [n for n in names if not env.get(n)]
    if missing:
        raise ValueError("missing connection settings: " + ", ".join(missing))
    return [env[n] for n in names]


def postgres_settings(env: Mapping[str, str] = os.environ) -> JdbcSource:
    """PG_HOST, PG_DATABASE, PG_USER, PG_PASSWORD; PG_PORT defaults to 5432."""
    host, db, user, pw = _require(env, "PG_HOST", "PG_DATABASE", "PG_USER", "PG_PASSWORD")
    port = env.get("PG_PORT") or "5432"
    return JdbcSource("postgres", f"jdbc:postgresql://{host}:{port}/{db}", "org.postgresql.Driver",
                      user, pw)


def oracle_settings(env: Mapping[str, str] = os.environ) -> JdbcSource:
    """ORACLE_HOST, ORACLE_SERVICE, ORACLE_USER, ORACLE_PASSWORD; ORACLE_PORT
    defaults to 1521.  Connects by service name."""
    host, service, user, pw = _require(env, "ORACLE_HOST", "ORACLE_SERVICE", "ORACLE_USER",
                                       "ORACLE_PASSWORD")
    port = env.get("ORACLE_PORT") or "1521"
    return JdbcSource("oracle", f"jdbc:oracle:thin:@//{host}:{port}/{service}",
                      "oracle.jdbc.OracleDriver", user, pw)


def teradata_settings(env: Mapping[str, str] = os.environ) -> JdbcSource:
    """TERADATA_HOST, TERADATA_USER, TERADATA_PASSWORD, TERADATA_DATABASE."""
    host, user, pw, db = _require(env, "TERADATA_HOST", "TERADATA_USER", "TERADATA_PASSWORD",
                                  "TERADATA_DATABASE")
    return JdbcSource("teradata", f"jdbc:teradata://{host}/DATABASE={db}",
                      "com.teradata.jdbc.TeraDriver", user, pw)


def snowflake_settings(env: Mapping[str, str] = os.environ) -> JdbcSource:
    """SNOWFLAKE_ACCOUNT, SNOWFLAKE_USER, SNOWFLAKE_PASSWORD, SNOWFLAKE_DATABASE,
    SNOWFLAKE_WAREHOUSE, SNOWFLAKE_SCHEMA."""
    account, user, pw, db, wh, schema = _require(
        env, "SNOWFLAKE_ACCOUNT", "SNOWFLAKE_USER", "SNOWFLAKE_PASSWORD", "SNOWFLAKE_DATABASE",
        "SNOWFLAKE_WAREHOUSE", "SNOWFLAKE_SCHEMA")
    return JdbcSource("snowflake", f"jdbc:snowflake://{account}.snowflakecomputing.com/",
                      "net.snowflake.client.jdbc.SnowflakeDriver", user, pw,
                      {"db": db, "warehouse": wh, "schema": schema})


SETTINGS: dict[str, Callable[[Mapping[str, str]], JdbcSource]] = {
    "postgres": postgres_settings,
    "oracle": oracle_settings,
    "teradata": teradata_settings,
    "snowflake": snowflake_settings,
}


def source_for(system: str, env: Mapping[str, str] = os.environ) -> JdbcSource:
    """Settings of a named system; an unknown name raises ValueError."""
    if system not in SETTINGS:
        raise ValueError(f"Unsupported database type: {system}")
    return SETTINGS[system](env)


def lower_labels(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def _redacted(exc: Exception, source: JdbcSource) -> RuntimeError:
    text = str(exc)
    if source.password:
        text = text.replace(source.password, "***")
    return RuntimeError(f"Error executing query: {text or type(exc).__name__}")


def read_query(spark: SparkSession, source: JdbcSource, query: str,
               fetch_size: int = 10_000) -> DataFrame:
    """The result of native SQL run inside the database, labels lower-cased.

    The query text is sent unchanged (dialect functions and all), so the
    database does its own filtering and aggregation and only the result
    crosses the network.
    """
    try:
        df = (spark.read.format("jdbc").options(**source.options())
                   .option("query", query).option("fetchsize", str(fetch_size)).load())
    except Exception as exc:  # hide the password from the message
        raise _redacted(exc, source) from None
    return lower_labels(df)


def read_query_partitioned(spark: SparkSession, source: JdbcSource, query: str,
                           partition_column: str, lower_bound, upper_bound,
                           num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """A native query read in ``num_partitions`` parallel range slices.

    Spark refuses ``partitionColumn`` together with ``query``, so the query
    is wrapped as a derived table; each executor then runs the query with
    its own range predicate on ``partition_column``.
    """
    return read_jdbc_table(spark, source, f"({query}) q", partition_column, lower_bound,
                           upper_bound, num_partitions, fetch_size)


def read_jdbc_table(spark: SparkSession, source: JdbcSource, table: str,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel range queries on
    ``partition_column`` when given (each executor pulls one range)."""
    reader = (spark.read.format("jdbc").options(**source.options())
                   .option("dbtable", table).option("fetchsize", str(fetch_size)))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions or 8)))
    try:
        df = reader.load()
    except Exception as exc:  # hide the password from the message
        raise _redacted(exc, source) from None
    return lower_labels(df)


def register_catalog(spark: SparkSession, name: str, source: JdbcSource,
                     fetch_size: int = 10_000) -> str:
    """Register ``source`` as a JDBC table catalog called ``name``.

    Tables then read as ``spark.table(f"{name}.<schema>.<table>")``.  Through
    the catalog Spark pushes filters, column-to-column predicates, counts
    and grouped sums into the database, so a count or daily-total check
    moves one row per group instead of every row.
    """
    prefix = f"spark.sql.catalog.{name}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    for key, value in {**source.options(), "pushDownAggregate": "true",
                       "pushDownPredicate": "true", "fetchsize": str(fetch_size)}.items():
        spark.conf.set(f"{prefix}.{key}", value)
    return name


# The daily revenue query in each dialect, as the reconciliation sends it:
# per calendar day, the sum of amounts at or after midnight seven days before
# the run date, ordered by day.
DAILY_REVENUE_QUERIES = {
    "postgres": ("SELECT DATE(transaction_date) AS date, SUM(amount) AS daily_revenue "
                 "FROM transactions WHERE transaction_date >= DATE '{since}' "
                 "GROUP BY DATE(transaction_date) ORDER BY date"),
    "snowflake": ("SELECT DATE_TRUNC('day', transaction_date)::DATE AS date, SUM(amount) AS daily_revenue "
                  "FROM transactions WHERE transaction_date >= '{since}'::DATE "
                  "GROUP BY DATE_TRUNC('day', transaction_date) ORDER BY date"),
}


def daily_revenue_query(spark: SparkSession, system: str, since: str,
                        env: Mapping[str, str] = os.environ) -> DataFrame:
    """Send the daily revenue query to ``system`` and return ``date, daily_revenue``.

    ``since`` must be an ISO date; anything else raises ValueError."""
    if system not in DAILY_REVENUE_QUERIES:
        raise ValueError(f"Unsupported database type: {system}")
    return read_query(spark, source_for(system, env), DAILY_REVENUE_QUERIES[system].format(since=dt.date.fromisoformat(since)))


# What the customer and inventory checks ask of every system; the date and
# comparison syntax is common to all four databases.
CUSTOMER_COUNT_QUERY = "SELECT COUNT(*) AS customer_count FROM customers WHERE created_date >= DATE '{since}'"
LOW_STOCK_QUERY = ("SELECT product_id, product_name, current_stock, last_updated "
                   "FROM inventory WHERE current_stock < reorder_point")


def customer_count_query(spark: SparkSession, system: str, since: str,
                         env: Mapping[str, str] = os.environ) -> DataFrame:
    """One row, ``customer_count``: customers created on or after ``since``
    (an ISO date), counted inside the database."""
    query = CUSTOMER_COUNT_QUERY.format(since=dt.date.fromisoformat(since))
    return read_query(spark, source_for(system, env), query)


def low_stock_query(spark: SparkSession, system: str, env: Mapping[str, str] = os.environ) -> DataFrame:
    """The products below their reorder point, filtered inside the database."""
    return read_query(spark, source_for(system, env), LOW_STOCK_QUERY)
