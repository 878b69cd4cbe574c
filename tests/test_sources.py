"""Source readers: system selection and JDBC settings (no database here)."""

import pytest

from concord.sources import jdbc
from concord.sources.systems import multi_system_scan, tag_systems

# made-up connection settings for the test
ENV = {
    "PG_HOST": "pg.example", "PG_DATABASE": "sales", "PG_USER": "u", "PG_PASSWORD": "s3cret",
    "ORACLE_HOST": "ora.example", "ORACLE_SERVICE": "ORCL", "ORACLE_USER": "u",
    "ORACLE_PASSWORD": "s3cret", "TERADATA_HOST": "td.example", "TERADATA_USER": "u",
    "TERADATA_PASSWORD": "s3cret", "TERADATA_DATABASE": "dw", "SNOWFLAKE_ACCOUNT": "acme",
    "SNOWFLAKE_USER": "u", "SNOWFLAKE_PASSWORD": "s3cret", "SNOWFLAKE_DATABASE": "db",
    "SNOWFLAKE_WAREHOUSE": "wh", "SNOWFLAKE_SCHEMA": "public",
}


def test_vendor_urls_and_default_ports():
    assert jdbc.source_for("postgres", ENV).url == "jdbc:postgresql://pg.example:5432/sales"
    assert jdbc.source_for("postgres", {**ENV, "PG_PORT": "6543"}).url.endswith(":6543/sales")
    assert jdbc.source_for("oracle", ENV).url == "jdbc:oracle:thin:@//ora.example:1521/ORCL"
    assert jdbc.source_for("teradata", ENV).url == "jdbc:teradata://td.example/DATABASE=dw"
    sf = jdbc.source_for("snowflake", ENV)
    assert sf.url == "jdbc:snowflake://acme.snowflakecomputing.com/"
    assert sf.options()["warehouse"] == "wh" and sf.options()["schema"] == "public"


def test_password_stays_out_of_url_and_repr():
    for name in jdbc.SETTINGS:
        src = jdbc.source_for(name, ENV)
        assert "s3cret" not in src.url and "s3cret" not in repr(src)


def test_unknown_system_and_missing_settings():
    with pytest.raises(ValueError, match="Unsupported database type: mysql"):
        jdbc.source_for("mysql", ENV)
    with pytest.raises(ValueError, match="PG_PASSWORD"):
        jdbc.source_for("postgres", {k: v for k, v in ENV.items() if k != "PG_PASSWORD"})


def test_failed_read_hides_password(spark):
    src = jdbc.JdbcSource("postgres", "jdbc:nosuchdriver://h/db", "no.such.Driver", "u", "s3cret")
    with pytest.raises(RuntimeError) as info:
        jdbc.read_query(spark, src, "SELECT 1")
    assert "s3cret" not in str(info.value)
    assert str(info.value).startswith("Error executing query: ")


def test_lower_labels(spark):
    df = spark.createDataFrame([(1, 2)], "DATE int, DAILY_REVENUE int")
    assert jdbc.lower_labels(df).columns == ["date", "daily_revenue"]


def test_multi_system_scan_rejects_unknown_names(spark, sf0001):
    with pytest.raises(ValueError, match="Unsupported database type: Postgres"):
        multi_system_scan(spark, sf0001, ["Postgres"])
    assert multi_system_scan(spark, sf0001, ["oracle"]).filter("system <> 'oracle'").count() == 0


def test_tag_systems_unions_copies(spark):
    a = spark.createDataFrame([(1,)], "id long")
    b = spark.createDataFrame([(2,), (3,)], "id long")
    rows = sorted(map(tuple, tag_systems({"postgres": a, "oracle": b}).collect()))
    assert rows == [(1, "postgres"), (2, "oracle"), (3, "oracle")]


def test_register_catalog_sets_pushdown_options(spark):
    src = jdbc.source_for("postgres", ENV)
    name = jdbc.register_catalog(spark, "pg_test", src)
    prefix = f"spark.sql.catalog.{name}"
    assert spark.conf.get(prefix).endswith("JDBCTableCatalog")
    assert spark.conf.get(f"{prefix}.url") == src.url
    assert spark.conf.get(f"{prefix}.pushDownAggregate") == "true"


def test_failed_table_read_hides_password(spark):
    src = jdbc.JdbcSource("oracle", "jdbc:nosuchdriver://h/db", "no.such.Driver", "u", "s3cret")
    with pytest.raises(RuntimeError) as info:
        jdbc.read_jdbc_table(spark, src, "TRANSACTIONS", "TRANSACTION_ID", 1, 1000, 4)
    assert "s3cret" not in str(info.value)


def test_partitioned_query_read_hides_password(spark):
    src = jdbc.JdbcSource("postgres", "jdbc:nosuchdriver://h/db", "no.such.Driver", "u", "s3cret")
    with pytest.raises(RuntimeError) as info:
        jdbc.read_query_partitioned(spark, src, "SELECT * FROM transactions", "transaction_id",
                                    1, 1000, 4)
    assert "s3cret" not in str(info.value)
