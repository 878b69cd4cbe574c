"""Edge cases of the checks on small frames built here."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from concord.functions.compare import beyond_tolerance, differs, percent_difference
from concord.operators.counts import counts_long
from concord.plans import checks, inventory, suite
from concord.plans.checks import CheckResult, reconcile_counts, reconcile_daily_totals, reconcile_rows
from concord.sources.versions import read_version

D = Decimal
T = dt.datetime

TOLERANCE = [
    (D("100.00"), D("101.00"), False), (D("100.00"), D("101.01"), True),
    (D("1.00"), D("1.01"), False), (D("100000000.00"), D("101000000.01"), True),
    (D("100.00"), D("99.00"), False), (D("99.00"), D("100.00"), True),
    (D("-100.00"), D("-102.00"), True), (D("0.00"), D("5.00"), True),
    (D("0.00"), D("0.00"), False), (None, D("5.00"), None),
]


def test_tolerance_rule_is_exact(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in TOLERANCE], "a decimal(28,2), b decimal(28,2)")
    got = [r.f for r in df.select(beyond_tolerance("a", "b", 1).alias("f")).collect()]
    assert got == [want for _, _, want in TOLERANCE]


def test_percent_difference_null_on_zero_base(spark):
    df = spark.createDataFrame([(D("0.00"), D("5.00")), (D("200.00"), D("150.00"))],
                               "a decimal(28,2), b decimal(28,2)")
    got = [r.p for r in df.select(percent_difference("a", "b").alias("p")).collect()]
    assert got == [None, 25.0]


def test_differs_treats_null_as_different(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, None)], "a long, b long")
    assert [r.d for r in df.select(differs("a", "b").alias("d")).collect()] == [False, True, True, True]
    assert [r.d for r in df.select(differs("a", "b", nulls_equal=True).alias("d")).collect()] == \
        [False, True, True, False]


def summary(result: CheckResult):
    return tuple(result.summary.select("validation_status", "compared_count",
                                       "discrepancy_count").first())


def test_counts_equal_and_empty_system(spark):
    rows = [(s,) for s in ("postgres", "oracle", "teradata") for _ in range(3)]
    df = spark.createDataFrame(rows, "system string")
    systems = ["postgres", "oracle", "teradata", "snowflake"]
    r = reconcile_counts(df, systems).summary.first()
    assert r.validation_status == "FAILED" and r.snowflake_count == 0 and r.discrepancy_count == 1
    empty = spark.createDataFrame([], "system string")
    assert reconcile_counts(empty, systems).summary.first().validation_status == "PASSED"
    assert sorted(map(tuple, counts_long(df, systems).collect())) == sorted(
        [("postgres", 3), ("oracle", 3), ("teradata", 3), ("snowflake", 0)])


def test_month_cutoff_clamps_to_month_end(spark, tmp_path):
    # as_of 2024-03-31: cutoff 2024-02-29, so 02-28 is out and 02-29 is in
    df = spark.createDataFrame([(1, "postgres", dt.date(2024, 2, 28)),
                                (2, "postgres", dt.date(2024, 2, 29))],
                               "customer_id long, system string, created_date date")
    got = df.filter(F.col("created_date") >= checks.months_back("2024-03-31", 1)).collect()
    assert [r.customer_id for r in got] == [2]


LEDGER = "system string, transaction_date timestamp_ntz, amount decimal(18,2)"


def test_revenue_cutoff_boundaries_and_future_rows(spark):
    rows = [("postgres", T(2026, 9, 22, 23, 59, 59, 999999), D("1.00")),
            ("postgres", T(2026, 9, 23), D("10.00")), ("snowflake", T(2026, 9, 23), D("10.00")),
            ("postgres", T(2026, 10, 2), D("3.00")), ("snowflake", T(2026, 10, 2), D("3.00"))]
    res = reconcile_daily_totals(spark.createDataFrame(rows, LEDGER), "postgres", "snowflake",
                                 "2026-09-30", 7, 1)
    assert summary(res) == ("PASSED", 2, 0)


def test_revenue_no_common_day_passes_and_empty_side_errors(spark):
    rows = [("postgres", T(2026, 9, 24), D("1.00")), ("snowflake", T(2026, 9, 25), D("1.00"))]
    res = reconcile_daily_totals(spark.createDataFrame(rows, LEDGER), "postgres", "snowflake",
                                 "2026-09-30", 7, 1)
    assert summary(res) == ("PASSED", 0, 0)
    only_pg = spark.createDataFrame(rows[:1], LEDGER)
    r = reconcile_daily_totals(only_pg, "postgres", "snowflake", "2026-09-30", 7, 1).summary.first()
    assert r.validation_status == "ERROR" and r.compared_count is None
    assert r.message.startswith("Error during validation: ")


def test_revenue_details_in_date_order(spark):
    rows = [(s, T(2026, 9, d), a) for d in (29, 24, 27) for s, a in
            (("postgres", D("100.00")), ("snowflake", D("90.00")))]
    res = reconcile_daily_totals(spark.createDataFrame(rows, LEDGER), "postgres", "snowflake",
                                 "2026-09-30", 7, 1)
    assert [r.date.day for r in res.details.collect()] == [24, 27, 29]


STOCK = "system string, product_id long, product_name string, current_stock long, last_updated timestamp_ntz"


def stock_check(spark, rows):
    return reconcile_rows(spark.createDataFrame(rows, STOCK), "postgres", "oracle")


def test_inventory_cases(spark):
    t1, t2 = T(2026, 9, 1), T(2026, 9, 2)
    assert summary(stock_check(spark, [("postgres", 1, "a", 5, t1), ("oracle", 1, "a", 6, t1)])) == \
        ("FAILED", 1, 1)
    assert summary(stock_check(spark, [("postgres", 1, "a", 5, t1), ("oracle", 1, "a", 5, t2)])) == \
        ("PASSED", 1, 0)
    assert summary(stock_check(spark, [("postgres", 1, None, 5, t1), ("oracle", 1, None, 6, t1)])) == \
        ("FAILED", 1, 1)
    dup = [("postgres", 1, "a", 1, t1), ("postgres", 1, "a", 2, t1),
           ("oracle", 1, "a", 3, t1), ("oracle", 1, "a", 4, t1)]
    res = stock_check(spark, dup)
    assert summary(res) == ("FAILED", 4, 4) and res.details.count() == 4
    renamed = [("postgres", 1, "a", 1, t1), ("oracle", 1, "A", 2, t1), ("oracle", 2, "b", 2, t1)]
    r = stock_check(spark, renamed).summary.first()
    assert (r.validation_status, r.compared_count) == ("PASSED", 0)
    r = stock_check(spark, [("postgres", 1, "a", 1, t1)]).summary.first()
    assert r.validation_status == "ERROR"
    assert r.message.startswith("Error during inventory validation: ")


def test_suite_isolates_a_failing_check(spark, sf0001):
    def broken():
        return checks.revenue_check(spark, "/nonexistent/folder")
    result = suite.run_suite(spark, [
        suite.Check("customer_data", lambda: checks.customer_check(spark, sf0001)),
        suite.Check("revenue_data", broken),
        suite.Check("inventory_levels", lambda: checks.inventory_check(spark, sf0001),
                    checks.INVENTORY_ERROR_PREFIX)])
    rows = result.report.collect()
    assert [r.check_name for r in rows] == ["customer_data", "revenue_data", "inventory_levels"]
    assert rows[1].validation_status == "ERROR" and rows[1].compared_count is None
    assert rows[1].message.startswith("Error during validation: ")
    assert rows[0].validation_status != "ERROR" and rows[2].validation_status != "ERROR"


def test_report_rows_are_appended(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="rep-"), "report")
    suite.validation_report(spark, sf0001, report_path=path).collect()
    suite.validation_report(spark, sf0001, report_path=path).collect()
    stored = spark.read.parquet(path)
    assert stored.count() == 6 and "run_at" in stored.columns


def test_current_stock_merge_is_idempotent_and_keeps_newer(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cur-"), "current")
    schema = ("system string, product_id long, product_name string, current_stock long, "
              "reorder_point long, last_updated timestamp_ntz")
    new = spark.createDataFrame([("postgres", 1, "a", 5, 10, T(2026, 9, 2))], schema)
    old = spark.createDataFrame([("postgres", 1, "a", 9, 10, T(2026, 9, 1)),
                                 ("postgres", 2, "b", 1, 10, None)], schema)
    inventory.merge_current_stock(spark, new, path)
    first = sorted(map(tuple, inventory.merge_current_stock(spark, old, path).collect()))
    again = sorted(map(tuple, inventory.merge_current_stock(spark, old, path).collect()))
    assert first == again
    assert first == [("postgres", 1, "a", 5, 10, T(2026, 9, 2)), ("postgres", 2, "b", 1, 10, None)]


@pytest.mark.parametrize("name", ["transaction_match", "authorization_routing"])
def test_jobs_write_their_tables(spark, sf0001, name):
    from concord.plans import authorizations, transactions
    job = {"transaction_match": transactions.transaction_match,
           "authorization_routing": authorizations.authorization_routing}[name]
    path = os.path.join(tempfile.mkdtemp(prefix="out-"), name)
    written = job(spark, sf0001, output_path=path)
    assert sorted(map(tuple, written.collect())) == sorted(
        map(tuple, job(spark, sf0001, write=False).collect()))
    assert os.path.isdir(path)


def test_ntz_micros_ignores_session_zone(spark):
    from concord.functions.dates import ntz_micros
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(T(2026, 3, 8, 2, 30),), (T(2026, 3, 8, 3, 30),),
                                    (T(1969, 12, 31, 23, 59, 59, 999999),)], "t timestamp_ntz")
        got = [r.m for r in df.select(ntz_micros("t").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    epoch = T(1970, 1, 1)
    want = [int((r - epoch).total_seconds() * 1_000_000) for r in
            (T(2026, 3, 8, 2, 30), T(2026, 3, 8, 3, 30), T(1969, 12, 31, 23, 59, 59, 999999))]
    assert got == want


def test_cutoff_literal_ignores_session_zone(spark):
    from concord.functions.dates import midnight_days_back
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(T(2026, 9, 22, 23, 59),), (T(2026, 9, 23, 0, 0),)],
                                   "t timestamp_ntz")
        kept = [r.t for r in df.filter(F.col("t") >= midnight_days_back("2026-09-30", 7)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert kept == [T(2026, 9, 23, 0, 0)]


def test_command_line_prints_verdicts(spark, sf0001, capsys):
    from concord.__main__ import main
    path = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    code = main(["validate", sf0001, "--report", path])
    out = capsys.readouterr().out
    printed = {line.split()[1].rstrip(":"): line.split()[0] for line in out.splitlines() if line}
    assert printed == {r.check_name: r.validation_status for r in spark.read.parquet(path).collect()}
    assert code in (0, 1)
    assert spark.read.parquet(path).count() == 3


def test_registry_runs_checks_in_order_with_custom_check(spark, sf0001):
    registry = suite.standard_registry().register("negative_stock", checks.negative_stock_check)
    assert registry.names() == ["customer_data", "revenue_data", "inventory_levels", "negative_stock"]
    with pytest.raises(ValueError):
        registry.register("negative_stock", checks.negative_stock_check)
    result = suite.run_suite(spark, registry.suite(spark, sf0001))
    assert [r.check_name for r in result.report.collect()] == registry.names()
    folder = tempfile.mkdtemp(prefix="details-")
    paths = suite.export_details(result, folder)
    assert set(paths) == set(result.details)
    for name, path in paths.items():
        assert read_version(spark, path).count() == result.records[name].count()


def test_empty_side_can_pass(spark):
    rows = [("postgres", T(2026, 9, 24), D("1.00"))]
    res = reconcile_daily_totals(spark.createDataFrame(rows, LEDGER), "postgres", "snowflake",
                                 "2026-09-30", 7, 1, on_empty="pass")
    assert summary(res) == ("PASSED", 0, 0)
    one = spark.createDataFrame([("postgres", 1, "a", 1, T(2026, 9, 1))], STOCK)
    assert summary(reconcile_rows(one, "postgres", "oracle", on_empty="pass")) == ("PASSED", 0, 0)
    with pytest.raises(ValueError):
        reconcile_rows(one, "postgres", "oracle", on_empty="skip")


def test_nan_totals_are_never_flagged(spark):
    rows = [("postgres", T(2026, 9, 24), float("nan")), ("snowflake", T(2026, 9, 24), 5.0),
            ("postgres", T(2026, 9, 25), 100.0), ("snowflake", T(2026, 9, 25), 150.0)]
    df = spark.createDataFrame(rows, "system string, transaction_date timestamp_ntz, amount double")
    res = reconcile_daily_totals(df, "postgres", "snowflake", "2026-09-30", 7, 1)
    assert summary(res) == ("FAILED", 2, 1)
    assert [r.date.day for r in res.details.collect()] == [25]


def test_salted_align_gives_the_same_pairs(spark):
    from concord.operators.align import align
    left = spark.createDataFrame([(1, "a", i) for i in range(40)] + [(2, None, 7), (3, "c", 1)],
                                 "id long, name string, v long")
    right = spark.createDataFrame([(1, "a", i) for i in range(25)] + [(2, None, 8), (4, "d", 1)],
                                  "id long, name string, v long")
    plain = sorted(map(tuple, align(left, right, ["id", "name"], ("_l", "_r")).collect()),
                   key=repr)
    salted = sorted(map(tuple, align(left, right, ["id", "name"], ("_l", "_r"), salt=6).collect()),
                    key=repr)
    assert plain == salted and len(plain) == 40 * 25 + 1


def test_parallel_suite_matches_sequential(spark, sf0001):
    def broken():
        return checks.revenue_check(spark, "/nonexistent/folder")
    suite_checks = [*suite.standard_suite(spark, sf0001),
                    suite.Check("broken", broken)]
    one = [tuple(r) for r in suite.run_suite(spark, suite_checks).report.collect()]
    many = [tuple(r) for r in suite.run_suite(spark, suite_checks, parallelism=4).report.collect()]
    assert one == many
    assert [r[0] for r in many] == ["customer_data", "revenue_data", "inventory_levels", "broken"]
    assert many[-1][1] == "ERROR"


@pytest.mark.parametrize("once", [False, True])
def test_inventory_pairs_come_back_from_the_record(spark, odd, once):
    """A busy product is stored by its rows, not by its pairs."""
    rows = [("postgres", 1, "a", i % 3, T(2026, 9, 1 + i % 4)) for i in range(60)]
    rows += [("oracle", 1, "a", i % 5, T(2026, 9, 2)) for i in range(60)] + [("postgres", 2, None, None, None), ("oracle", 2, None, 4, None)]
    rows += [("postgres", 3, "same", 7, None), ("oracle", 3, "same", 7, None)]
    result = reconcile_rows(spark.createDataFrame(rows, STOCK), "postgres", "oracle", once=once)
    assert result.record.count() <= 12 + 5 + 2 and result.record.filter("product_id = 3").isEmpty()
    assert summary(result)[1:] == (3602, result.details.count())
    for found in (result, checks.inventory_check(spark, odd, once=once)):
        again = checks.discrepancies_of_record(found.record)
        assert again.exceptAll(found.details).isEmpty() and found.details.exceptAll(again).isEmpty()
