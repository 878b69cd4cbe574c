"""Physical plans: filters reach the scan, no Python rows, no cartesian products."""

import contextlib
import io

import pytest

from concord.plans import checks, customers, inventory, operations, revenue, transactions


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_revenue_cutoff_and_systems_reach_the_scan(spark, sf001):
    text = plan_text(checks.revenue_check(spark, sf001).summary)
    assert "GreaterThanOrEqual(transaction_date,2026-09-23T00:00)" in text
    assert "In(system, [postgres,snowflake])" in text
    assert "ReadSchema: struct<system:string,transaction_date:timestamp_ntz,amount:decimal(18,2)>" in text


def test_customer_cutoff_reaches_the_scan(spark, sf001):
    text = plan_text(checks.customer_check(spark, sf001).summary)
    assert "GreaterThanOrEqual(created_date,2026-08-30)" in text
    assert "ReadSchema: struct<system:string,created_date:date>" in text


JOBS = {
    "revenue": lambda s, d: checks.revenue_check(s, d).summary,
    "inventory": lambda s, d: checks.inventory_check(s, d).summary,
    "transactions": lambda s, d: transactions.transaction_match(s, d, write=False),
    "accounts": revenue.account_revenue_reconcile,
    "history": customers.customer_count_history,
    "latest": inventory.current_stock,
    "operations": operations.daily_operations,
    "routes": operations.route_items,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_rows_or_cartesian_products(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_inventory_verdict_forms_no_pairs(spark, sf001):
    text = plan_text(checks.inventory_check(spark, sf001).summary)
    assert "Join" not in text


def test_one_layout_serves_both_ledger_aggregations(spark, sf001):
    for job in (transactions.duplicate_keys_by_system,
                lambda s, d: transactions.transaction_match(s, d, write=False)):
        text = plan_text(job(spark, sf001)).split("\n\n")[0]
        assert text.count("Exchange") == 1


def test_large_rows_are_not_shuffled_by_system(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for job in (customers.approx_distinct_customers, transactions.approx_account_heavy_hitters):
            assert "SortMergeJoin" not in plan_text(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
