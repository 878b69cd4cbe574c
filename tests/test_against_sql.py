"""Each job against a DuckDB statement of its expected result."""

import pytest

from concord.plans import (authorizations, checks, customers, inventory, ledger_differences, operations,
                           profiles, revenue, transactions)
from concord.sources import systems
from tests.compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("validate_customers", checks.validate_customers, checks.VALIDATE_CUSTOMERS_SQL),
    ("validate_revenue", checks.validate_revenue, checks.VALIDATE_REVENUE_SQL),
    ("revenue_discrepancies", checks.revenue_discrepancies, checks.REVENUE_DISCREPANCIES_SQL),
    ("validate_inventory", checks.validate_inventory, checks.VALIDATE_INVENTORY_SQL),
    ("inventory_discrepancies", checks.inventory_discrepancies, checks.INVENTORY_DISCREPANCIES_SQL),
    ("custom_check", checks.negative_stock, checks.NEGATIVE_STOCK_SQL),
    ("daily_revenue", revenue.daily_revenue, revenue.DAILY_REVENUE_SQL),
    ("join_daily_series", revenue.join_daily_series, revenue.DAILY_SERIES_SQL),
    ("percent_difference", revenue.percent_difference_by_day, revenue.PERCENT_DIFFERENCE_SQL),
    ("filter_tolerance", revenue.filter_tolerance, revenue.FILTER_TOLERANCE_SQL),
    ("filter_trailing_days", revenue.filter_trailing_days, revenue.FILTER_TRAILING_DAYS_SQL),
    ("date_functions", revenue.date_functions, revenue.DATE_FUNCTIONS_SQL),
    ("revenue_gap_causes", revenue.revenue_gap_causes, revenue.REVENUE_GAP_CAUSES_SQL),
    ("late_postings", revenue.late_postings, revenue.LATE_POSTINGS_SQL),
    ("revenue_restatements", revenue.revenue_restatements, revenue.REVENUE_RESTATEMENTS_SQL),
    ("account_revenue_reconcile", revenue.account_revenue_reconcile,
     revenue.ACCOUNT_REVENUE_RECONCILE_SQL),
    ("filter_trailing_month", customers.filter_trailing_month, customers.FILTER_TRAILING_MONTH_SQL),
    ("count_by_system", customers.count_by_system, customers.COUNT_BY_SYSTEM_SQL),
    ("counts_side_by_side", customers.counts_side_by_side, customers.COUNTS_SIDE_BY_SIDE_SQL),
    ("counts_all_equal", customers.counts_all_equal, customers.COUNTS_ALL_EQUAL_SQL),
    ("customer_count_history", customers.customer_count_history,
     customers.CUSTOMER_COUNT_HISTORY_SQL),
    ("customer_daily_reconcile", customers.customer_daily_reconcile,
     customers.CUSTOMER_DAILY_RECONCILE_SQL),
    ("customer_presence_matrix", customers.customer_presence_matrix,
     customers.CUSTOMER_PRESENCE_MATRIX_SQL),
    ("multi_system_scan", systems.multi_system_scan, customers.MULTI_SYSTEM_SCAN_SQL),
    ("customer_value_diff", customers.customer_value_diff, customers.CUSTOMER_VALUE_DIFF_SQL),
    ("system_column_profile", profiles.system_column_profile, profiles.COLUMN_PROFILE_SQL),
    ("filter_low_stock", inventory.filter_low_stock, inventory.FILTER_LOW_STOCK_SQL),
    ("join_composite_key", inventory.join_composite_key, inventory.COMPOSITE_PAIRS_SQL),
    ("join_composite_key_salted", lambda s, d: inventory.join_composite_key(s, d, salt=4),
     inventory.COMPOSITE_PAIRS_SQL),
    ("filter_mismatch", inventory.filter_mismatch, inventory.FILTER_MISMATCH_SQL),
    ("discrepancy_verdict", inventory.discrepancy_verdict, inventory.DISCREPANCY_VERDICT_SQL),
    ("discrepancy_verdict_by_pairs", inventory.discrepancy_verdict_by_pairs,
     inventory.DISCREPANCY_VERDICT_SQL),
    ("latest_stock_snapshot", inventory.latest_stock_snapshot, inventory.LATEST_STOCK_SQL),
    ("low_stock_one_sided", inventory.low_stock_one_sided, inventory.LOW_STOCK_ONE_SIDED_SQL),
    ("inventory_value_diff", inventory.inventory_value_diff, inventory.INVENTORY_VALUE_DIFF_SQL),
    ("stock_history_gaps", inventory.stock_history_gaps, inventory.STOCK_HISTORY_GAPS_SQL),
    ("discrepancy_export", inventory.discrepancy_export, checks.INVENTORY_DISCREPANCIES_SQL),
    ("transaction_match", transactions.transaction_match, transactions.TRANSACTION_MATCH_SQL),
    ("key_coverage_check", transactions.key_coverage_check, transactions.KEY_COVERAGE_SQL),
    ("duplicate_keys_by_system", transactions.duplicate_keys_by_system,
     transactions.DUPLICATE_KEYS_SQL),
    ("approx_account_heavy_hitters", transactions.approx_account_heavy_hitters,
     transactions.HEAVY_HITTERS_SQL),
    ("route_items", operations.route_items, operations.ROUTE_ITEMS_SQL),
    ("item_rescans", operations.item_rescans, operations.ITEM_RESCANS_SQL),
    ("unrouted_routing_numbers", operations.unrouted_routing_numbers,
     operations.UNROUTED_ROUTING_NUMBERS_SQL),
    ("operations_restatements", operations.operations_restatements,
     operations.OPERATIONS_RESTATEMENTS_SQL),
    ("account_daily_reconcile", revenue.account_daily_reconcile,
     revenue.ACCOUNT_DAILY_RECONCILE_SQL),
    ("route_volume_daily", operations.route_volume_daily, operations.ROUTE_VOLUME_DAILY_SQL),
    ("batch_outcomes", operations.batch_outcomes, operations.BATCH_OUTCOMES_SQL),
    ("batch_error_lines", operations.batch_error_lines, operations.BATCH_ERROR_LINES_SQL),
    ("daily_operations", operations.daily_operations, operations.DAILY_OPERATIONS_SQL),
    ("item_retry_summary", operations.item_retry_summary, operations.ITEM_RETRY_SUMMARY_SQL),
    ("authorization_routing", authorizations.authorization_routing,
     authorizations.AUTHORIZATION_ROUTING_SQL),
    ("authorization_gate_counts", authorizations.authorization_gate_counts,
     authorizations.AUTHORIZATION_GATE_COUNTS_SQL),
    ("fraud_case_queue", authorizations.fraud_case_queue, authorizations.FRAUD_CASE_QUEUE_SQL),
    ("auth_replay_summary", authorizations.auth_replay_summary,
     authorizations.AUTH_REPLAY_SUMMARY_SQL),
    ("ledger_difference_ranges", ledger_differences.ledger_difference_ranges, ledger_differences.DIFFERENCE_RANGES_SQL),
    ("stock_at_snapshot_time", inventory.stock_at_snapshot_time, inventory.STOCK_AT_SNAPSHOT_TIME_SQL),
    ("scanning_pauses", operations.scanning_pauses, operations.SCANNING_PAUSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck_for(tables), sql)
    assert_same_rows(got, want, ordered="ORDER BY" in sql.upper().split(")")[-1])


ZONED = ["validate_revenue", "revenue_discrepancies", "date_functions", "late_postings",
         "revenue_restatements", "latest_stock_snapshot", "daily_operations",
         "processing_time_quantiles", "inventory_value_diff", "customer_value_diff",
         "operations_restatements", "authorization_gate_counts", "filter_trailing_days"]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ZONED],
                         ids=[c[0] for c in CASES if c[0] in ZONED])
def test_results_do_not_depend_on_session_zone(spark, sf001, name, job, sql):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = rows_of_duck(duck_for(sf001), sql)
    assert_same_rows(got, want, ordered="ORDER BY" in sql.upper().split(")")[-1])
