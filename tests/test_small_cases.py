"""Jobs on a few made-up rows, with the expected rows written out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from concord.plans import operations, revenue

T, D = dt.datetime, dt.date
LEDGER = ("entry_id long, system string, account_id long, transaction_date timestamp_ntz, amount decimal(18,2), "
          "posted_at timestamp_ntz, memo string")
ATTEMPTS = ("attempt_id long, batch_id long, item_id long, ts timestamp_ntz, logged_at timestamp_ntz, route string, "
            "success boolean, error string, processing_ms long, amount decimal(10,2)")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    day, late = T(2026, 9, 28, 23, 59), T(2026, 9, 30, 0, 0)
    ledger = [
        (1, "postgres", 1, day, Decimal("10.00"), T(2026, 9, 29, 23, 59), None),  # one day later: within grace
        (2, "postgres", 1, day, Decimal("5.00"), late, None),
        (2, "postgres", 1, day, Decimal("5.00"), late, None),                     # repeated rows count
        (3, "snowflake", 1, day, None, late, None),                               # late, without an amount
        (4, "snowflake", 1, None, Decimal("9.00"), late, None),                   # no day to belong to
    ]
    attempts = [
        (1, 1, 7, T(2026, 9, 1, 10), day, "own", False, " Jam ", 5, None),
        (2, 1, 7, None, day, "own", True, None, 5, None),
        (3, 1, None, T(2026, 9, 1, 9), day, "own", None, None, 5, None),
        (4, 9, 8, None, day, "own", False, "lost", 5, None),                      # of an unknown batch
    ]
    batches = [(1, "a", day, None), (2, "a", day, None)]
    for name, rows, schema in (("ledger_entries", ledger, LEDGER), ("scan_attempts", attempts, ATTEMPTS),
                               ("scan_batches", batches, "batch_id long, site string, opened_at timestamp_ntz, operator_code string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, expected", [
    (revenue.late_postings, {("postgres", D(2026, 9, 28), 2, Decimal("10.00")), ("snowflake", D(2026, 9, 28), 1, None)}),
    (revenue.revenue_restatements, {("postgres", D(2026, 9, 28), Decimal("10.00"), Decimal("20.00"))}),
    (operations.batch_outcomes, {(1, "completed", 1, 2), (2, "no_checks", 0, 0)}),
    (operations.batch_error_lines, {(1, 1, "Check 7:  Jam "), (3, 1, "Check : ")}),
    (operations.item_retry_summary, {(7, 2, T(2026, 9, 1, 10), T(2026, 9, 1, 10), True, 1), (8, 1, None, None, False, 1)}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_job_gives_the_rows_worked_out_by_hand(spark, tables, job, expected):
    found = list(map(tuple, job(spark, tables).collect()))
    assert len(found) == len(expected) and set(found) == expected
