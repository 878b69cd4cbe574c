"""Property tests over small generated tables."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from concord.plans.checks import pair_counts, reconcile_daily_totals, reconcile_rows

SETTINGS = settings(derandomize=True, max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
LEDGER = "system string, transaction_date timestamp_ntz, amount decimal(18,2)"

amounts = st.decimals(min_value=Decimal("-1000"), max_value=Decimal("1000"), places=2,
                      allow_nan=False, allow_infinity=False)
days = st.integers(min_value=20, max_value=30)
rows = st.lists(st.tuples(days, amounts), min_size=1, max_size=30)


@SETTINGS
@given(rows)
def test_a_ledger_reconciles_with_itself(spark, base_rows):
    data = [(s, dt.datetime(2026, 9, d, 12), a) for d, a in base_rows for s in ("postgres", "snowflake")]
    res = reconcile_daily_totals(spark.createDataFrame(data, LEDGER), "postgres", "snowflake",
                                 "2026-09-30", None, 1)
    r = res.summary.first()
    assert r.validation_status == "PASSED" and r.discrepancy_count == 0


@SETTINGS
@given(rows, st.lists(amounts, min_size=1, max_size=30), st.integers(0, 5), st.integers(0, 5))
def test_larger_tolerance_never_adds_discrepancies(spark, base_rows, drift, p1, extra):
    data = [("postgres", dt.datetime(2026, 9, d, 12), a) for d, a in base_rows]
    data += [("snowflake", dt.datetime(2026, 9, d, 12), a + drift[i % len(drift)] / 100)
             for i, (d, a) in enumerate(base_rows)]
    df = spark.createDataFrame(data, LEDGER)
    small = reconcile_daily_totals(df, "postgres", "snowflake", "2026-09-30", None, p1)
    large = reconcile_daily_totals(df, "postgres", "snowflake", "2026-09-30", None, p1 + extra)
    assert large.summary.first().discrepancy_count <= small.summary.first().discrepancy_count


keys = st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None]))
stock_rows = st.lists(st.tuples(st.sampled_from(["postgres", "oracle"]), keys,
                                st.one_of(st.none(), st.integers(0, 3))), max_size=25)


@SETTINGS
@given(stock_rows)
def test_pair_counts_equal_brute_force_pairs(spark, generated):
    data = [(s, k[0], k[1], v) for s, k, v in generated]
    df = spark.createDataFrame(data, "system string, product_id long, product_name string, "
                                     "current_stock long")
    got = pair_counts(df, ["product_id", "product_name"], "current_stock", "postgres",
                      "oracle").first()
    left = [r for r in data if r[0] == "postgres"]
    right = [r for r in data if r[0] == "oracle"]
    pairs = [(a, b) for a in left for b in right if a[1:3] == b[1:3]]
    mismatched = [p for p in pairs if p[0][3] is None or p[1][3] is None or p[0][3] != p[1][3]]
    assert (got.rows_left, got.rows_right, got.pairs, got.mismatched) == (
        len(left), len(right), len(pairs), len(mismatched))


@SETTINGS
@given(stock_rows)
def test_inventory_details_count_equals_summary(spark, generated):
    data = [(s, k[0], k[1], v, dt.datetime(2026, 9, 1)) for s, k, v in generated if v is not None]
    if not any(r[0] == "postgres" for r in data) or not any(r[0] == "oracle" for r in data):
        return
    df = spark.createDataFrame(data, "system string, product_id long, product_name string, "
                                     "current_stock long, last_updated timestamp_ntz")
    res = reconcile_rows(df, "postgres", "oracle")
    assert res.details.count() == res.summary.first().discrepancy_count
