"""Approximate jobs against exact brute-force answers."""

import math

from concord.plans import customers, operations, transactions
from tests.compare import duck_for


def test_processing_time_quantiles_rank_error(spark, sf001):
    got = {(r.day, r.route): r for r in operations.processing_time_quantiles(spark, sf001).collect()}
    con = duck_for(sf001)
    rows = con.execute("""
        SELECT CAST(ts AS DATE), lower(trim(route, ' ')), list(processing_ms ORDER BY processing_ms)
        FROM scan_attempts WHERE ts IS NOT NULL AND success AND processing_ms IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for day, route, values in rows:
        r = got[(day, route)]
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - slack <= target <= hi + slack, (day, route, q, v, lo, hi, target)


def test_approx_distinct_customers_within_bound(spark, sf001):
    got = {r.system: r.approx_customers
           for r in customers.approx_distinct_customers(spark, sf001).collect()}
    exact = dict(duck_for(sf001).execute(
        "SELECT system, count(DISTINCT customer_id) FROM customer_extracts GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for system, n in exact.items():
        if n < 1000:
            assert got[system] == n
        else:
            assert abs(got[system] - n) <= 0.02 * n


def test_sampled_transaction_check_interval(spark, sf001):
    row = transactions.sampled_transaction_check(spark, sf001, fraction=0.5).first()
    assert row.sampled_ids > 0
    low, high = transactions.wilson_interval(row.differing_ids, row.sampled_ids)
    assert math.isclose(row.rate_low, low) and math.isclose(row.rate_high, high)
    assert row.rate_low <= row.differing_rate <= row.rate_high


def spark_xxhash64_longs(*values: int) -> int:
    """Spark's xxhash64 over BIGINT columns: each value's 8 little-endian
    bytes hashed in turn, the first with seed 42, each next seeded by the
    previous hash; the result is signed."""
    import struct

    import xxhash
    h = 42
    for v in values:
        h = xxhash.xxh64(struct.pack("<q", v), seed=h % (1 << 64)).intdigest()
    return h - (1 << 64) if h >= (1 << 63) else h


def test_sampled_transaction_check_counts_by_brute_force(spark, sf001):
    fraction, seed = 0.3, 7
    row = transactions.sampled_transaction_check(spark, sf001, fraction=fraction, seed=seed).first()
    con = duck_for(sf001)
    per_id = con.execute("""
        SELECT entry_id,
               count(*) FILTER (WHERE system = 'postgres'), count(*) FILTER (WHERE system = 'snowflake'),
               min(amount) FILTER (WHERE system = 'postgres'), max(amount) FILTER (WHERE system = 'postgres'),
               min(amount) FILTER (WHERE system = 'snowflake'), max(amount) FILTER (WHERE system = 'snowflake')
        FROM ledger_entries GROUP BY 1""").fetchall()
    threshold = int(fraction * 2 ** 31)
    sampled = [r for r in per_id if spark_xxhash64_longs(r[0], seed) % (2 ** 31) < threshold]
    both = [r for r in sampled if r[1] > 0 and r[2] > 0]
    differing = [r for r in both if not (r[3] == r[4] == r[5] == r[6])]
    assert (row.sampled_ids, row.differing_ids) == (len(both), len(differing))
