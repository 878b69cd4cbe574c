"""Streaming jobs over small landed files: late rows, replays, restarts."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from concord.sources.versions import read_batches, read_version
from concord.streaming import authorizations, intake, operations, rapid, revenue, suite
from concord.streaming.common import file_stream, run_to_end

LEDGER = ("entry_id long, system string, account_id long, transaction_date timestamp_ntz, "
          "amount decimal(18,2), posted_at timestamp_ntz, memo string")
T = dt.datetime


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_revenue_stream_takes_late_rows_and_restarts(spark):
    run = tempfile.mkdtemp(prefix="st-rev-")
    landing, sink, ck = (os.path.join(run, x) for x in ("landing", "sink", "ck"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], LEDGER).schema
    land(spark, [(1, "postgres", 1, T(2026, 9, 1, 10), Decimal("100.00"), T(2026, 9, 1, 11), None),
                 (1, "snowflake", 1, T(2026, 9, 1, 10), Decimal("100.00"), T(2026, 9, 1, 11), None),
                 (2, "postgres", 1, T(2026, 9, 2, 10), None, T(2026, 9, 2, 11), "x")],
         LEDGER, landing, "b1")

    def go():
        stream = file_stream(spark, landing, schema, "parquet", max_files_per_trigger=1)
        run_to_end(revenue.start_revenue_reconcile(stream, sink, ck))

    go()
    # a row posted ten days late for 2026-09-01, and a new day
    land(spark, [(3, "snowflake", 1, T(2026, 9, 1, 12), Decimal("5.00"), T(2026, 9, 11), None),
                 (4, "snowflake", 2, T(2026, 9, 3, 9), Decimal("7.00"), T(2026, 9, 3, 9), None),
                 (4, "snowflake", 2, T(2026, 9, 3, 9), Decimal("7.00"), T(2026, 9, 3, 9), None)],
         LEDGER, landing, "b2")
    go()
    got = {r.date: (r.daily_revenue_pg, r.daily_revenue_sf, r.discrepant)
           for r in revenue.revenue_verdicts(spark, sink).collect()}
    assert got == {dt.date(2026, 9, 1): (Decimal("100.00"), Decimal("105.00"), True),
                   dt.date(2026, 9, 2): (None, None, None),
                   dt.date(2026, 9, 3): (None, Decimal("14.00"), None)}


def test_authorization_stream_appends_each_id_once(spark):
    run = tempfile.mkdtemp(prefix="st-auth-")
    landing, table, ck = (os.path.join(run, x) for x in ("landing", "table", "ck"))
    os.makedirs(landing)
    schema = ("auth_id long, account_id long, requested_at timestamp_ntz, amount decimal(12,2), "
              "channel string, system_declined boolean, basic_fraud boolean, funds_declined boolean, "
              "fraud_rules_met boolean, outbound_call boolean, fraud_tag boolean")
    a1 = (1, 9, T(2026, 9, 1), Decimal("1.00"), "pos", False, None, False, True, True, None)
    a2 = (2, 9, T(2026, 9, 1), Decimal("2.00"), "atm", None, None, None, True, None, None)
    land(spark, [a1, a1, a2], schema, landing, "b1")
    st = spark.createDataFrame([], schema).schema

    def go():
        stream = file_stream(spark, landing, st, "parquet", max_files_per_trigger=1)
        run_to_end(authorizations.start_authorization_routing(stream, table, ck))

    go()
    land(spark, [a2, (3, 9, T(2026, 9, 2), None, None, True, True, True, True, True, None)],
         schema, landing, "b2")
    go()
    got = sorted(map(tuple, authorizations.analytics_table(spark, table).collect()))
    assert got == [(1, "case_with_call"), (2, "case_without_call"), (3, "system_declined")]


def test_authorizations_of_many_days_take_few_files(spark):
    run = tempfile.mkdtemp(prefix="st-days-")
    landing, table, ck = (os.path.join(run, x) for x in ("landing", "table", "ck"))
    flags = [F.lit(False).alias(c) for c in ("system_declined", "basic_fraud", "funds_declined", "fraud_rules_met", "outbound_call")]
    day = F.expr("TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(id % 90)").alias("requested_at")
    spark.range(900).select(F.col("id").alias("auth_id"), day, *flags).coalesce(1).write.parquet(landing)
    stream = file_stream(spark, landing, spark.read.parquet(landing).schema)
    run_to_end(authorizations.start_authorization_routing(stream, table, ck))
    written = authorizations.analytics_table(spark, table)
    assert written.count() == 900
    assert len(written.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_operations_stream_equals_batch_summary(spark, sf001):
    from concord.plans.operations import daily_operations
    run = tempfile.mkdtemp(prefix="st-ops-")
    landing, sink, ck = (os.path.join(run, x) for x in ("landing", "sink", "ck"))
    src = spark.read.parquet(os.path.join(sf001, "scan_attempts.parquet"))
    src.filter(F.col("logged_at") < F.lit("2026-08-15").cast("timestamp_ntz")).write.parquet(
        os.path.join(landing, "b1"))
    src.filter(~(F.col("logged_at") < F.lit("2026-08-15").cast("timestamp_ntz"))).write.parquet(
        os.path.join(landing, "b2"))
    stream = file_stream(spark, landing, src.schema, "parquet", max_files_per_trigger=1)
    run_to_end(operations.start_daily_operations(stream, sink, ck))
    got = sorted(map(tuple, read_version(spark, sink).collect()), key=repr)
    want = sorted(map(tuple, daily_operations(spark, sf001).collect()), key=repr)
    assert got == want


def test_file_intake_parses_each_file_once(spark):
    run = tempfile.mkdtemp(prefix="st-files-")
    landing, recs, quar, ck = (os.path.join(run, x) for x in ("landing", "recs", "quar", "ck"))
    os.makedirs(landing)
    schema = "file_name string, content string"
    # made-up file contents for the test
    land(spark, [("f1", "01,03,P,1,2,20260701,0600,N\n68,x\n")], schema, landing, "b1")
    st = spark.createDataFrame([], schema).schema

    def go():
        stream = file_stream(spark, landing, st, "parquet", max_files_per_trigger=1)
        run_to_end(intake.start_file_intake(stream, recs, quar, ck))

    go()
    go()
    land(spark, [("f2", "99,1\r\n")], schema, landing, "b2")
    go()
    got = sorted((r.file_name, r.line_no, r.valid) for r in
                 intake.intake_records(spark, recs, quar).collect())
    assert got == [("f1", 1, True), ("f1", 2, False), ("f2", 1, False)]


def test_file_intake_from_raw_landing_folder(spark):
    run = tempfile.mkdtemp(prefix="st-raw-")
    landing, recs, quar, ck = (os.path.join(run, x) for x in ("landing", "recs", "quar", "ck"))
    os.makedirs(landing)
    # made-up file contents for the test
    with open(os.path.join(landing, "in1.csv"), "w", newline="") as f:
        f.write("01,03,P,1,2,20260701,0600,N\r\n\r\n99,1\r\n")

    def go():
        run_to_end(intake.start_file_intake(intake.raw_file_stream(spark, landing), recs, quar, ck))

    go()
    with open(os.path.join(landing, "in2.csv"), "w", newline="") as f:
        f.write("10,01,1,2,20260701,20260701,0600")
    go()
    got = sorted((r.file_name, r.line_no, r.record_type, r.valid)
                 for r in intake.intake_records(spark, recs, quar).collect())
    assert got == [("in1.csv", 1, "01", True), ("in1.csv", 3, "99", False),
                   ("in2.csv", 1, "10", True)]


def test_revenue_stream_with_allowed_lateness_finalises_old_days(spark):
    run = tempfile.mkdtemp(prefix="st-late-")
    landing, sink, ck = (os.path.join(run, x) for x in ("landing", "sink", "ck"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], LEDGER).schema

    def go():
        stream = file_stream(spark, landing, schema, "parquet", max_files_per_trigger=1)
        run_to_end(revenue.start_revenue_reconcile(stream, sink, ck, allowed_lateness="2 days"))

    land(spark, [(1, "postgres", 1, T(2026, 9, 1, 10), Decimal("100.00"), T(2026, 9, 1, 11), None),
                 (1, "snowflake", 1, T(2026, 9, 1, 10), Decimal("100.00"), T(2026, 9, 1, 11), None)],
         LEDGER, landing, "b1")
    go()
    # within the lateness: 2026-09-02 updates; the watermark then moves to 2026-09-08
    land(spark, [(2, "postgres", 1, T(2026, 9, 2, 9), Decimal("5.00"), T(2026, 9, 2), None),
                 (3, "postgres", 1, T(2026, 9, 10, 9), Decimal("7.00"), T(2026, 9, 10), None)],
         LEDGER, landing, "b2")
    go()
    # far behind the watermark: dropped, the day is final
    land(spark, [(4, "snowflake", 1, T(2026, 9, 2, 9), Decimal("9.00"), T(2026, 9, 12), None),
                 (5, "snowflake", 1, T(2026, 9, 10, 10), Decimal("7.00"), T(2026, 9, 12), None)],
         LEDGER, landing, "b3")
    go()
    got = {r.date: (r.daily_revenue_pg, r.daily_revenue_sf, r.discrepant)
           for r in revenue.revenue_verdicts(spark, sink).collect()}
    assert got == {dt.date(2026, 9, 1): (Decimal("100.00"), Decimal("100.00"), False),
                   dt.date(2026, 9, 2): (Decimal("5.00"), None, None),
                   dt.date(2026, 9, 10): (Decimal("7.00"), Decimal("7.00"), False)}


def test_suite_judges_a_day_split_over_batches_on_its_full_total(spark, sf0001):
    run = tempfile.mkdtemp(prefix="st-suite-")
    landing, table, ck = (os.path.join(run, x) for x in ("landing", "verdicts", "ck"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], LEDGER).schema
    day = T(2026, 9, 28, 10)
    for i, (system, amount) in enumerate([("postgres", "60.00"), ("snowflake", "100.00"), ("postgres", "40.00")]):
        land(spark, [(i, system, 1, day, Decimal(amount), day, None)], LEDGER, landing, f"b{i}")
        stream = file_stream(spark, landing, schema, "parquet", max_files_per_trigger=1)
        run_to_end(suite.start_validation_suite(stream, sf0001, table, ck))
    rows = read_batches(spark, table).collect()
    by_batch = {}
    for row in rows:
        by_batch.setdefault(row.batch_id, {})[row.check_name] = row.validation_status
    assert all(set(v) == {"customer_data", "revenue_data", "inventory_levels"} for v in by_batch.values())
    assert [by_batch[i]["revenue_data"] for i in sorted(by_batch)] == ["ERROR", "FAILED", "PASSED"]


def test_rapid_authorizations_whatever_the_order_of_arrival(spark):
    run = tempfile.mkdtemp(prefix="st-rapid-")
    landing, table, ck = (os.path.join(run, x) for x in ("landing", "table", "ck"))
    schema = "auth_id long, account_id long, requested_at timestamp_ntz"
    # an hour apart still counts, a microsecond more does not; a busy minute lies on the border of two slots
    times = [T(2026, 9, 1, 10), T(2026, 9, 1, 11), T(2026, 9, 1, 11, 0, 0, 1), T(2026, 9, 1, 11, 0, 0, 1), T(2026, 9, 1, 11, 59), T(1969, 12, 31, 23)]
    rows = [(i, i // 20, times[i % 6] + dt.timedelta(minutes=i // 6 % 2)) for i in range(40)]
    want = {}
    for i, account, at in rows:
        near = sum(a == account and at - dt.timedelta(hours=1) <= t <= at for _, a, t in rows)
        if near >= 3:
            want[i] = (account, at, near)
    for part in (rows[::-3], rows[1::2] + rows[:5], rows):  # late, repeated and missing messages
        land(spark, part, schema, landing, f"b{len(os.listdir(landing)) if os.path.isdir(landing) else 0}")
        stream = file_stream(spark, landing, spark.createDataFrame([], schema).schema, "parquet", max_files_per_trigger=1)
        run_to_end(rapid.start_rapid_authorizations(stream, table, ck))
    found = {r.auth_id: tuple(r)[1:] for r in rapid.rapid_authorizations(spark, table).collect()}
    assert found == want and len(want) > 10


def test_lone_authorizations_are_kept_about_once(spark):
    run = tempfile.mkdtemp(prefix="st-lone-")
    landing, table, ck = (os.path.join(run, x) for x in ("landing", "table", "ck"))
    at = F.expr("TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(0, 0, id * 7)").alias("requested_at")
    spark.range(1000).select(F.col("id").alias("auth_id"), F.col("id").alias("account_id"), at).coalesce(1).write.parquet(landing)
    query = rapid.start_rapid_authorizations(file_stream(spark, landing, spark.read.parquet(landing).schema), table, ck)
    run_to_end(query)
    assert 1000 <= query.lastProgress["stateOperators"][0]["numRowsTotal"] < 1250
    assert rapid.rapid_authorizations(spark, table).count() == 0
