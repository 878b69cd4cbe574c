"""Repairs bring the ledger in line; repeats in resent files match a plain search."""

from collections import Counter

from concord.plans import answers, received_files, revenue, transactions
from concord.sources.tables import read_table

KEY = ("entry_id", "account_id", "transaction_date", "amount")


def test_repaired_ledger_equals_the_baseline(spark, sf001, odd):
    for folder in (sf001, odd):
        held = {"postgres": Counter(), "snowflake": Counter()}
        for row in read_table(spark, folder, "ledger_entries").select("system", *KEY).collect():
            if row.system in held:
                held[row.system][tuple(row)[1:]] += 1
        changes = transactions.ledger_repair(spark, folder).collect()
        assert changes and all(c.copies > 0 for c in changes)
        for change in changes:
            sign = 1 if change.action == "insert" else -1
            held["snowflake"][tuple(change[name] for name in KEY)] += sign * change.copies
            assert change.action == "insert" or (change.posted_at, change.memo) == (None, None)
        assert +held["snowflake"] == held["postgres"]


def test_gap_causes_add_up_to_the_daily_gap(spark, sf001):
    gaps = Counter()
    for row in revenue.daily_revenue(spark, sf001).collect():
        sign = {"snowflake": 1, "postgres": -1}.get(row.system, 0)
        gaps[row.date] += sign * (row.daily_revenue or 0)
    for row in revenue.revenue_gap_causes(spark, sf001).collect():
        gaps[row.date] -= row.difference
    assert not any(gaps.values())


def test_repeats_in_resent_files(spark, sf001):
    files = read_table(spark, sf001, "file_deliveries")
    received = {r.file_name: r.received_at for r in files.select("file_name", "received_at").collect()}
    records = [r for r in received_files.parse_records(files).collect() if r.valid]
    headers, checks = {}, {}
    for r in sorted(records, key=lambda r: (received[r.file_name], r.file_name, r.line_no)):
        if r.record_type == "01":
            headers.setdefault(r.file_name, r.fields[6])
        elif r.record_type == "25" and r.fields[4]:
            checks.setdefault(tuple(r.fields[2:5]), []).append((r.file_name, r.line_no))
    expected = {(*place, *places[0]) for places in checks.values() for place in places
                if headers.get(place[0]) == "Y" and place[0] != places[0][0]}
    found = received_files.resent_file_duplicates(spark, sf001).collect()
    assert expected and {(r.file_name, r.line_no, r.earlier_file, r.earlier_line) for r in found} == expected


def test_received_checks_match_a_plain_walk(spark, sf001, odd, tmp_path):
    for i, folder in enumerate((sf001, odd)):
        files = read_table(spark, folder, "file_deliveries")
        routes = {r.routing_number: r.route for r in read_table(spark, folder, "routes").collect()}
        order = {r.file_name: (r.received_at, r.file_name) for r in files.select("file_name", "received_at").collect()}
        records = received_files.parse_records(files)
        units = received_files.unit_totals(records, files).filter("status = 'FAILED'")
        held, seen, expected = {r.file_name for r in units.collect()}, set(), {}
        items = records.filter("valid AND record_type = '25'").collect()
        for r in sorted(items, key=lambda r: (order[r.file_name], r.line_no)):
            check = tuple(r.fields[2:5])
            outcome = "held" if r.file_name in held else "repeated" if check in seen else "accepted"
            if outcome == "accepted" and check[2]:
                seen.add(check)
            route = routes.get(check[0] + check[1], "default") if outcome == "accepted" else None
            expected[r.file_name, r.line_no] = outcome, route
        path = str(tmp_path / str(i))
        found = received_files.received_check_processing(spark, folder, path).collect()
        assert len(found) == len(expected) == len({(r.file_name, r.line_no) for r in found})
        assert {(r.file_name, r.line_no): (r.outcome, r.route) for r in found} == expected
        assert {o for o, _ in expected.values()} == {"held", "accepted", "repeated"}
        accepted = spark.read.parquet(f"{path}/v-*/accepted/to=*").collect()
        assert Counter(r.route for r in accepted) == Counter(route for o, route in expected.values() if o == "accepted")
        assert {r.file_name for r in spark.read.parquet(f"{path}/v-*/held").collect()} == held


def test_an_answer_that_fails_spoils_only_its_own_check(spark):
    def unreachable():
        raise ConnectionError("no route to host\nsecond line")

    def count(n):
        return lambda: spark.createDataFrame([(n,)], "customer_count long")

    days = lambda: spark.createDataFrame([("2026-09-29", 100.0)], "date string, daily_revenue double")
    report = {r.check_name: r for r in answers.validate_answers(
        spark, {"postgres": count(5), "oracle": count(6)}, {"postgres": days, "snowflake": days},
        {"postgres": unreachable, "oracle": unreachable}).collect()}
    assert report["customer_data"].validation_status == "FAILED"
    assert report["revenue_data"].validation_status == "PASSED" and report["revenue_data"].compared_count == 1
    assert report["inventory_levels"].validation_status == "ERROR"
    assert report["inventory_levels"].message.endswith("second line")
