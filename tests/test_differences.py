"""Jobs that look for the cause of a difference, against plain searches."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from concord.operators.carry import carry_forward
from concord.operators.difference import compare_ids, difference_ranges
from concord.plans import checks, customers, ledger_differences, outgoing_files, transactions
from concord.sources.tables import read_table
from tests.compare import duck_for, rows_of_duck, rows_of_spark

START = dt.datetime(2026, 8, 1)


@pytest.mark.parametrize("ids", [range(40), [-2 ** 63, -5000, -1, 0, 1, 4095, 4096, 2 ** 40, 2 ** 63 - 1]])
def test_ranges_of_differing_ids(spark, ids):
    draw = random.Random(3)
    left = [(i, draw.choice([None, 1]), draw.choice([None, 1])) for i in ids for _ in range(draw.randint(0, 2))]
    right = [row if draw.random() < 0.7 else (row[0], row[2], row[1]) for row in left if draw.random() < 0.9]
    schema = "id long, a long, b long"
    found = difference_ranges(compare_ids(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "id", ["a", "b"]))
    want, run = [], None
    for i in sorted({row[0] for row in left + right}):
        own = [sorted((r for r in rows if r[0] == i), key=repr) for rows in (left, right)]
        if own[0] == own[1]:
            run = None
            continue
        if run is None:
            run = [i, i, 0, 0, 0]
            want.append(run)
        run[1:] = [i, run[2] + 1, run[3] + len(own[0]), run[4] + len(own[1])]
    assert want and sorted(map(tuple, found.collect())) == [tuple(r) for r in want]


def test_equal_and_empty_copies_have_no_ranges(spark):
    rows, none = spark.range(5000).selectExpr("id", "id a"), spark.range(0).selectExpr("id", "id a")
    assert difference_ranges(compare_ids(rows, rows, "id", ["a"])).count() == 0
    assert difference_ranges(compare_ids(none, none, "id", ["a"])).count() == 0
    assert [tuple(r) for r in difference_ranges(compare_ids(rows, none, "id", ["a"])).collect()] == [(0, 4999, 5000, 5000, 0)]


def test_ranges_hold_the_ids_that_a_repair_changes(spark, odd):
    ranges = ledger_differences.ledger_difference_ranges(spark, odd)
    repaired = transactions.ledger_repair(spark, odd).select("entry_id").distinct()
    inside = repaired.join(ranges, F.col("entry_id").between(F.col("first_id"), F.col("last_id")))
    assert inside.count() == repaired.count() == ranges.agg(F.sum("ids")).first()[0] > 0


def greedy_pairs(rows, max_gap):
    """The closest pair first, then the closest of the rest."""
    pg, sf = ([r for r in rows if r[1] == s] for s in ("postgres", "snowflake"))
    pairs = sorted((abs(p[3] - s[3]), p[0], s[0]) for p in pg for s in sf
                   if p[2] == s[2] and p[4] == s[4] and abs(p[3] - s[3]) <= max_gap)
    used = set()
    for _, p, s in pairs:
        if not {p, s} & used:
            used |= {p, s}
            yield p, s


def test_reloaded_transactions_match_a_greedy_search(spark, tmp_path):
    draw = random.Random(11)
    rows = [(i, draw.choice(["postgres", "snowflake"]), draw.choice([1, 1, 2]), START + dt.timedelta(hours=draw.randint(0, 90)),
             Decimal(draw.choice(["5.00", "5.00", "-7.10"]))) for i in range(150)]
    rows += [(1000 + i, "postgres" if i % 2 else "snowflake", 3, START + dt.timedelta(minutes=sum(range(40, 40 - i, -1))), Decimal(1))
             for i in range(12)]  # each gap is smaller than the one before
    candidates = list(rows)
    rows += rows[:20]  # repeated rows count once
    both = (2000, 1, START, Decimal("5.00"))
    rows += [(both[0], s, *both[1:]) for s in ("postgres", "snowflake")]
    rows += [(2001, "postgres", 1, None, Decimal(5)), (2002, "snowflake", 1, START, None), (2003, "postgres", 1, START, Decimal("5.00")),
             (2003, "postgres", 2, START, Decimal("5.00")), (2004, "oracle", 1, START, Decimal("5.00"))]
    spark.createDataFrame(rows, "entry_id long, system string, account_id long, transaction_date timestamp_ntz, amount decimal(18,2)"
                          ).write.parquet(str(tmp_path / "ledger_entries.parquet"))
    found = ledger_differences.reloaded_transactions(spark, str(tmp_path), max_gap_hours=10).collect()
    assert {(r.entry_id_pg, r.entry_id_sf) for r in found} == set(greedy_pairs(candidates, dt.timedelta(hours=10)))
    assert len(found) > 40 and all(abs(r.transaction_date_pg - r.transaction_date_sf) <= dt.timedelta(hours=10) for r in found)


def test_values_are_carried_over_partitions(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, 1, 1, 1, 2]), at, draw.choice([None, None, at])) for at in range(300)]
    found = carry_forward(spark.createDataFrame(rows, "g long, t long, v long"), "g", ["t"], "v", "last", partitions=7).collect()
    held, want = {}, {}
    for group, at, value in rows:
        held[group] = value if value is not None else held.get(group)
        want[at] = held[group]
    assert {r.t: r.last for r in found} == want


def test_change_points_match_a_plain_search():
    draw = random.Random(8)
    changes = 0
    for _ in range(200):
        n, cut = draw.randint(3, 40), draw.randint(7, 30)
        series = [draw.randint(-1, 1) + (draw.choice([0, 2]) if i >= cut else 0) for i in range(n)]

        def scatter(part):
            return sum((Fraction(x) - Fraction(sum(part), len(part))) ** 2 for x in part)

        cuts = [(scatter(series[:i]) + scatter(series[i:]), i) for i in range(7, n - 6)]
        want = None
        if cuts:
            least, at = min(cuts)
            if (scatter(series) - least) * (n - 2) > 12 * least:
                want = at, sum(series[:at]) / at, sum(series[at:]) / (n - at)
        assert customers.change_point(series) == want
        changes += want is not None
    assert 20 < changes < 180


def test_drift_of_a_lagging_system(spark, tmp_path):
    rows = [(s, START + dt.timedelta(days=day)) for day in range(30) for s in ("postgres", "oracle", "teradata") for _ in range(5)
            if s != "teradata" or day < 20]
    rows += [("snowflake", None), (None, START)]
    spark.createDataFrame(rows, "system string, created timestamp_ntz").select(
        "system", F.to_date("created").alias("created_date")).write.parquet(str(tmp_path / "customer_extracts.parquet"))
    found = {r.system: tuple(r)[1:] for r in customers.customer_drift_start(spark, str(tmp_path), "2026-08-01", "2026-08-30").collect()}
    assert found == {"oracle": (None, None, None), "teradata": (dt.date(2026, 8, 21), 0.0, -5.0), "snowflake": (None, None, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customers_agree_once_repaired(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    changes = customers.customer_repair(spark, tables)
    want = rows_of_duck(duck_for(tables), customers.CUSTOMER_REPAIR_SQL)
    assert sorted(rows_of_spark(changes.drop("status")), key=repr) == sorted(want, key=repr) and want
    extracts = read_table(spark, tables, "customer_extracts").select("system", "customer_id", "created_date", "status")
    new = changes.join(extracts.select("customer_id", F.col("status").alias("held"), F.col("system").alias("holder")), "customer_id").filter(
        F.col("status").eqNullSafe(F.col("held")) & ((F.col("action") == "insert") | (F.col("holder") == F.col("system"))))
    assert new.select("system", "customer_id").distinct().count() == changes.count()
    kept = extracts.join(changes, ["system", "customer_id"], "left_anti")
    (kept.unionByName(changes.select(*kept.columns)).write.parquet(str(tmp_path / "customer_extracts.parquet")))
    assert customers.customer_repair(spark, str(tmp_path)).count() == 0
    for as_of in ("2026-09-30", "2026-07-15"):
        assert checks.validate_customers(spark, str(tmp_path), as_of).first().validation_status == "PASSED"


def test_outgoing_checks_leave_by_outcome(spark, sf0001, tmp_path):
    path = str(tmp_path / "out")
    for _ in range(2):
        found = outgoing_files.outgoing_check_processing(spark, sf0001, path)
        want = rows_of_duck(duck_for(sf0001), outgoing_files.OUTGOING_CHECKS_SQL)
        assert sorted(rows_of_spark(found), key=repr) == sorted(want, key=repr)
    sent = found.filter("outcome = 'sent'").count()
    lines = outgoing_files.written_lines(spark, f"{path}/files")
    assert lines.filter("line LIKE '25,%'").count() == sent > 0
    parts = {name: spark.read.parquet(f"{path}/{name}") for name in ("internal", "held")}
    assert {r.outcome for r in parts["held"].select("outcome").distinct().collect()} <= {"not_scanned", "scan_failed"}
    assert parts["internal"].count() + parts["held"].count() + sent == found.count()
