"""Outgoing check-exchange files."""

import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from concord.operators.capacity import capacity_parts
from concord.operators.sequence import position_within
from concord.plans import outgoing_files as of
from concord.plans import received_files as rf
from tests.compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("control_totals", of.control_totals, of.CONTROL_TOTALS_SQL),
    ("cash_letter_headers", of.cash_letter_headers, of.HEADERS_SQL),
    ("check_detail_records", of.check_detail_records, of.CHECK_DETAIL_SQL),
    ("image_view_records", of.image_view_records, of.IMAGE_VIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_builder_matches_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck_for(tables), sql))


def test_position_within_matches_row_number_on_skewed_groups(spark):
    rows = [("hot", i) for i in range(5000)] + [(f"g{i % 7}", 10_000 + i) for i in range(300)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k long").repartition(5)
    got = position_within(df, "g", "k", "pos", partitions=6)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def greedy(values, cap):
    parts, k, fill, first = [], 1, 0, True
    for v in values:
        if not first and fill + v > cap:
            k, fill = k + 1, 0
        fill += v
        first = False
        parts.append(k)
    return parts


@pytest.mark.parametrize("cap", [999_999_999_999, 2_000_000, 1])
def test_file_split_matches_greedy_walk(spark, sf001, cap):
    got = {(r.file_id, r.item_id): r.part_no
           for r in of.file_split_by_capacity(spark, sf001, cap_cents=cap).collect()}
    items = (of.distinct_items(spark, sf001).select("file_id", "item_id", "amount").collect())
    by_file = {}
    for r in items:
        c = 0 if r.amount is None else int(r.amount * 100)
        by_file.setdefault(r.file_id, []).append((r.item_id, c))
    want = {}
    for f, rows in by_file.items():
        rows.sort()
        for (item, _), p in zip(rows, greedy([c for _, c in rows], cap)):
            want[(f, item)] = p
    assert got == want


def test_capacity_parts_matches_greedy_on_skewed_groups(spark):
    rng = random.Random(5)
    rows = [("hot", i, rng.choice([0, rng.randint(0, 40), rng.randint(0, 200)])) for i in range(600)]
    rows += [(f"g{i % 4}", 1000 + i, rng.randint(0, 90)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    for cap in (1, 100, 10_000):
        got = {(r.g, r.k): r.part_no for r in capacity_parts(df, "g", "k", "v", cap).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            items = sorted((k, v) for gg, k, v in rows if gg == g)
            for (k, _), p in zip(items, greedy([v for _, v in items], cap)):
                want[(g, k)] = p
        assert got == want


def test_split_with_negative_amounts_walks_items(spark):
    split = of.walk_file(10)
    import pandas as pd
    pdf = pd.DataFrame({"file_id": ["F"] * 6, "item_id": [1, 2, 3, 4, 5, 6],
                        "c": [6, 5, -4, 7, 30, 1]})
    got = list(split(pdf)["part_no"])
    assert got == greedy([6, 5, -4, 7, 30, 1], 10) == [1, 2, 2, 2, 3, 4]


def test_detail_line_pads_without_cutting(spark):
    # made-up item values for the test
    df = spark.createDataFrame(
        [("F1", 1, "012345678", None, "0001", "77", Decimal("19.99")),
         ("F1", 2, "012345678", "3", "0001", None, None),
         ("F1", 3, "012345678", "3", "0001", "77", Decimal("123456789012.34"))],
        "file_id string, item_id long, routing_number string, routing_check_digit string, "
        "account_number string, check_number string, amount decimal(16,2)")
    lines = sorted(r.line for r in df.select(of.detail_line(F.col("item_id")).alias("line")).collect())
    assert lines == ["25,,0,012345678,,000177,0000001999,000001,G,1,1",
                     "25,,0,012345678,3,0001,,000002,G,1,1",
                     "25,,0,012345678,3,000177,12345678901234,000003,G,1,1"]


def test_long_image_base64_has_no_line_breaks(spark):
    df = spark.createDataFrame([(bytes(range(60)) * 3,)], "img binary")
    text = df.select(F.col("img")).select(
        of.base64_unbroken(F.col("img")).alias("b")).first().b
    assert "\r" not in text and "\n" not in text and len(text) == 240


def test_round_trip_is_lossless(spark, sf001):
    out = tempfile.mkdtemp(prefix="rt-")
    rows = of.cash_letter_round_trip(spark, sf001, os.path.join(out, "files")).collect()
    assert rows
    for r in rows:
        assert r.items_written == r.items_read
        assert r.cents_written == r.cents_read
        assert r.images_equal and r.controls_pass


def test_write_orders_lines_and_replaces_on_rerun(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="wr-"), "files")
    a = sorted(map(tuple, of.cash_letter_write(spark, sf0001, out).collect()))
    again = sorted(map(tuple, of.cash_letter_write(spark, sf0001, out).collect()))
    assert a == again
    lines = {}
    for f, n, line in a:
        lines.setdefault(f, []).append((n, line))
    for f, got in lines.items():
        got.sort()
        assert [n for n, _ in got] == list(range(1, len(got) + 1))
        types = [line.split(",")[0] for _, line in got]
        assert types[0] == "01" and types[-1] == "99"
        assert types[1] == "10" and types[2] == "20" and types[-2] == "90"
    # the written files read back as valid records that pass their controls
    files = of.read_written_files(spark, out)
    assert files.count() == len(lines)
    assert rf.parse_records(files).filter("NOT valid").count() == 0
    assert rf.unit_totals(rf.parse_records(files), files).filter("status <> 'PASSED'").count() == 0


def test_rerun_replaces_only_the_files_it_writes(spark, sf0001, tmp_path):
    items = of.distinct_items(spark, sf0001, images=True)
    first, second = [r.file_id for r in items.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").take(2)]
    path = str(tmp_path / "files")
    of.replace_files(spark, items.filter(F.col("file_id").isin(first, second)), path)
    before = {r.file_name: r.content for r in of.read_written_files(spark, path).collect()}
    of.replace_files(spark, items.filter(F.col("file_id") == second).limit(1), path)
    after = {r.file_name: r.content for r in of.read_written_files(spark, path).collect()}
    assert set(before) == set(after) == {first, second}
    assert after[first] == before[first] and after[second].count("\n25,") == 1 < before[second].count("\n25,")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_written_files_keep_ids_made_of_digits(spark, sf001, tmp_path, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        items = of.distinct_items(spark, sf001, images=True)
        digits = items.withColumn("file_id", F.lpad(F.regexp_replace("file_id", "[^0-9]", ""), 8, "0"))
        lines = of.file_lines(digits).persist()
        of.write_files(lines, str(tmp_path / "files"))
        back = of.written_lines(spark, str(tmp_path / "files"))
        assert lines.count() > 0 and lines.exceptAll(back).isEmpty() and back.exceptAll(lines).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
