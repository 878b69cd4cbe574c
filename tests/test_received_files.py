"""Received check-exchange files: Spark readers against a plain-Python model."""

import os

import pyarrow.parquet as pq
import pytest

from concord.functions.codecs import digits_to_long, strict_unbase64
from concord.plans import received_files as rf
from tests import exchange_model as model
from tests.compare import assert_same_rows

# An invented two-item file (routing numbers, accounts and images are made up).
SAMPLE = "\n".join([
    "01,03,P,000000001,000000002,20240130,0900,N",
    "10,01,000000001,000000002,20240130,20240130,0900",
    "20,01,000000001,000000002,20240130,20240130,B1",
    "25,,0,000000001,7,00000000420101,0000001999,000001,G,1,1",
    "50,1,000000002,20240130,00,00,2,ZjE=",
    "52,0,000000002,20240130,00,00,2,YjE=",
    "25,,0,000000001,7,00000000430102,0000025000,000002,G,1,1",
    "50,1,000000002,20240130,00,00,2,ZjI=",
    "52,0,000000002,20240130,00,00,2,YjI=",
    "70,2,2,000000026999,000000026999,0,0,0,0,0",
    "90,1,2,000000026999,000000026999,0,0,0,0,0,0,0",
    "99,1,1,2,000000026999,000000026999" + ",0" * 27,
]) + "\n"

# Deliberately damaged variants of the invented file.
ODD_FILES = [
    ("sample.csv", SAMPLE),
    ("crlf.csv", SAMPLE.replace("\n", "\r\n")),
    ("tampered.csv", SAMPLE.replace("0000025000", "0000025001")),
    ("truncated.csv", "\n".join(SAMPLE.split("\n")[:9])),
    ("blank_lines.csv", SAMPLE.replace("\n10,", "\n\n  \n10,")),
    ("bad_records.csv", SAMPLE.replace("52,0,000000002,20240130,00,00,2,YjE=",
                                       "68,x\n52,0,000000002,20240130,00,00,5,Y!E=\n25,,0,cut")),
    ("no_letter.csv", "20,01,1,2,20240130,20240130,BX\n25,,0,9,1,1,12x,000001,G,1,1\n70,1,1,0,0,0,0,0,0,0\n"),
    ("empty.csv", "\n\n"),
    ("two_controls.csv", SAMPLE.replace("70,2,2,", "70,9,9,000000000001,000000000001,0,0,0,0,0\n70,2,2,")),
]


def files_of(folder):
    rows = pq.read_table(os.path.join(folder, "exchange_files.parquet")).to_pylist()
    return [(r["file_name"], r["sender_routing"], r["content"]) for r in rows]


@pytest.fixture(scope="module")
def cases(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    real = files_of(folder)
    odd = [(n, "000000002", c) for n, c in ODD_FILES]
    return real + odd


@pytest.fixture(scope="module")
def files_df(spark, cases):
    return spark.createDataFrame(cases, "file_name string, sender_routing string, content string")


def test_records(spark, cases, files_df):
    got = [tuple(r) for r in rf.parse_records(files_df.select("file_name", "content"))
           .select("file_name", "line_no", "record_type", "fields", "valid").collect()]
    want = [(n, ln, rt, tuple(f), ok) for name, _, c in cases
            for n, ln, rt, f, ok in model.records(name, c)]
    got = [(a, b, c, tuple(d), e) for a, b, c, d, e in got]
    assert sorted(got) == sorted(want)


def test_error_only_on_invalid(spark, files_df):
    bad = rf.parse_records(files_df.select("file_name", "content")).filter(
        "(error IS NULL) = (NOT valid)").count()
    assert bad == 0


def test_items(spark, cases, files_df):
    got = [tuple(None if v is None else (float(v) if k == 8 else v) for k, v in enumerate(r))
           for r in rf.items_from_records(rf.parse_records(files_df.select("file_name", "content")))
           .collect()]
    got = [tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in got]
    want = [row for name, _, c in cases for row in model.items(name, c)]
    assert_same_rows(got, want)


def test_control_units(spark, cases, files_df):
    files = files_df.select("file_name", "content")
    got = [tuple(r) for r in rf.unit_totals(rf.parse_records(files), files).collect()]
    want = [row for name, _, c in cases for row in model.control_units(name, c)]
    assert_same_rows(got, want)


def test_sample_controls_pass_and_tamper_fails(spark, files_df):
    files = files_df.select("file_name", "content")
    rows = rf.unit_totals(rf.parse_records(files), files).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, set()).add((r.level, r.status))
    assert by_file["sample.csv"] == {("file", "PASSED"), ("cash_letter", "PASSED"), ("bundle", "PASSED")}
    assert by_file["crlf.csv"] == by_file["sample.csv"]
    assert by_file["tampered.csv"] == {("file", "FAILED"), ("cash_letter", "FAILED"), ("bundle", "FAILED")}


def test_summary_and_image_lengths(spark, cases, files_df, monkeypatch):
    monkeypatch.setattr(rf, "exchange_files", lambda s, d: files_df)
    got = [tuple(r) for r in rf.received_file_summary(spark, "unused").collect()]
    want = [model.summary(n, s, c) for n, s, c in cases]
    assert_same_rows(got, want)
    got = [tuple(r) for r in rf.image_length_check(spark, "unused").collect()]
    want = [row for name, _, c in cases for row in model.image_lengths(name, c)]
    assert_same_rows(got, want)


def test_received_items_routing(spark, cases, files_df, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    routes = {r["routing_number"]: r["route"]
              for r in pq.read_table(os.path.join(folder, "routes.parquet")).to_pylist()}
    monkeypatch.setattr(rf, "exchange_files", lambda s, d: files_df)
    got = {r.route: (r.items, None if r.total_amount is None else float(r.total_amount))
           for r in rf.received_items_routing(spark, folder).collect()}
    want = {}
    for name, _, c in cases:
        for item in model.items(name, c):
            key = None if item[5] is None or item[6] is None else item[5] + item[6]
            route = routes.get(key, "default")
            n, total = want.get(route, (0, None))
            amount = item[8]
            total = total if amount is None else (amount if total is None else total + amount)
            want[route] = (n + 1, total)
    assert set(got) == set(want)
    for route, (n, total) in want.items():
        assert got[route][0] == n
        assert (got[route][1] is None) == (total is None)
        if total is not None:
            assert abs(got[route][1] - total) < 1e-6


def test_read_exchange_folder_reads_raw_files_whole(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(SAMPLE.encode())
    (tmp_path / "b.csv").write_bytes(SAMPLE.replace("\n", "\r\n").encode())
    files = rf.read_exchange_folder(spark, str(tmp_path))
    assert sorted(r.file_name for r in files.collect()) == ["a.csv", "b.csv"]
    records = rf.parse_records(files)
    counts = {r.file_name: r["count"] for r in records.groupBy("file_name").count().collect()}
    assert counts == {"a.csv": 12, "b.csv": 12}
    units = rf.unit_totals(records, files).collect()
    assert {r.status for r in units} == {"PASSED"}


def test_stray_carriage_return_is_not_part_of_a_field(spark):
    # made-up field values for the test
    df = spark.createDataFrame([("QUJD", "123"), ("QUJD\r", "123\r"), ("QUJD\n", "123\n")], "image string, number string")
    found = df.select(strict_unbase64(df.image).alias("image"), digits_to_long(df.number).alias("number")).collect()
    assert [(r.image and bytes(r.image), r.number) for r in found] == [(b"ABC", 123), (None, None), (None, None)]
