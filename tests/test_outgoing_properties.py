"""Writing outgoing files and reading them back returns the same items."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from concord.plans import outgoing_files as of
from concord.plans import received_files as rf

SETTINGS = settings(derandomize=True, max_examples=6, deadline=None,
                    phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = ("item_id long, file_id string, letter_no int, bundle_id string, dest_routing string, "
          "origin_routing string, business_date date, routing_number string, "
          "routing_check_digit string, account_number string, check_number string, "
          "amount decimal(10,2), front_image binary, back_image binary")

# Generated items are made up for the test.
num = st.text(alphabet="0123456789", min_size=1, max_size=9)
item = st.tuples(
    st.sampled_from(["F1", "F2"]), st.integers(1, 2), st.sampled_from(["B1", "B2", "B3"]),
    num, st.sampled_from(["0", "7", None]), st.text(alphabet="0123456789", min_size=6, max_size=17),
    st.one_of(st.none(), num),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=Decimal("99999999.99"), places=2)),
    st.binary(min_size=1, max_size=90), st.one_of(st.none(), st.binary(min_size=0, max_size=30)))


@SETTINGS
@given(st.lists(item, min_size=1, max_size=20))
def test_written_files_read_back_unchanged(spark, generated):
    rows = [(1000 + i, f, letter, b, "000000001", "000000002", dt.date(2026, 9, 30), r, cd, acct,
             chk, amt, front, back)
            for i, (f, letter, b, r, cd, acct, chk, amt, front, back) in enumerate(generated)]
    items = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="gen-"), "files")
    of.write_files(of.file_lines(items), path)
    files = of.read_written_files(spark, path)
    records = rf.parse_records(files)
    assert records.filter("NOT valid").count() == 0
    assert {r.status for r in rf.unit_totals(records, files).collect()} == {"PASSED"}
    read = {(r.file_name, r.sequence): r for r in rf.items_from_records(records).collect()}
    written = {(r.file_id, r.sequence): r for r in of.with_sequence(items).collect()}
    assert set(read) == set(written)
    # the reader numbers cash letters by their position in the file
    letters = {}
    for w in written.values():
        letters.setdefault(w.file_id, set()).add(w.letter_no)
    ordinal = {(f, n): i + 1 for f, ns in letters.items() for i, n in enumerate(sorted(ns))}
    for key, w in written.items():
        r = read[key]
        assert r.amount == w.amount
        assert (r.payor_routing, r.check_digit) == (w.routing_number, w.routing_check_digit or "")
        assert r.on_us == w.account_number + (w.check_number or "")
        assert bytes(r.front_image) == bytes(w.front_image)
        assert (r.back_image is None) == (w.back_image is None)
        if w.back_image is not None:
            assert bytes(r.back_image) == bytes(w.back_image)
        assert (r.letter_no, r.bundle_id) == (ordinal[(w.file_id, w.letter_no)], w.bundle_id)
