"""Received-file readers against the plain-Python model on generated files."""

import base64

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from concord.plans import received_files as rf
from tests import exchange_model as model
from tests.compare import assert_same_rows

SETTINGS = settings(derandomize=True, max_examples=8, deadline=None,
                    phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated records are made up for the test; some are deliberately malformed.
digits = st.text(alphabet="0123456789", min_size=1, max_size=12)
image = st.binary(min_size=0, max_size=40).map(lambda b: base64.b64encode(b).decode())
noise = st.text(alphabet="ab,=+/ 1", min_size=0, max_size=8)


def record(rt, n, last=None):
    def build(values):
        fields = list(values)
        if last is not None:
            fields[-1] = last
        return ",".join([rt, *fields])
    return st.lists(digits, min_size=n, max_size=n).map(build)


records = st.one_of(
    record("01", 7), record("10", 6), record("20", 6), record("25", 10),
    st.tuples(st.sampled_from(["50", "52"]), st.lists(digits, min_size=6, max_size=6), image)
      .map(lambda t: ",".join([t[0], *t[1], t[2]])),
    st.tuples(st.sampled_from(["50", "52"]), st.lists(digits, min_size=6, max_size=6), noise)
      .map(lambda t: ",".join([t[0], *t[1], t[2]])),
    record("70", 9), record("90", 11), record("99", 32),
    record("25", 4), record("68", 2), st.just(""), st.just("   "),
)
files = st.lists(st.tuples(st.lists(records, max_size=25), st.booleans(), st.booleans()),
                 min_size=1, max_size=4)


def render(lines, crlf, final_newline):
    sep = "\r\n" if crlf else "\n"
    return sep.join(lines) + (sep if final_newline else "")


@SETTINGS
@given(files)
def test_generated_files_read_like_the_model(spark, generated):
    rows = [(f"f{i}", render(lines, crlf, nl)) for i, (lines, crlf, nl) in enumerate(generated)]
    df = spark.createDataFrame(rows, "file_name string, content string")
    recs = rf.parse_records(df)
    got = [(a, b, c, tuple(d), e) for a, b, c, d, e in
           (tuple(r) for r in recs.select("file_name", "line_no", "record_type", "fields", "valid").collect())]
    want = [(n, ln, rt, tuple(f), ok) for name, c in rows for n, ln, rt, f, ok in model.records(name, c)]
    assert sorted(got) == sorted(want)
    items = [tuple(None if v is None else (float(v) if k == 8 else
                                           bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
                   for k, v in enumerate(r)) for r in rf.items_from_records(recs).collect()]
    assert_same_rows(items, [row for name, c in rows for row in model.items(name, c)])
    units = [tuple(r) for r in rf.unit_totals(recs, df).collect()]
    assert_same_rows(units, [row for name, c in rows for row in model.control_units(name, c)])
