"""Fraud model: held-out quality and scores, checked by brute force."""

import bisect
import os
import tempfile

import pytest

from concord.plans import fraud
from tests.compare import duck_for


def rank_auc(pairs):
    """Area under the ROC curve by pair counting, ties counting half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = 0.0
    neg_sorted = sorted(neg)
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_train_reports_held_out_quality(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "fraud")
    model, report = fraud.train(spark, sf01, path)
    row = report.first()
    con = duck_for(sf01)
    n_train, n_test, p_test = con.execute("""
        SELECT count(*) FILTER (WHERE auth_id % 5 <> 0), count(*) FILTER (WHERE auth_id % 5 = 0),
               count(*) FILTER (WHERE auth_id % 5 = 0 AND fraud_tag)
        FROM (SELECT DISTINCT auth_id, fraud_tag FROM auth_requests WHERE fraud_tag IS NOT NULL)
    """).fetchone()
    assert (row.train_rows, row.test_rows, row.test_positives) == (n_train, n_test, p_test)
    assert row.test_positives >= 50 and row.auc >= 0.65
    scores = fraud.fraud_model_score(spark, sf01, path, write=False)
    labels = dict(con.execute(
        "SELECT DISTINCT auth_id, fraud_tag FROM auth_requests "
        "WHERE fraud_tag IS NOT NULL AND auth_id % 5 = 0").fetchall())
    pairs = [(r.fraud_score, labels[r.auth_id]) for r in scores.collect() if r.auth_id in labels]
    assert abs(rank_auc(pairs) - row.auc) < 1e-9


def test_scores_cover_every_authorization(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "fraud")
    scores = fraud.fraud_model_score(spark, sf01, path, write=False).collect()
    n = duck_for(sf01).execute("SELECT count(DISTINCT auth_id) FROM auth_requests").fetchone()[0]
    assert len(scores) == n == len({r.auth_id for r in scores})
    assert all(0.0 <= r.fraud_score <= 1.0 for r in scores)
