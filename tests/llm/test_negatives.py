"""Hard negatives against brute force."""

import math

import numpy as np
import pytest

from concord.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, is_anchor, positives, count):
    """Every product of two usable rows, in plain Python."""
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in rows
              if i is not None and k is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    usable = [row for row in usable if sum(x * x for x in row[1]) <= 2 ** 46]
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for i, v, k in usable
                        if i != anchor and len(v) == len(vector))
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive]
            for rank, (score, i, _) in enumerate(near[:count], 1):
                yield anchor, positive_id, rank, i, -positive, -score


@pytest.mark.parametrize("per_scan, block_values", [(8192, 1 << 21), (7, 200)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, per_scan, block_values):
    monkeypatch.setattr(negatives, "ANCHORS_PER_SCAN", per_scan)
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    draw = np.random.default_rng(4)
    centre = draw.normal(size=(5, 20)) * 0.2
    rows = [(i, [float(x) for x in centre[i % 5] + draw.normal(size=20) * 0.1], int(draw.integers(4))) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(40)]  # one common vector: ties
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1e9] * 20, [0.0] * 20, [0.1] * 3, [0.2] * 3]
    rows += [(400 + 10 * i, v, i % 2) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*row, "old") for row in rows], SCHEMA).repartition(5)
    found = negatives.mine_hard_negatives(table, "id % 10 = 0")
    want = sorted(brute_force(rows, lambda i: i % 10 == 0, 5, 10))
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_scan_leaves_out_only_what_cannot_matter():
    draw = np.random.default_rng(9)
    vectors = np.floor(draw.normal(size=(500, 64)) * 50)
    block = negatives.Block(np.arange(500), np.zeros(500), vectors)
    anchor = vectors[3]
    scores = vectors @ anchor
    rows, found = block.scan(anchor, np.arange(500), 1000.0, 30_000.0, 10)
    assert rows.tolist() == np.flatnonzero((scores >= 1000) & (scores <= 30_000)).tolist()
    assert (found == scores[rows]).all()
    rows, _ = block.scan(anchor, np.arange(500), -np.inf, np.inf, 10)
    assert set(np.argsort(-scores)[:10]) <= set(rows.tolist()) and len(rows) < 500


def test_no_vectors_and_no_anchors(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), "id % 100 = 0").count() == 0
    one = spark.createDataFrame([(100, [1.0], 1, None), (200, [1.0], 2, None)], SCHEMA)
    assert negatives.mine_hard_negatives(one, "id % 100 = 0").count() == 0
    assert negatives.mine_hard_negatives(one, "false").columns[0] == "anchor_id"
