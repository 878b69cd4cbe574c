"""Similarity joins against brute force."""

import random

import numpy as np

from concord.llm import jaccard, near_vectors
from concord.llm.components import connected_components
from concord.llm.prefilter import add_may_match


def reached(ids, linked):
    """Smallest id that each id reaches."""
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_rows_that_match_a_key_are_marked(spark):
    rows = spark.range(-3000, 3000).selectExpr("id", "IF(id % 7 = 0, NULL, id) AS part")
    keys = rows.filter("id % 3 = 0")
    found = add_may_match(rows, keys, ["id", "part"], "near").collect()
    assert len(found) == 6000 and all(r.near for r in found if r.id % 3 == 0)
    assert sum(r.near for r in found) < 2010
    assert not any(r.near for r in add_may_match(rows, keys.limit(0), ["id"], "near").collect())


def test_similar_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BUCKET_ROWS", 8)
    monkeypatch.setattr(jaccard, "FAMILY_ROWS", 16)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=120)
    texts = []
    for _ in range(60):  # one large family of different texts
        copy = list(base)
        for at in draw.sample(range(120), draw.randint(0, 3)):
            copy[at] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=80)) for _ in range(30)]
    texts += [None, "", "  ", "two words", "Two  words", "x" * 5000] + texts[-3:]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string, class_id string"))
    shingles = {}
    for i, text, _ in rows:
        split = (text or "").lower().split()
        shingles[i] = {tuple(split[j:j + 5]) for j in range(max(1, len(split) - 4))} if split else set()
    linked = [(a, b) for a in shingles for b in shingles if a < b and shingles[a] and
              5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])]
    label = reached(shingles, linked)
    for row in found.collect():
        assert row.n_links == sum(row.doc_id in pair for pair in linked)
        assert row.class_id == label[row.doc_id] and row.kept == (label[row.doc_id] == row.doc_id)


def test_pairs_in_large_buckets_meet():
    draw = np.random.default_rng(8)
    pairs = 6000
    left = draw.integers(0, 1 << 32, (pairs, jaccard.TOKENS), dtype=np.uint32)
    other = draw.integers(0, 1 << 32, left.shape, dtype=np.uint32)
    right = np.where(draw.random(left.shape) < 0.8, left, other)
    met = np.zeros(pairs, dtype=bool)
    for root in jaccard.mix(np.arange(1, jaccard.runs_needed(0.99) + 1, dtype=np.uint64)):
        pair, node = np.arange(pairs), np.full(pairs, root)
        for _ in range(jaccard.DEPTH):  # no bucket is small enough to be compared before the last level
            sides = []
            for tokens in (left, right):
                row, child = jaccard.choose_paths(node, tokens[pair], 0.8)
                sides.append(np.rec.fromarrays([pair[row], child]))
            shared = np.intersect1d(*sides)
            pair, node = shared["f0"], shared["f1"]
        met[pair] = True
    assert met.mean() > 0.985


def test_rows_without_id_link_their_class(spark):
    words = [f"w{i}" for i in range(100)]
    near, other = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(None, near), (7, near), (8, other), (None, other), (None, "alone")]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links, r.kept) for r in found) == [
        (0, 0, 0, False), (0, 7, 3, False), (0, 7, 3, False), (7, 7, 3, True), (8, 7, 3, False)]
    found = jaccard.join_similar(spark.createDataFrame([(None, near), (8, other)], "doc_id long, text string"))
    assert {r.n_links for r in found.collect()} == {1}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CHUNK_ROWS", 8)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(6, 16))
    near = np.repeat(base, 12, axis=0) + draw.normal(size=(72, 16)) * 0.12
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1e-30] * 16, [1e30] * 16, [1.0] * 3]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None), (201, rows[0][1], 0)]
    schema = "vec_id long, embedding array<double>, label int"
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, schema)).collect()

    def cosine(a, b):
        if not a or not b or len(a) != len(b):
            return 0
        a, b = np.array(a, dtype=float), np.array(b, dtype=float)
        if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
            return 0
        return (a / np.abs(a).max()) @ (b / np.abs(b).max()) / np.linalg.norm(a / np.abs(a).max()) / np.linalg.norm(b / np.abs(b).max())

    linked = [(i, j) for i, v, k in rows for j, w, m in rows if i < j and k is not None and k == m and cosine(v, w) >= 0.98]
    label = reached([r[0] for r in rows], linked)
    assert len(found) == len(rows) and len(linked) > 50
    for row in found:
        assert row.n_links == sum(row.vec_id in pair for pair in linked), row
        assert row.component_id == label[row.vec_id] and row.kept == (label[row.vec_id] == row.vec_id)


def test_empty_tables(spark):
    assert jaccard.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.link_near_vectors(empty).count() == 0


def test_a_pair_just_below_the_limit_is_not_linked(spark):
    for cosine, links in ((0.98 - 5e-13, 0), (0.98 + 5e-13, 1)):
        rows = [(1, [1.0, 0.0], 1), (2, [cosine, (1 - cosine ** 2) ** 0.5], 1)]
        found = near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
        assert {r.n_links for r in found.collect()} == {links}
