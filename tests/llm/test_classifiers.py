"""Held-out quality of the trained operators, and their odd rows."""

import numpy as np
import pytest

from concord.llm import block_max, language, quality, toxicity
from concord.llm.sampling import split_part
from concord.sources.tables import read_table


def area_under_curve(truth, score):
    rank = score.rank()
    ones = (truth == 1).sum()
    return (rank[truth == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(truth) - ones))


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    held_out = found.join(truth, "doc_id").filter("held_out").toPandas()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97
    assert held_out["score"].between(0, 1).all()


def test_language_of_odd_texts(spark):
    rows = [(1, "ein Haus und der Garten", "de"), (2, "une maison et le jardin", "fr")] * 20 + [(3, "x", None)]
    network = language.fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    texts = spark.createDataFrame([(None, 1), ("", 2), ("12 ½ --", 3), ("ein Haus " * 9000, 4), ("é", 5)], "text string, score int")
    found = {r.text: r for r in language.predict_language(texts, network).collect()}
    assert [found[t].lang_pred for t in (None, "", "12 ½ --")] == ["und"] * 3
    assert found["ein Haus " * 9000].lang_pred == "de" and found["é"].lang_pred in ("de", "fr")
    assert {r.lang_pred for r in language.predict_language(texts, None).collect()} == {"und"}


def test_language_sample_takes_one_text_an_id(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "train_network", lambda texts, languages: seen.append(texts))
    rows = [(1, f"text {i}", "de") for i in range(200)] + [(i, f"mot {i}", "fr") for i in range(2, 40)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    language.fit_languages(documents)
    language.fit_languages(documents, max_documents=10)
    texts = [windows.tobytes().rstrip(b"\0").decode() for windows in seen[0]]
    assert sorted(texts) == sorted(["text 0", *(f"mot {i}" for i in range(2, 40))])
    assert 1 < len(seen[1]) <= 10


def test_language_network_matches_a_plain_convolution():
    text = "Ein Haus, ein Garten und viele Bäume. " * 9
    windows, _ = language.windows_of([text])
    network = language.train_network([windows, windows[:, ::-1]], ["de", "xx"], epochs=1, max_windows=64)
    got = network.probabilities(windows, network.pair_tables())
    for window, chances in zip(windows, got, strict=True):
        pooled = [max(sum(table[i][window[at + i]][f] for i in range(width))
                      for at in range(language.WINDOW - width + 1))
                  for width, table in zip(language.WIDTHS, network.filters) for f in range(language.FILTERS)]
        scores = np.exp(np.array([*pooled, 1]) @ network.output)
        assert np.allclose(chances, scores / scores.sum(), atol=1e-4)


def test_language_draws_from_all_of_a_long_text():
    text = "".join(f"{i:0{language.WINDOW}d}" for i in range(1000))
    drawn = [int(window.tobytes()) for window in language.draw_windows(text)]
    assert len(set(drawn)) == language.TEXT_WINDOWS and min(drawn) < 100 and max(drawn) > 900


def test_toxicity_of_held_out_documents(spark):
    # Made-up texts; "zark" and "blip" stand for insults.
    draw = np.random.default_rng(1)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        text, toxic = list(draw.choice(words, 30)), int(i % 4 == 0)
        if toxic:
            text[3:5] = ["Zark,", "blip!"][: 1 + i % 8 // 4]
        rows.append((i, " ".join(text), toxic, "old"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    found = toxicity.score_toxicity(table, table.filter("doc_id < 400")).filter("doc_id >= 400").toPandas()
    assert area_under_curve(found["toxic"], found["score"]) > 0.99
    assert (found["predicted"] == found["toxic"]).mean() > 0.98


@pytest.mark.parametrize("frequent, block", [(0.03, 64), (0.5, 4), (2, 7), (0, 64)])
def test_nearest_examples_are_exact(monkeypatch, frequent, block):
    monkeypatch.setattr(block_max, "FREQUENT", frequent)
    monkeypatch.setattr(block_max, "BLOCK", block)
    draw = np.random.default_rng(6)
    idf = draw.uniform(1, 5, 40)
    rows = []
    for i in range(700):
        terms = np.sort(draw.choice(40, draw.integers(0, 6), replace=False))
        rows.append((i, terms.tolist(), draw.integers(1, 4, len(terms)).tolist(), int(i % 3 == 0)))
    index = toxicity.ExampleIndex.build(rows, idf)
    vectors = np.zeros((len(index.example), 40))
    for entry, i in enumerate(index.example):
        vectors[entry, rows[i][1]] = toxicity.unit_vector(np.array(rows[i][1]), np.array(rows[i][2]), idf)
    asked = [(np.array(terms), np.array(counts)) for _, terms, counts, _ in rows[:200] if terms]
    for (terms, counts), near in zip(asked, index.nearest(asked), strict=True):
        query = np.zeros(40)
        query[terms] = toxicity.unit_vector(terms, counts, idf)
        cosines = vectors @ query
        assert np.allclose([cosine for cosine, _ in near], np.sort(cosines)[::-1][:len(near)])
        assert np.allclose([cosine for cosine, _ in near], cosines[[entry for _, entry in near]])
        assert len(near) == min(toxicity.NEAREST, (cosines > 0).sum())


def test_blocks_that_cannot_matter_are_skipped():
    one = np.ones(1)
    index = block_max.BlockMaxIndex([(np.array([i // 100]), one * (1 + i % 100)) for i in range(20_000)], 200)
    scores = np.zeros((index.blocks, block_max.BLOCK), dtype=np.float32)
    bounds = index.bounds([(np.array([7]), one)])[0]
    assert index.resolve(np.array([7]), one, scores, bounds, 3) == [(100.0, 799), (99.0, 798), (98.0, 797)]
    assert (scores.max(axis=1) > 0).sum() <= 3 < index.blocks


def test_whole_lists_and_picked_blocks_give_the_same(monkeypatch):
    draw = np.random.default_rng(2)
    vectors = [(np.sort(draw.choice(3000, 20, replace=False)), draw.uniform(0.1, 1, 20)) for _ in range(2000)]
    index = block_max.BlockMaxIndex(vectors, 3000)
    passes = []
    picked = index.read_blocks
    monkeypatch.setattr(index, "read_blocks", lambda *args: passes.append(1) or picked(*args))
    found = []
    for many in (0, 1):
        monkeypatch.setattr(block_max, "MANY", many)
        found.append(index.search(vectors[:50], 5))
    assert found[0] == found[1] and len(passes) == 50


def test_rare_words_of_few_examples_count(spark):
    # Made-up texts; "zark" and "blip" stand for insults, each in one example.
    rows = [(1, "you zark", 1), (2, "you blip", 1), *((i, f"you w{i}", 0) for i in range(3, 12))]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(20, "a zark and blip"), (21, "w5 and w7")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(texts, examples).collect()}
    assert (found[20].predicted, found[21].predicted) == (1, 0)
    assert sorted(found[20].evidence) == [1, 2] and sorted(found[21].evidence) == [5, 7]


def test_toxicity_without_examples(spark):
    texts = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert [r.score for r in toxicity.score_toxicity(texts, none).collect()] == [0.0, 0.0]


def test_quality_of_held_out_documents(spark, sf001):
    ratings = read_table(spark, sf001, "labels").select("doc_id", "quality", quality.grade().alias("grade"))
    rated = read_table(spark, sf001, "documents").select("doc_id", "text").join(ratings, "doc_id").dropna()
    held_out = split_part("doc_id", 4) == 2
    model = quality.fit_quality(rated.filter(~held_out), "text", "grade")
    found = quality.score_quality(rated.filter(held_out), model, 1).toPandas()
    assert len(found) > 20 and area_under_curve(found["quality"], found["tail_probability"]) > 0.97


def test_ordinal_fit_reaches_the_highest_likelihood():
    rng = np.random.default_rng(3)
    x = np.zeros((300, quality.FEATURES), dtype=np.float32)
    x[:, 0] = rng.uniform(-1, 1, 300)
    grades = np.digitize(x[:, 0] + rng.logistic(0, 0.3, 300), [-0.2, 0.5])

    def loss(weight, first, second):
        tails = 1 / (1 + np.exp(np.subtract.outer([first, second], weight * x[:, 0].astype(float))))
        chance = np.choose(grades, [1 - tails[0], tails[0] - tails[1], tails[1]])
        return -np.log(chance).mean() + 1e-4 / 2 * weight ** 2

    model = quality.fit_ordinal(x, grades, steps=1500, rate=0.03)
    best = loss(model.weights[0], *model.thresholds)
    for step in np.array(np.meshgrid(*[[-0.2, 0, 0.2]] * 3)).reshape(3, -1).T:
        assert loss(model.weights[0] + step[0], *(model.thresholds + step[1:])) >= best - 1e-6


def test_quality_of_empty_tables(spark):
    none = spark.createDataFrame([], "text string, grade int")
    assert quality.fit_quality(none, "text", "grade") is None
    assert quality.score_quality(none, None, 1).collect() == []


def test_quality_ranks_rated_documents(spark, sf001):
    found = quality.document_quality(spark, sf001).toPandas()
    labels = read_table(spark, sf001, "labels").toPandas()
    rated = found.merge(labels, on="doc_id")
    assert area_under_curve(rated["quality"], rated["tail_probability"]) > 0.97
    assert found["expected_grade"].between(0, 2).all()


def test_ordinal_thresholds_and_odd_texts(spark):
    rng = np.random.default_rng(0)
    x = np.zeros((900, quality.FEATURES), dtype=np.float32)
    x[:, 0] = rng.uniform(0, 1, 900)
    grades = np.digitize(x[:, 0] + rng.normal(0, 0.05, 900), [0.3, 0.6])
    model = quality.fit_ordinal(x, grades)
    tails = model.tails(x @ model.weights)
    assert (np.diff(model.thresholds) > 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert abs((tails[:, 0] >= 0.5).mean() - (grades >= 1).mean()) < 0.05
    texts = spark.createDataFrame([(None, 1), ("", 2), ("word " * 20000, 3)], "text string, kept int")
    found = {r.text: r for r in quality.score_quality(texts, model, 1).collect()}
    assert found[None].expected_grade is None and not found[None].kept
    assert 0 <= found[""].tail_probability <= 1
    assert quality.score_quality(texts, None, 1).filter("kept").count() == 0
