"""Benchmark passages, URL rules and shards against plain versions."""

import math
import random
from types import SimpleNamespace

import pandas as pd
import xxhash

from concord.llm import decontaminate, sharding, url_filter
from tests.compare import assert_same_rows, duck_for, rows_of_duck, rows_of_spark


def edit_search(item, text):
    """Lowest edit distance of ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_passages_match_edit_distance(spark):
    draw = random.Random(4)
    letters = "abcdefg "
    item = "what is the capital of france and why did it move to versailles"
    texts = ["".join(draw.choices(letters, k=40)) for _ in range(30)]
    for edits in range(6):  # made-up damage to a test item
        damaged = list(item)
        for at in draw.sample(range(len(item)), edits):
            damaged[at] = draw.choice("xyz")
        texts.append(f"{texts[0]} {''.join(damaged).upper()}, {texts[1]}")
    texts += [None, "", item, f"{item} {item}"]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None), (None, item)], "item_id int, text string")
    found = decontaminate.add_passages(spark.createDataFrame(rows, "id int, text string, passages string"), items)
    for row in found.collect():
        distance = edit_search(item, decontaminate.plain(row.text))
        held = distance <= len(item) // decontaminate.CHARS_PER_EDIT
        assert [(p.item, p.distance) for p in row.passages] == ([(1, distance)] if held else []), row
        if held and distance == 0:
            assert row.text[row.passages[0].start:row.passages[0].end].lower() == item


def test_passages_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "HELD_CHARS", 100)
    items = spark.createDataFrame([(i, f"item number {i} asks about subject {i * 7}") for i in range(20)], "item_id int, text string")
    texts = items.withColumnRenamed("item_id", "id")
    found = decontaminate.add_passages(texts, items, block_chars=200).collect()
    whole = decontaminate.add_passages(texts, items).collect()
    assert all(r.id in {p.item for p in r.passages if p.distance == 0} for r in found)
    assert [(r.id, sorted(r.passages)) for r in found] == [(r.id, sorted(r.passages)) for r in whole]


def test_one_index_at_a_time(monkeypatch):
    built = []

    class Finder:
        def __init__(self, items):
            built.append(items)

        def find(self, text):
            return [(built[-1], 0, 0, len(text))]

    monkeypatch.setattr(decontaminate, "PassageFinder", Finder)
    monkeypatch.setattr(decontaminate, "HELD_CHARS", 5)
    search = decontaminate.passage_search([SimpleNamespace(value=block) for block in "AB"], "array<struct<item:string>>")
    found = list(search.func(iter([pd.Series(["one", "two"]), pd.Series(["three"]), pd.Series(["four"])])))
    assert [[sorted(m["item"] for m in row) for row in rows] for rows in found] == [[["A", "B"]] * 2, [["A", "B"]], [["A", "B"]]]
    assert built == ["A", "B", "A", "B"]


def test_short_items_and_items_without_id(spark):
    items = spark.createDataFrame([(1, "Who is he?"), (2, "日本の首都"), (None, "which river runs through the old town"),
                                   (None, "name it"), (5, "?!"), (6, None)], "item_id int, text string")
    rows = [("so, who is he", [1]), ("who is held", []), ("who was he", []), ("問題は日本の首都です", [2]),
            ("Which river runs through the old towns", [None]), ("rename it", []), ("name it", [None]), ("?!", []), (None, [])]
    found = decontaminate.add_passages(spark.createDataFrame([(text,) for text, _ in rows], "text string"), items)
    assert {r.text: [p.item for p in r.passages] for r in found.collect()} == dict(rows)


def test_urls_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = rows_of_spark(url_filter.page_verdicts(spark, folder).dropDuplicates(["page_id", "host", "path"]))
        assert_same_rows(got, rows_of_duck(duck_for(folder), url_filter.URL_RULES_SQL))


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://A.ORG", "http://a.org/x://b.com/de/", "http://notexample.org/es/",
            "HTTP://Example.Org/es/?q", "ftp://x.com/de/é", "http://org/", "http://a.org?x/", "http://a.com/fr"]
    pages = spark.createDataFrame([(url, 0) for url in urls], "url string, rule int")
    rules = spark.createDataFrame(url_filter.RULES + [("org", "/", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert found[None] == found[""] == found["no scheme"] == ("", "", None, "allow")
    assert found["http://A.ORG"] == ("a.org", "", None, "allow")
    assert found["http://a.org/x://b.com/de/"] == ("a.org", "/x://b.com/de/", "org/", "block")
    assert found["http://notexample.org/es/"][2:] == ("org/", "block")
    assert found["HTTP://Example.Org/es/?q"] == ("example.org", "/es/", "example.org/es/", "block")
    assert found["http://a.com/fr"][2] is None


def test_shards_follow_weights_and_move_only_into_the_new_one(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 2.0}, "s": {3: 2.0, 4: 0.0}}}
    rows = spark.range(40_000).withColumnRenamed("id", "key")
    placed = sharding.add_shard(rows, "key", tree)
    grown = sharding.add_shard(placed, "key", sharding.with_new_region(tree, 5, 2.0), "grown").toPandas()
    share = grown["shard"].value_counts(normalize=True)
    assert all(abs(share.get(i, 0) - w / 8) < 0.01 for i, w in enumerate([1, 3, 2, 2, 0]))
    moved = grown[grown["shard"] != grown["grown"]]
    assert set(moved["grown"]) == {5} and abs(len(moved) / len(grown) - 0.2) < 0.01


def best_child(key, children):
    """The child with the lowest draw, walked in plain Python."""
    draws = []
    for name, weight in children.items():
        seed = 42 if key is None else xxhash.xxh64(key.encode(), seed=42).intdigest()
        u = ((xxhash.xxh64(name.encode(), seed=seed).intdigest() >> 12) + 0.5) / 2 ** 52
        draws += [(-math.log(u) / weight, name)] if weight else []
    return min(draws)[1]


def test_shards_match_a_plain_walk_down_the_tree(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 2.0}, "s": {3: 2.0, 4: 0.0}}}
    keys = [None, "", "é" * 5000, *map(str, range(500))]
    found = sharding.add_shard(spark.createDataFrame([(key,) for key in keys], "key string"), "key", tree).collect()
    for row in found:
        region = best_child(row.key, {r: sum(sum(s.values()) for s in racks.values()) for r, racks in tree.items()})
        rack = best_child(row.key, {f"{region}/{k}": sum(s.values()) for k, s in tree[region].items()})
        shards = tree[region][rack.split("/")[1]]
        assert row.shard == int(best_child(row.key, {f"{rack}/{s}": w for s, w in shards.items()}).split("/")[2])


def test_document_shards_of_odd_and_missing_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "a"), (4, "é" * 100_000), (4, "é" * 100_000)]
    for folder, given in (("some", rows), ("none", [])):
        spark.createDataFrame(given, "doc_id long, text string").write.parquet(f"{tmp_path}/{folder}/documents.parquet")
    found = sharding.document_shards(spark, f"{tmp_path}/some").toPandas()
    assert sorted(found["size"]) == [1, 1, 2, 200_001, 200_001]
    assert found[found["doc_id"] == 4]["shard"].nunique() == 1
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert sharding.document_shards(spark, f"{tmp_path}/none").collect() == []


def test_urls_of_empty_tables(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
    [row] = url_filter.judge_urls(pages, rules.limit(0)).collect()
    assert (row.host, row.path, row.rule, row.verdict) == ("a.org", "/", None, "allow")


def test_slots_have_no_gap(spark):
    rows = spark.createDataFrame([(i % 700 if i % 9 else None, i % 3) for i in range(2000)], "key int, shard int")
    found = sharding.add_slot(rows, "shard", ["key"], chunk_rows=100).toPandas()
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
