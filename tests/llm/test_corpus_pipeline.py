"""All stages on odd rows, and what each one removes."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from concord.llm.jaccard import join_similar
from concord.sources.tables import read_table


def run_stages(spark, docs, folder):
    """The documents that each stage keeps."""
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).persist()
        kept[name] = docs
    return kept


def test_stages_on_odd_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    # Made-up rows: repeated ones, and columns named like those the stages add.
    docs = docs.unionByName(docs.limit(20)).withColumns(
        {"score": F.lit("own"), "kept": F.lit(1), "node": F.lit(None).cast("string"), "passages": F.lit(2.5)})
    kept = run_stages(spark, docs, odd)
    names = list(kept)
    for name in names[:-1]:
        assert kept[name].columns == docs.columns
        assert kept[name].filter("score <> 'own' OR kept <> 1").isEmpty()
    sizes = [docs.count(), *[kept[name].count() for name in names]]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > 0.7 * sizes[0]
    assert kept["language"].filter("text IS NULL").isEmpty()
    classes = join_similar(kept["toxicity"].withColumn("doc_id", F.xxhash64("doc_id", "text")))
    assert kept["near duplicates"].count() == classes.select("class_id").distinct().count()
    assert kept["segmentation"].filter("NOT lossless").isEmpty()
    for item in read_table(spark, odd, "benchmark").dropna().collect():
        assert kept["decontamination"].filter(F.contains("text", F.lit(item.text))).isEmpty()


def test_one_row_of_each_class_stays(spark, sf0001):
    # Made-up texts: copies that share an id, have none, or differ in one word.
    words = [[f"{name}{i}" for i in range(100)] for name in "abcd"]
    a, b, c, d = map(" ".join, words)
    near = " ".join([*words[0][:-1], "end"])
    rows = [(1, a), (1, a), (1, a), (None, a), (2, near), (None, b), (None, b), (3, c), (3, d), (3, d), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_per_class(spark, docs, sf0001).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (3, c), (3, d), (4, None)], key=str)


def shuffled_bytes(spark):
    """Size of the shuffle files that the session holds."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = blocks.getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_"))


def test_texts_without_near_copies_are_not_shuffled(spark, sf0001):
    draw = random.Random(4)  # made-up words that do not compress
    texts = [" ".join(draw.randbytes(6).hex() for _ in range(3000)) for _ in range(200)]
    rows = [*enumerate(texts), (200, texts[0]), (201, texts[1] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = shuffled_bytes(spark)
    kept = corpus_pipeline.keep_one_per_class(spark, docs, sf0001).select("doc_id", F.length("text")).collect()
    assert sorted(map(tuple, kept)) == [(i, len(text)) for i, text in enumerate(texts)]
    assert shuffled_bytes(spark) - before < sum(map(len, texts)) / 2


def test_stages_on_empty_documents(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    assert all(frame.isEmpty() for frame in run_stages(spark, docs, odd).values())


@pytest.mark.parametrize("column", ["doc_id", "lang", "source"])
def test_a_column_of_nulls_removes_no_text(spark, sf0001, column):
    docs = read_table(spark, sf0001, "documents")
    blank = docs.withColumn(column, F.lit(None).cast(docs.schema[column].dataType))
    if column == "lang":  # nothing to learn from
        assert corpus_pipeline.keep_known_languages(spark, blank, sf0001).count() == docs.count()
    else:
        assert corpus_pipeline.drop_benchmark_passages(spark, blank, sf0001).count() > 0.8 * docs.count()
        assert corpus_pipeline.keep_one_per_class(spark, blank, sf0001).count() > 0.8 * docs.count()
