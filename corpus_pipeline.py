"""Turn raw documents into training sequences, one stage after another.

Every stage works on all documents that the one before it kept, and is written
to the shared work folder before the next one reads it, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.decontaminate import add_passages
from concord.llm.jaccard import join_similar
from concord.llm.language import UNKNOWN, fit_languages, has_letter, predict_language
from concord.llm.pieces import encode_and_verify
from concord.llm.prefilter import add_may_match
from concord.llm.sampling import labelled_texts
from concord.llm.token_counts import default_model
from concord.llm.toxicity import score_toxicity
from concord.session import work_folder
from concord.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4
MAX_TOXIC_EXAMPLES = 10_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts in no language clearly.

    Without any labelled text there is no language to tell, so only texts
    without a letter go.
    """
    network = fit_languages(docs)
    if network is None:
        return docs.filter(has_letter("text"))
    predicted = predict_language(docs.select(F.struct("*").alias("_row")), network, "_row.text")
    known = predicted.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.select("_row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose nearest labelled examples are mostly toxic."""
    examples = labelled_texts(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", ["toxic"],
                              MAX_TOXIC_EXAMPLES)
    scored = score_toxicity(docs.select(F.struct("*").alias("_row")),
                            examples.select("doc_id", F.struct("text").alias("_row"), "toxic"), text_col="_row.text")
    return scored.filter("predicted = 0").select("_row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the
    smallest id, or any if none has an id.

    Ids may repeat or be NULL, so every row gets a key of its own.  The keyed
    rows are written once; keys made anew by each reader could differ.
    Rows that are surely no repeats are passed on where they are read, so whole
    texts are shuffled only for the others.
    """
    path = work_folder(spark, "corpus", "keyed", fresh=True)
    docs.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("_place")).write.parquet(path)
    keyed = spark.read.parquet(path)
    key = F.struct(F.isnull("_row.doc_id").alias("unnamed"), F.col("_row.doc_id").alias("id"), F.col("_place").alias("place"))
    classes = join_similar(keyed.select(key.alias("key"), "_row.text"), "key")
    repeats = classes.filter("NOT kept").select(F.col("key.place").alias("_place")).checkpoint()
    checked = add_may_match(keyed, repeats, ["_place"], "_may_repeat")
    unique = checked.filter("NOT _may_repeat")
    return unique.unionByName(checked.filter("_may_repeat").join(repeats, "_place", "left_anti")).select("_row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, small edits included."""
    found = add_passages(docs, read_table(spark, sf_dir, "benchmark"), out="_passages")
    return found.filter(F.size("_passages") == 0).drop("_passages")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every remaining document."""
    return encode_and_verify(docs, default_model())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_passages),
    ("segmentation", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
