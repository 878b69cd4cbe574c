"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Every word of the examples counts.  Its weight is its inverse document
frequency over the whole corpus times its association with the label: a long
text shares most of its words with texts on the same subject, and without the
second factor these outvote the few words that make it toxic.  A block-max
index finds the nearest examples exactly and skips blocks of examples that
cannot be among them.  The nearest examples vote with weights that fall with
distance.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.block_max import BlockMaxIndex
from concord.llm.sampling import labelled_texts, split_part
from concord.session import ensure_checkpoint_dir
from concord.sources.tables import read_table

WORD = re.compile(r"\w+")
TOGETHER = 128     # texts compared at a time
NEAREST = 8
SHARPNESS = 8.0    # a vote's weight is exp(-SHARPNESS * (nearest cosine - own cosine))
PRIOR_VOTES = 0.5  # of the overall share of toxic examples


def example_words(examples: DataFrame, text_col: str, label_col: str) -> pa.Table:
    """Every word of the examples as ``term``, in order, with the number of
    examples (``df``) and of toxic ones (``hits``) that hold it."""
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(set(WORD.findall(text.lower()))))

    return (in_small_batches(examples).select(label_col, F.explode(words(text_col)).alias("term")).groupBy("term")
            .agg(F.count("*").alias("df"), F.sum(label_col).alias("hits"))
            .toArrow().sort_by("term"))


def association(df: np.ndarray, hits: np.ndarray, size: int, toxic: int) -> np.ndarray:
    """How strongly each word goes with the label, from near 0 to 1.

    This is the root of the chi-squared statistic's share of its maximum.  The
    1 added is what chance alone gives, so no word weighs nothing.
    """
    if not 0 < toxic < size:
        return np.ones(len(df))
    gap = hits * float(size) - df * float(toxic)
    spread = df * (size - df) * float(toxic) * (size - toxic)
    return np.sqrt((1 + gap * gap * size / np.maximum(spread, 1)) / (1 + size))


def places_of(terms: Broadcast) -> dict[str, int]:
    """The place of each term.  Spark's driver holds the terms only as one
    Arrow array, as a dictionary of them all takes many times its memory."""
    return {term: i for i, term in enumerate(terms.value.to_pylist())}


def term_counts(text: str | None, places: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the terms a whole text holds, in order, and how often."""
    found = Counter(map(places.get, WORD.findall((text or "").lower())))
    found.pop(None, None)
    terms = np.fromiter(found.keys(), np.int32, len(found))
    order = np.argsort(terms)
    return terms[order], np.fromiter(found.values(), np.int32, len(found))[order]


def document_frequency(documents: DataFrame, text_col: str, terms: Broadcast) -> np.ndarray:
    """In how many documents each term occurs; every task adds up its own."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = places_of(terms)
        total = np.zeros(len(places), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = set(map(places.get, WORD.findall((text or "").lower())))
                found.discard(None)
                total[np.fromiter(found, np.int64, len(found))] += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "df": total[held]})

    texts = in_small_batches(documents).select(F.col(text_col).alias("text"))
    found = texts.mapInPandas(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    frequency = np.zeros(len(terms.value))
    frequency[found["term"].to_numpy()] = found["df"].to_numpy()
    return frequency


def unit_vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(weights @ weights)


@dataclass
class ExampleIndex:
    """Distinct example vectors with their votes."""

    idf: np.ndarray
    votes: np.ndarray     # examples per vector
    toxic: np.ndarray     # toxic examples per vector
    example: list         # one example id per vector
    index: BlockMaxIndex
    base: tuple[float, float]  # examples, and toxic ones, without any term

    @classmethod
    def build(cls, examples: list[tuple], idf: np.ndarray) -> ExampleIndex:
        """``examples``: (id, terms, counts, label) rows."""
        held: dict[bytes, list] = {}
        base = [0.0, 0.0]
        for key, terms, counts, label in examples:
            votes = base
            if len(terms):
                terms, counts = np.asarray(terms, dtype=np.int32), np.asarray(counts, dtype=np.int32)
                digest = hashlib.blake2b(terms.tobytes() + counts.tobytes()).digest()
                votes = held.setdefault(digest, [0.0, 0.0, key, terms, counts])
            votes[0] += 1
            votes[1] += label
        found = list(held.values())
        vectors = [(terms, unit_vector(terms, counts, idf).astype(np.float32)) for _, _, _, terms, counts in found]
        return cls(idf, np.array([f[0] for f in found]), np.array([f[1] for f in found]), [f[2] for f in found],
                   BlockMaxIndex(vectors, len(idf)), tuple(base))

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int = NEAREST) -> list[list[tuple[float, int]]]:
        """The ``k`` examples of highest cosine with each text, given as terms and
        counts, as (cosine, entry)."""
        return self.index.search([(terms, unit_vector(terms, counts, self.idf)) for terms, counts in texts], k)

    def vote(self, near: list[tuple[float, int]]) -> tuple[float, list]:
        """The share of toxic votes, and the ids of the nearest examples; a
        text near none goes with the examples without any term."""
        examples = self.votes.sum() + self.base[0]
        prior = (self.toxic.sum() + self.base[1]) / examples if examples else 0.0
        votes, toxic, ids = *self.base, []
        if near:
            entries = np.array([entry for _, entry in near])
            cosines = np.array([cosine for cosine, _ in near])
            weights = np.exp(SHARPNESS * (cosines - cosines[0]))
            votes, toxic = weights @ self.votes[entries], weights @ self.toxic[entries]
            ids = [self.example[entry] for entry in entries[:3]]
        return float(toxic + PRIOR_VOTES * prior) / (float(votes) + PRIOR_VOTES), ids

    def judge(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list]]:
        """The vote on each text, given as terms and counts."""
        known = [i for i, (terms, _) in enumerate(texts) if len(terms)]
        near: list[list] = [[] for _ in texts]
        for i, found in zip(known, self.nearest([texts[i] for i in known])):
            near[i] = found
        return list(map(self.vote, near))


def score_toxicity(documents: DataFrame, examples: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``
    (ids of up to three nearest examples) to every document.

    ``examples`` is a bounded table of labelled texts.  Texts that are NULL,
    empty or share no word with any example get the share of toxic examples
    among those without a word; with no examples at all the score is 0.
    Columns of these names are replaced; other columns and all rows stay.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    examples = examples.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                               F.col(label_col).cast("int").alias("_label")).dropna().checkpoint()
    words = example_words(examples, "_text", "_label")
    terms = context.broadcast(words["term"].combine_chunks())

    @F.pandas_udf("terms binary, counts binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places = places_of(terms)
        for texts in batches:
            yield pd.DataFrame([[part.tobytes() for part in term_counts(text, places)] for text in texts],
                               columns=["terms", "counts"])

    packed = examples.select("_id", "_label", pack("_text").alias("_found")).collect()
    labelled = [(row._id, *(np.frombuffer(part, dtype=np.int32) for part in row._found), row._label)
                for row in sorted(packed, key=lambda row: (row._id, row._label, row._found))]
    weights = np.zeros(0)
    if words.num_rows:
        idf = np.log((1 + documents.count()) / (1 + document_frequency(documents, text_col, terms))) + 1
        weights = idf * association(words["df"].to_numpy().astype(float), words["hits"].to_numpy().astype(float),
                                    len(labelled), sum(row[3] for row in labelled))
    shared = context.broadcast(ExampleIndex.build(labelled, weights))
    id_type = examples.schema["_id"].dataType.simpleString()

    @F.pandas_udf(f"score double, evidence array<{id_type}>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places = places_of(terms)
        for texts in batches:
            rows = []
            for start in range(0, len(texts), TOGETHER):
                rows += shared.value.judge([term_counts(text, places) for text in texts.iloc[start:start + TOGETHER]])
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    scored = in_small_batches(documents).withColumn("_scored", score(F.col(text_col)))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("score", "predicted", "evidence")]
    return scored.select(*kept, "_scored.score", (F.col("_scored.score") >= 0.5).cast("int").alias("predicted"),
                         "_scored.evidence")


def document_toxicity(spark: SparkSession, tables_dir: str, max_examples: int = 10_000) -> DataFrame:
    """The toxicity of every document, learned from at most ``max_examples``
    labelled ones.

    A fifth of the documents, chosen by their id, is held out of the examples,
    so quality can be measured on them.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(split_part("doc_id", 5) != 0)
    examples = labelled_texts(documents, labels, "doc_id", "text", ["toxic"], max_examples)
    scored = score_toxicity(documents, examples)
    return scored.select("doc_id", (split_part("doc_id", 5) == 0).alias("held_out"),
                         "score", "predicted", "evidence")
