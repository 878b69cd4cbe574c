"""Text quality by ordinal regression on graded ratings.

A cumulative-link model scores a text with one set of weights on hashed text
features and compares the score with ordered thresholds, one between each two
grades.  It gives the expected grade and the probability of at least a chosen
grade, which is what documents are selected by.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.sampling import labelled_texts
from concord.sources.tables import read_table

FEATURES = 4096
RUNS = re.compile(r"(.)\1+")
SHAPE = str.maketrans({**{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)},
                       **{chr(c): "0" for c in range(48, 58)}})


class TokenFeatures(dict):
    """Token -> its two hashed features: the word, and its shape (case,
    digits and punctuation with runs cut short)."""

    def __missing__(self, token: str) -> tuple[int, int]:
        shape = RUNS.sub(r"\1", token.translate(SHAPE))
        found = (zlib.crc32(("w" + token.lower()).encode("utf-8", "replace")) % FEATURES,
                 zlib.crc32(("s" + shape).encode("utf-8", "replace")) % FEATURES)
        if len(self) < 200_000:
            self[token] = found
        return found


REPEAT = zlib.crc32(b"repeat") % FEATURES


def vector(text: str, features: TokenFeatures) -> np.ndarray:
    """The share of each hashed feature among a text's tokens, square-rooted.

    A token equal to the one before it also counts as a repeat."""
    found = np.array(list(map(features.__getitem__, text.split())), dtype=np.int64).reshape(-1, 2)
    counts = np.bincount(found.ravel(), minlength=FEATURES)
    counts[REPEAT] += (found[1:, 0] == found[:-1, 0]).sum()
    return np.sqrt(counts / max(1, 2 * len(found))).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """P(grade >= grades[j + 1]) = sigmoid(score - thresholds[j])."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 300, rate: float = 0.1,
                decay: float = 1e-4) -> OrdinalModel:
    """Maximise the cumulative-link likelihood by Adam over all rows.

    Thresholds stay in order because each is the one before plus the
    exponential of a free number.
    """
    values, rank = np.unique(grades, return_inverse=True)
    n, cuts = len(x), len(values) - 1
    free = np.zeros(FEATURES + cuts)
    mean, square = np.zeros_like(free), np.zeros_like(free)
    edge = np.concatenate(([-np.inf], np.zeros(cuts), [np.inf]))
    for step in range(1, steps + 1):
        gaps = np.exp(free[FEATURES + 1:])
        edge[1:-1] = free[FEATURES:FEATURES + 1].sum() + np.concatenate(([0], np.cumsum(gaps)))[:cuts]
        score = x @ free[:FEATURES].astype(np.float32)
        upper, lower = sigmoid(edge[rank + 1] - score), sigmoid(edge[rank] - score)
        chance = np.maximum(upper - lower, 1e-9)
        high, low = upper * (1 - upper) / chance / n, lower * (1 - lower) / chance / n
        gradient = np.empty_like(free)
        gradient[:FEATURES] = x.T @ (high - low).astype(np.float32) + decay * free[:FEATURES]
        cut = np.bincount(rank, low, cuts + 1)[1:] - np.bincount(rank, high, cuts + 1)[:-1]
        tail = np.cumsum(cut[::-1])[::-1]
        gradient[FEATURES:] = np.concatenate((tail[:1], tail[1:] * gaps))
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        free -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(free[FEATURES + 1:])
    return OrdinalModel(values, free[:FEATURES].copy(), free[FEATURES] + np.concatenate(([0], np.cumsum(gaps))))


def fit_quality(examples: DataFrame, text_col: str, grade_col: str) -> OrdinalModel | None:
    """Train on a bounded table of graded texts; None with fewer than two
    grades.  Only hashed feature vectors leave the executors."""
    @F.pandas_udf("binary")
    def featurize(texts: pd.Series) -> pd.Series:
        features = TokenFeatures()
        return pd.Series([vector(text, features).tobytes() for text in texts])

    rows = examples.select(F.col(text_col).alias("x"), F.col(grade_col).alias("grade")).dropna()
    packed = rows.select(featurize("x").alias("x"), "grade").collect()
    grades = np.array([row.grade for row in packed])
    if len(np.unique(grades)) < 2:
        return None
    return fit_ordinal(np.frombuffer(b"".join(row.x for row in packed), np.float32).reshape(-1, FEATURES), grades)


def score_quality(documents: DataFrame, model: OrdinalModel | None, at_least: int,
                  text_col: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of ``at_least``
    or more) and ``kept`` (that probability is 0.5 or more).

    Whole texts are read.  A NULL text, and every text without a model, has
    NULL grades and isn't kept; an empty text is scored by the thresholds
    alone.  Columns of these names are replaced; all rows stay.
    """
    @F.pandas_udf("expected_grade double, tail_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = TokenFeatures()
        for texts in batches:
            out = np.full((len(texts), 2), np.nan)
            known = np.flatnonzero(texts.notna().to_numpy()) if model else []
            if len(known):
                scores = np.array([vector(texts.iloc[i], features) @ model.weights for i in known])
                tails = model.tails(scores)
                out[known, 0] = model.grades[0] + tails @ np.diff(model.grades)
                reached = np.column_stack([np.ones(len(known)), tails, np.zeros(len(known))])
                out[known, 1] = reached[:, np.searchsorted(model.grades, at_least)]
            yield pd.DataFrame(out, columns=["expected_grade", "tail_probability"])

    scored = in_small_batches(documents).withColumn("_quality", score(F.col(text_col)))
    return (scored.withColumn("expected_grade", F.nanvl("_quality.expected_grade", F.lit(None).cast("double")))
                  .withColumn("tail_probability", F.nanvl("_quality.tail_probability", F.lit(None).cast("double")))
                  .withColumn("kept", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(False))).drop("_quality"))


def grade(quality: str = "quality", toxic: str = "toxic") -> Column:
    """The rating of a labelled text: 0 poor, 1 well written but toxic, 2 good."""
    return F.when(F.col(quality) == 0, 0).when(F.col(toxic) == 1, 1).when(F.col(toxic) == 0, 2)


def document_quality(spark: SparkSession, tables_dir: str, max_examples: int = 4_000) -> DataFrame:
    """Expected grade of every document and whether it is well written,
    learned from at most ``max_examples`` rated documents."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, tables_dir, "labels").select("doc_id", grade().alias("grade"))
    examples = labelled_texts(documents, ratings, "doc_id", "text", ["grade"], max_examples)
    scored = score_quality(documents, fit_quality(examples, "text", "grade"), at_least=1)
    return scored.select("doc_id", "expected_grade", "tail_probability", "kept")
