"""Language identification with a byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes.  Filters two, three and
four bytes wide run over a window, each filter keeps its strongest response
(max pooling), and a softmax layer turns these into one probability per
language.  It is trained in numpy on a bounded sample of labelled texts; every
window of every text is then classified in batches, and a text's probabilities
are the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.sampling import bounded_sample, split_part
from concord.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 512
UNKNOWN = "und"
TEXT_WINDOWS = 64  # drawn from one text for training


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the lower-cased texts, and the row each belongs to.

    Windows follow one another; a text's last one is padded with zeros.
    """
    raw = [text.lower().encode("utf-8", "replace") for text in texts]
    counts = np.array([max(1, -(-len(part) // WINDOW)) for part in raw])
    padded = b"".join(part.ljust(n * WINDOW, b"\0") for part, n in zip(raw, counts.tolist()))
    return (np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW),
            np.repeat(np.arange(len(texts)), counts))


@dataclass
class ByteNetwork:
    """Filter tables (one row per byte value and place) and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: [width, 256, FILTERS]
    output: np.ndarray         # [len(WIDTHS) * FILTERS + 1, languages]

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        found = []
        for width, table in zip(WIDTHS, self.filters):
            places = WINDOW - width + 1
            total = table[0][windows[:, :places]]
            for i in range(1, width):
                total += table[i][windows[:, i:i + places]]
            found.append(total)
        return found

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Responses to two neighbouring bytes at once, which halves lookups."""
        tables = []
        for table in self.filters:
            pairs = [(table[i][:, None] + table[i + 1][None]).reshape(65536, -1)
                     for i in range(0, len(table) - 1, 2)]
            tables.append(pairs + ([table[-1]] if len(table) % 2 else []))
        return tables

    def probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        pairs = (windows[:, :-1].astype(np.int32) << 8) | windows[:, 1:]
        pooled = []
        for width, parts in zip(WIDTHS, tables):
            places = WINDOW - width + 1
            total = np.take(parts[0], pairs[:, :places], axis=0)
            for i, part in enumerate(parts[1:], 1):
                source = pairs if len(part) == 65536 else windows
                total += np.take(part, source[:, 2 * i:2 * i + places], axis=0)
            pooled.append(total.max(axis=1))
        return softmax(np.hstack([*pooled, np.ones((len(windows), 1), np.float32)]) @ self.output)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def draw_windows(text: str) -> np.ndarray:
    """All windows of a text, or ``TEXT_WINDOWS`` drawn from all over it."""
    windows, _ = windows_of([text])
    if len(windows) <= TEXT_WINDOWS:
        return windows
    return windows[np.random.default_rng(len(windows)).choice(len(windows), TEXT_WINDOWS, replace=False)]


def train_network(texts: list[np.ndarray], languages: list[str], epochs: int = 4, rate: float = 0.01,
                  max_windows: int = 24_000, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on the given texts, each an array of windows.

    A language's windows are drawn alike for every language, so a common one
    doesn't crowd out the others.
    """
    draw = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows = np.concatenate(texts)
    target = np.repeat([names.index(language) for language in languages], [len(text) for text in texts])
    each = max_windows // len(names)
    chosen = np.concatenate([draw.choice(np.flatnonzero(target == i), each) for i in range(len(names))])
    network = ByteNetwork(
        names, [draw.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros((len(WIDTHS) * FILTERS + 1, len(names)), dtype=np.float32))
    weights = [*network.filters, network.output]
    network.output += draw.normal(0, 0.1, network.output.shape).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step, size = 0, 128
    for _ in range(epochs):
        draw.shuffle(chosen)
        for start in range(0, len(chosen), size):
            batch = chosen[start:start + size]
            x, step = windows[batch], step + 1
            found = network.responses(x)
            where = [total.argmax(axis=1) for total in found]
            pooled = [np.take_along_axis(total, at[:, None], axis=1)[:, 0] for total, at in zip(found, where)]
            inputs = np.hstack([*pooled, np.ones((len(x), 1), np.float32)])
            error = softmax(inputs @ network.output)
            error[np.arange(len(x)), target[batch]] -= 1
            error /= len(x)
            back = error @ network.output[:-1].T
            gradients = []
            for j, (width, at) in enumerate(zip(WIDTHS, where)):
                gradient = np.zeros_like(network.filters[j])
                own = back[:, j * FILTERS:(j + 1) * FILTERS]
                for i in range(width):
                    seen = np.take_along_axis(x, at + i, axis=1)
                    np.add.at(gradient[i], (seen, np.arange(FILTERS)[None]), own)
                gradients.append(gradient)
            gradients.append(inputs.T @ error)
            for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", max_documents: int = 2_000) -> ByteNetwork | None:
    """Train on at most ``max_documents`` of the labelled texts that have a
    letter, in the order of a hash of their id; None if there are none.  Of
    rows that share an id, one takes part.  Only drawn windows leave the
    executors, however long the texts are."""
    @F.pandas_udf("binary")
    def drawn(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: draw_windows(text).tobytes())

    labelled = documents.select(id_col, text_col, lang_col).dropna().filter(has_letter(text_col))
    keys = bounded_sample(labelled.select(id_col).distinct(), id_col, max_documents)
    rows = (labelled.join(F.broadcast(keys), id_col).groupBy(id_col)
                    .agg(F.min(F.struct(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))).alias("first"))
                    .select(id_col, drawn("first.text").alias("windows"), "first.lang").orderBy(id_col).collect())
    texts = [np.frombuffer(row.windows, dtype=np.uint8).reshape(-1, WINDOW) for row in rows]
    return train_network(texts, [row.lang for row in rows]) if rows else None


def has_letter(text_col: str):
    return F.col(text_col).rlike(r"\p{L}")


def predict_language(documents: DataFrame, network: ByteNetwork | None,
                     text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` from every window of each whole text.

    A text that is NULL or has no letter gets ``und`` with score 0, as does
    every text when nothing was learned.  Columns of these names are replaced;
    other columns and all rows stay.
    """
    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = network.pair_tables() if network else []
        names = np.array(network.languages if network else [UNKNOWN], dtype=object)
        for texts in batches:
            total = np.zeros((len(texts), len(names)))
            for start in range(0, len(texts) if network else 0, 256):
                windows, rows = windows_of(texts.iloc[start:start + 256].fillna("").tolist())
                for i in range(0, len(windows), BATCH):
                    np.add.at(total, start + rows[i:i + BATCH],
                              network.probabilities(windows[i:i + BATCH], tables))
            best = total.argmax(axis=1)
            share = total[np.arange(len(total)), best] / np.maximum(total.sum(axis=1), 1e-9)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.clip(share, 0, 1)})

    found = in_small_batches(documents).withColumn("_language", classify(F.col(text_col)))
    known = F.coalesce(has_letter(text_col), F.lit(False))
    return (found.withColumn("lang_pred", F.when(known, F.col("_language.lang_pred")).otherwise(UNKNOWN))
                 .withColumn("score", F.when(known, F.col("_language.score")).otherwise(0.0))
                 .drop("_language"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by their id, is held out of training,
    so accuracy can be measured on them.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = split_part("doc_id", 4) == 2
    network = fit_languages(documents.filter(~held_out))
    predicted = predict_language(documents.select("doc_id", "text", held_out.alias("held_out")), network)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")
