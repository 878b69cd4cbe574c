"""Hard negatives for contrastive training, by vertical scans of the vectors.

Vectors are read column by column.  For each anchor the columns come in the
order of the anchor's own magnitudes, largest first.  What the columns still
unread can add at least and at most bounds every row's score, and rows whose
bounds miss all wanted windows leave the scan.  Scores of the rest are exact.

One scan finds each anchor's positives: the best rows of its own label.  Their
scores give the windows of the second, which finds the hard negatives: rows of
other labels that are similar, but clearly less so than the positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.session import work_folder

ANCHORS_PER_SCAN = 8_192
COLUMNS_PER_STEP = 16
BLOCK_VALUES = 1 << 21
LONGEST = 2.0 ** 23  # products of vectors up to this length are exact in double precision


@dataclass
class Anchors:
    """A block of anchors, each with score windows to search.

    ``vectors[i]`` may differ in length.  Window j of anchor i takes the
    ``wanted`` best rows with scores from ``least[i][j]`` to ``most[i][j]``.
    """

    ids: list
    labels: list
    vectors: list[np.ndarray]
    least: list[np.ndarray]
    most: list[np.ndarray]
    same_label: bool
    wanted: int


class Block:
    """Rows of one length, as columns with their extremes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, least: float, most: float,
             wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``rows`` score from ``least`` to ``most``, and how much.
        Without an upper limit, rows that cannot be among the ``wanted`` best
        may be left out."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        ends = np.stack([weights * self.low[order], weights * self.high[order]])
        fewest, greatest = (np.append(np.cumsum(part[::-1])[::-1], 0.0) for part in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows))
        for start in range(0, len(order), COLUMNS_PER_STEP):
            stop = min(start + COLUMNS_PER_STEP, len(order))
            if 4 * len(rows) > len(self.ids):  # most rows are left: reading whole columns is cheaper
                scores += (weights[start:stop] @ self.columns[order[start:stop]])[rows]
            else:
                scores += weights[start:stop] @ self.columns[np.ix_(order[start:stop], rows)]
            if most == np.inf and len(rows) > wanted:
                least = max(least, np.partition(scores, -wanted)[-wanted] + fewest[stop])
            possible = (scores + greatest[stop] >= least) & (scores + fewest[stop] <= most)
            if not possible.all():
                rows, scores = rows[possible], scores[possible]
            if not len(rows):
                break
        return rows, scores


def best_rows(ids: np.ndarray, scores: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` rows of highest score, ties to the smaller id."""
    if len(scores) > wanted:
        enough = scores >= np.partition(scores, -wanted)[-wanted]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:wanted]
    return ids[order], scores[order]


def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """Gather rows of equal length into blocks."""
    held: dict[int, list[tuple]] = {}
    for batch in batches:
        lengths = batch["vector"].map(len).to_numpy()
        for length in np.unique(lengths):
            part = batch[lengths == length]
            parts = held.setdefault(int(length), [])
            parts.append((part["id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"].tolist())))
            if sum(p[2].size for p in parts) >= BLOCK_VALUES:
                yield Block(*map(np.concatenate, zip(*held.pop(int(length)))))
    for parts in held.values():
        yield Block(*map(np.concatenate, zip(*parts)))


def search(vectors: DataFrame, anchors: Anchors) -> DataFrame:
    """The best rows in every window: ``anchor`` and ``window`` (their places),
    ``rank`` from 1, ``id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = shared.value.wanted
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for block in blocks_of(batches):
            for i, (anchor, label, vector) in enumerate(zip(shared.value.ids, shared.value.labels, shared.value.vectors)):
                if len(vector) != len(block.columns):
                    continue
                least, most = shared.value.least[i].copy(), shared.value.most[i]
                for j in range(len(least)):  # a full window only takes rows as good as its last
                    held = found.get((i, j))
                    if held and len(held[1]) == wanted:
                        least[j] = max(least[j], held[1][-1])
                rows = np.flatnonzero(((block.labels == label) == shared.value.same_label) & (block.ids != anchor))
                rows, scores = block.scan(vector, rows, least.min(), most.max(), wanted)
                for j in range(len(least)):
                    inside = (scores >= least[j]) & (scores <= most[j])
                    if inside.any():
                        ids, known = block.ids[rows[inside]], scores[inside]
                        if (i, j) in found:
                            ids, known = np.append(found[i, j][0], ids), np.append(found[i, j][1], known)
                        found[i, j] = best_rows(ids, known, wanted)
        for (i, j), (ids, scores) in found.items():
            yield pd.DataFrame({"anchor": i, "window": j, "id": ids, "score": scores.astype(np.int64)})

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (vectors.mapInPandas(scan, "anchor int, window int, id bigint, score bigint")
                   .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= anchors.wanted))


def mine_hard_negatives(rows: DataFrame, anchors: str, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                        least_pct: int = 30, most_pct: int = 90) -> DataFrame:
    """Hard negatives for every row that meets the condition ``anchors``.

    Components become floor(``scale`` * x), and a score is the inner product of
    such vectors.  An anchor's positives are the best ``positives`` other rows
    of its label.  A positive's negatives are the best ``negatives`` rows of
    other labels that score from ``least_pct`` to ``most_pct`` percent of the
    positive's score.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a NULL id, label or
    vector, with a NULL or non-finite component or with a scaled vector longer
    than 2**23 take no part; vectors only meet those of their own length.  Ids
    must be distinct; a repeated anchor is mined once a row, and no row is
    paired with its own id.

    Every block of anchors takes two scans of the table, so the work grows with
    the number of anchors times the number of rows.  Each block's result is
    written before the next one starts.
    """
    spark = rows.sparkSession
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = (F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    vectors = (in_small_batches(rows).filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
               .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"),
                       F.expr(anchors).alias("is_anchor"))
               .filter(length <= LONGEST ** 2))
    path = work_folder(spark, "hard_negatives", fresh=True)
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    spark.createDataFrame([], schema).write.parquet(path)
    chosen = vectors.filter("is_anchor").drop("is_anchor").toLocalIterator()
    while block := list(islice(chosen, ANCHORS_PER_SCAN)):
        ids, labels = [row.id for row in block], [row.label for row in block]
        points = [np.array(row.vector) for row in block]
        everything = [np.array([-np.inf])] * len(block), [np.array([np.inf])] * len(block)
        near = search(vectors.drop("is_anchor"), Anchors(ids, labels, points, *everything, True, positives)).toPandas()
        near = near[near["score"] >= 0].sort_values(["anchor", "rank"])  # below 0 the window is empty
        paired = [group for _, group in near.groupby("anchor")]
        at = [int(group["anchor"].iloc[0]) for group in paired]
        scores = [group["score"].to_numpy() for group in paired]
        windows = Anchors([ids[i] for i in at], [labels[i] for i in at], [points[i] for i in at],
                          [-(-least_pct * s // 100).astype(float) for s in scores],
                          [(most_pct * s // 100).astype(float) for s in scores], False, negatives)
        places = pd.concat([pd.DataFrame({"anchor": n, "window": range(len(group)), "anchor_id": ids[i],
                                          "positive_id": group["id"].to_numpy(), "positive_score": group["score"].to_numpy()})
                            for n, (i, group) in enumerate(zip(at, paired))]) if paired else None
        if places is not None:
            found = search(vectors.drop("is_anchor"), windows).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            (found.join(spark.createDataFrame(places), ["anchor", "window"])
                  .select(*[F.col(field.split()[0]) for field in schema.split(", ")])
                  .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)
