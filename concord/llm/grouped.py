"""Compare the members of many small groups inside Spark tasks.

Groups larger than a chunk are compared tile by tile: members are dealt into
chunks by a hash, and each pair of chunks is a tile of its own, so no task
holds more than two chunks and each pair of members meets in one tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_tiles(members: DataFrame, group: str, node: str, size: str, chunk_rows: int) -> DataFrame:
    """Add ``tile`` (a hash of the group and its pair of chunks), ``chunk`` and
    ``alone`` (the tile holds a single chunk).

    ``size`` holds the group's row count.  A member of a group of c chunks
    appears in c tiles; the groups that fit one chunk are not repeated.
    """
    chunks = F.ceil(F.col(size) / chunk_rows).cast("int")
    dealt = members.withColumn("chunk", F.pmod(F.xxhash64(node, F.lit("chunk")), chunks).cast("int"))
    spread = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    low, high = F.least("chunk", "_other"), F.greatest("chunk", "_other")
    return (spread.withColumn("tile", F.xxhash64(group, low, high))
                  .withColumn("alone", F.col("chunk") == F.col("_other")).drop("_other"))


def by_tile(tiles: DataFrame) -> DataFrame:
    """Bring each tile's rows together and next to one another."""
    return tiles.repartition("tile").sortWithinPartitions("tile", "chunk")


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no tile is cut in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        tile = batch["tile"].to_numpy()
        start = int(np.searchsorted(tile, tile[-1]))  # of the last, maybe unfinished, tile
        if start or held and held[0]["tile"].iloc[-1] != tile[0]:
            if start:
                yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            else:
                yield pd.concat(held, ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def neighbour_pairs(tile: np.ndarray, chunk: np.ndarray, alone: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows to compare in the tiles of a sorted batch, as index
    arrays; one step pairs each row with the row ``shift`` places on."""
    at, shift = np.arange(len(tile)), 1
    while True:
        at = at[at + shift < len(tile)]
        at = at[tile[at] == tile[at + shift]]
        if not len(at):
            return
        wanted = alone[at] | (chunk[at] != chunk[at + shift])
        yield at[wanted], at[wanted] + shift
        shift += 1


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by one edge from each node to the smallest node that it
    reaches, which keeps the components and bounds what is passed on."""
    if not len(a):
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]
