"""Near-duplicate embeddings: sign hashing, exact cosines, components.

Random hyperplanes give every vector a few sign bits per table.  Vectors that
agree on all bits of a table share a bucket, and their cosines are then
computed exactly.  With b bits a pair at cosine c agrees in one table with
probability (1 - acos(c) / pi) ** b, so the number of tables follows from the
recall that is asked for.  Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.components import connected_components
from concord.llm.grouped import by_tile, deal_tiles, neighbour_pairs, star_edges, whole_tiles
from concord.session import ensure_checkpoint_dir
from concord.sources.tables import read_table

CHUNK_ROWS = 256


def tables_needed(min_cosine: float, bits: int, recall: float) -> int:
    """Hash tables for a pair at ``min_cosine`` to meet with probability ``recall``."""
    agree = (1 - math.acos(min(1.0, min_cosine)) / math.pi) ** bits
    return 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))


def sign_hashes(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One integer of ``bits`` signs per vector and table."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).normal(size=(vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def link_near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", min_cosine: float = 0.98, recall: float = 0.9999,
                      seed: int = 11) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    Returns the id of every row with ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (the row is that one).  Vectors of different lengths, NULL labels
    and vectors that are NULL, zero or hold a NULL or non-finite component link
    with nothing.  Ids must be distinct for ``kept`` to name one row; a row
    with a NULL id stays, with NULL ``kept`` if it is alone.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    table = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("v"))
    usable = (F.col("label").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    table = table.withColumn("node", F.when(usable, F.xxhash64("label", "v"))).checkpoint()
    distinct = (table.filter("node IS NOT NULL").groupBy("node")
                     .agg(F.count("*").alias("copies"), F.min("id").alias("low"),
                          F.first("label").alias("label"), F.first("v").alias("v")).checkpoint())
    # Buckets for 16 times as many vectors: few vectors that aren't alike share one and are sent on.
    bits = max(8, math.ceil(math.log2(distinct.count() + 1)) + 4)
    tables = tables_needed(min_cosine, bits, recall)

    @F.pandas_udf("array<bigint>")
    def hashes(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), dtype=object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit = unit_rows(np.stack(vectors.iloc[at].tolist()))
            for i, row in zip(at, sign_hashes(unit, bits, tables, seed)):
                out[i] = row
        return pd.Series(out)

    hashed = distinct.withColumn("hashes", hashes("v")).checkpoint()
    placed = (hashed.select("node", "label", F.size("v").alias("length"), F.posexplode("hashes").alias("table", "bits"))
                    .select("node", "table", F.xxhash64("label", "length", "table", "bits").alias("bucket")))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    tiles = deal_tiles(placed.join(sizes, "bucket"), "bucket", "node", "size", CHUNK_ROWS)
    compared = by_tile(tiles.select("node", "table", "tile", "chunk", "alone")
                            .join(hashed.select("node", "copies", "v", "hashes"), "node"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            node, copies = batch["node"].to_numpy(), batch["copies"].to_numpy()
            which, keys = batch["table"].to_numpy(), np.stack(batch["hashes"].tolist())
            length = batch["v"].map(len).to_numpy()
            units = {size: unit_rows(np.stack(batch["v"][length == size].tolist())) for size in np.unique(length)}
            place = np.zeros(len(batch), dtype=int)
            for size in units:
                place[length == size] = np.arange((length == size).sum())
            links, pairs = np.zeros(len(batch), dtype=np.int64), []
            for a, b in neighbour_pairs(*(batch[c].to_numpy() for c in ("tile", "chunk", "alone"))):
                for size, unit in units.items():
                    own = length[a] == size
                    i, j = a[own], b[own]
                    near = np.einsum("ij,ij->i", unit[place[i]], unit[place[j]]) >= min_cosine
                    i, j = i[near], j[near]
                    # A pair that meets in several tables counts in the first.
                    first = (keys[i] == keys[j]).argmax(axis=1) == which[i]
                    i, j = i[first], j[first]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    pairs.append((node[i], node[j]))
            ends, roots = star_edges(*map(np.concatenate, zip(*pairs))) if pairs else (node[:0], node[:0])
            linked = links > 0
            yield pd.DataFrame({"node": np.concatenate([node[linked], ends]),
                                "links": np.concatenate([links[linked], np.zeros(len(ends), np.int64)]),
                                "root": pd.array(np.concatenate([node[linked], roots]), dtype="int64")})

    found = compared.mapInPandas(link, "node bigint, links bigint, root bigint").checkpoint()
    component = connected_components(found.filter("links = 0").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.select("node", "copies", "low").join(links, "node", "left").join(component, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    lowest = known.groupBy("component").agg(F.min("low").alias("component_id"))
    nodes = known.join(lowest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (table.select("id", "node").join(nodes, "node", "left")
                 .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id"))
                 .withColumn("kept", F.col(id_col) == F.col("component_id")))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to length one; dividing by the largest component first
    keeps very large and very small vectors finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding at cosine 0.98."""
    return link_near_vectors(read_table(spark, tables_dir, "embeddings"))
