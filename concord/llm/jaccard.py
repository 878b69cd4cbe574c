"""Similar documents by a chosen-path join over word shingles.

A document is the set of its five-word shingles; min-hashing turns the set into
a fixed number of tokens such that two sets share a token with probability
equal to their Jaccard similarity.  Each run splits the documents recursively:
at every node a hash picks a few tokens, and documents that share a picked
token go on to the same child.  Small buckets are compared by brute force,
large ones are split again.  Runs are repeated until a pair at the threshold
is met with the target recall.

Met pairs whose min-hashes nearly agree form candidate families; each family's
texts are brought together once and compared exactly, in tiles of bounded
size.  Documents with equal shingle sets take part as one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.batches import in_small_batches
from concord.llm.components import connected_components
from concord.llm.grouped import by_tile, deal_tiles, neighbour_pairs, star_edges, whole_tiles
from concord.llm.prefilter import add_may_match
from concord.session import ensure_checkpoint_dir
from concord.sources.tables import read_table

WORDS = 5
MIN_SIMILARITY = 0.8
TOKENS = 64
BUCKET_ROWS = 128   # larger buckets are split again
FAMILY_ROWS = 256   # chunk of a family that is compared exactly
DEPTH = 4
SLACK = 0.2         # met pairs go on from this far below the threshold
FACTORS = np.random.default_rng(5).integers(1, 1 << 62, (2, TOKENS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


class Shingler:
    """Hashes of word shingles, taken from one running polynomial per text.

    The hash of a span is the difference of two running sums, shifted back to
    position 0 (the base is odd, so it has an inverse modulo 2 ** 64).
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def grow(self, size: int) -> None:
        if size > len(self.powers):
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(2 * size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of every ``WORDS`` successive lower-cased
        words; a shorter text is one shingle, a text without words has none."""
        raw = np.frombuffer(" ".join((text or "").lower().split()).encode("utf-8", "replace"), dtype=np.uint8)
        if not len(raw):
            return np.zeros(0, dtype=np.uint64)
        self.grow(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.powers[:len(raw)], out=sums[1:])
        gaps = np.flatnonzero(raw == 32)
        starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(raw)]))
        count = max(1, len(starts) - WORDS + 1)
        starts, ends = starts[:count], ends[-count:]
        return np.unique(mix((sums[ends] - sums[starts]) * self.inverses[starts]))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``TOKENS`` 32-bit minima of the shingles under as many hashes."""
    low = np.full(TOKENS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        low = np.minimum(low, (FACTORS[0][:, None] * part + FACTORS[1][:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with ``recall``.

    Such a pair shares one picked token per node on average, so it stays
    together for another level with probability 1 - exp(-p).  In buckets that
    stay large it passes ``depth`` splits: one at the root and one after every
    level but the last.
    """
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def choose_paths(nodes: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The children that each row goes on to, as (row, child node) arrays."""
    places = np.arange(1, TOKENS + 1, dtype=np.uint64) << np.uint64(32)
    children = mix(mix(tokens.astype(np.uint64) | places) ^ nodes[:, None])
    row, place = np.nonzero(mix(children) < np.uint64(2 ** 64 / (similarity * TOKENS)))
    return row, children[row, place]


def as_tokens(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.uint32).reshape(-1, TOKENS)


def add_signature(documents: DataFrame, text_col: str) -> DataFrame:
    """Add ``node`` (a hash that equal shingle sets share) and ``tokens``;
    both are NULL for a text without words."""
    @F.pandas_udf("node bigint, tokens binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingler.shingles(text)
                digest = hashlib.blake2b(found.tobytes(), digest_size=8).digest()
                rows.append((int.from_bytes(digest, "little", signed=True), minhash(found).tobytes())
                            if len(found) else (None, None))
            frame = pd.DataFrame(rows, columns=["node", "tokens"])
            yield frame.astype({"node": "Int64"})

    return in_small_batches(documents).withColumn("_sign", sign(F.col(text_col))).select("*", "_sign.node", "_sign.tokens").drop("_sign")


def split_nodes(members: DataFrame, similarity: float, runs: int = 0) -> DataFrame:
    """Send ``(node, tokens[, path])`` rows to the children of their path, or
    to those of every run's root."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roots = mix(np.arange(1, runs + 1, dtype=np.uint64))
        for batch in batches:
            tokens, node = as_tokens(batch["tokens"]), batch["node"].to_numpy()
            starts = ([np.full(len(batch), root) for root in roots] if runs
                      else [batch["path"].to_numpy().view(np.uint64)])
            for start in starts if len(batch) else []:
                row, child = choose_paths(start, tokens, similarity)
                yield pd.DataFrame({"path": child.view(np.int64), "node": node[row]})

    return members.mapInPandas(split, "path bigint, node bigint")


def met_pairs(tiles: DataFrame, similarity: float) -> DataFrame:
    """Edges between members of small buckets whose tokens nearly agree."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            tokens, node = as_tokens(batch["tokens"]), batch["node"].to_numpy()
            pairs = []
            for a, b in neighbour_pairs(*(batch[c].to_numpy() for c in ("tile", "chunk", "alone"))):
                near = (tokens[a] == tokens[b]).mean(axis=1) >= similarity - SLACK
                pairs.append((node[a[near]], node[b[near]]))
            if pairs:
                a, b = star_edges(*map(np.concatenate, zip(*pairs)))
                yield pd.DataFrame({"a": a, "b": b})

    return by_tile(tiles).mapInPandas(meet, "a bigint, b bigint")


def candidate_edges(distinct: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Split ``distinct (node, tokens)`` along chosen paths and return edges
    that join every met pair's documents into one family."""
    spark, found = distinct.sparkSession, []
    frontier = split_nodes(distinct, similarity, runs_needed(recall)).checkpoint()
    for level in range(1, DEPTH + 1):
        sizes = frontier.groupBy("path").agg(F.count("*").alias("size"), F.min("node").alias("low")).filter("size > 1")
        members = frontier.join(sizes, "path").checkpoint()
        small = members.filter(F.col("size") <= BUCKET_ROWS).join(distinct, "node")
        found.append(met_pairs(small.select("node", "tokens", F.col("path").alias("tile"),
                                            F.lit(0).alias("chunk"), F.lit(True).alias("alone")), similarity))
        large = members.filter(F.col("size") > BUCKET_ROWS)
        if level == DEPTH:
            # Documents that still share a path are alike; compare them exactly.
            found.append(large.select(F.col("node").alias("a"), F.col("low").alias("b")))
        elif large.isEmpty():
            break
        else:
            frontier = split_nodes(large.join(distinct, "node"), similarity).checkpoint()
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], "a bigint, b bigint"))


def exact_links(node: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], chunk: np.ndarray,
                alone: bool, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links per row, and the linked pairs, of one tile by exact similarity."""
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        block = np.zeros((len(sets), 4096), dtype=np.float32)
        block[row[a:b], column[a:b] - start] = 1
        common += block @ block.T
    either = sizes[:, None] + sizes[None] - common
    near = np.triu(common >= similarity * either - 1e-6, 1)
    if not alone:
        near &= chunk[:, None] != chunk[None]
    i, j = np.nonzero(near)
    links = np.zeros(len(sets), dtype=np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    return links, node[i], node[j]


def compare_families(tiles: DataFrame, similarity: float) -> DataFrame:
    """``node, links, root`` rows: links found per tile, and edges (links 0)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in whole_tiles(batches):
            tile = batch["tile"].to_numpy()
            node, copies, chunk = (batch[c].to_numpy() for c in ("node", "copies", "chunk"))
            borders = np.concatenate(([0], np.flatnonzero(np.diff(tile)) + 1, [len(tile)]))
            out = []
            for start, end in zip(borders[:-1], borders[1:]):
                own = slice(start, end)
                links, a, b = exact_links(node[own], copies[own], list(map(shingler.shingles, batch["text"].iloc[own])),
                                          chunk[own], bool(batch["alone"].iloc[start]), similarity)
                ends, roots = star_edges(a, b)
                linked = links > 0
                out.append((np.concatenate([node[own][linked], ends]),
                            np.concatenate([links[linked], np.zeros(len(ends), np.int64)]),
                            np.concatenate([node[own][linked], roots])))
            yield pd.DataFrame(dict(zip(("node", "links", "root"), map(np.concatenate, zip(*out)))))

    return by_tile(tiles).mapInPandas(compare, "node bigint, links bigint, root bigint")


def join_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: float = MIN_SIMILARITY, recall: float = 0.99) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``similarity``; a class holds what links reach.  Returns one
    row per input row: the id, ``class_id`` (smallest id of the class),
    ``n_links`` (other documents linked directly, copies included) and
    ``kept`` (the row is that one).  A text that is NULL or has no words is
    alone.  Rows may repeat.  A row with a NULL id is linked to its equals and
    never kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             F.xxhash64(text_col).alias("text_key"))
    signed = add_signature(texts, "text").drop("text").checkpoint()
    distinct = (signed.filter("node IS NOT NULL").groupBy("node")
                      .agg(F.count("*").alias("copies"), F.min(F.struct(F.isnull("id"), "id", "text_key")).alias("first"),
                           F.min("tokens").alias("tokens"))
                      .select("node", "copies", F.col("first.id").alias("low"), "first.text_key", "tokens")
                      .checkpoint())
    families = connected_components(candidate_edges(distinct.select("node", "tokens"), similarity, recall))
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    members = families.join(sizes, "component").join(
        distinct.select("node", "copies", F.col("low").alias("id"), "text_key"), "node").checkpoint()
    # Most texts are in no family; only those that may be are shuffled.
    near = add_may_match(texts, members, ["id", "text_key"], "near").filter("near")
    same_row = members["id"].eqNullSafe(near["id"]) & (members["text_key"] == near["text_key"])
    wanted = members.join(near.select("id", "text_key", "text"), same_row).dropDuplicates(["node"])
    tiles = deal_tiles(wanted, "component", "node", "size", FAMILY_ROWS)
    found = compare_families(tiles.select("tile", "chunk", "alone", "node", "copies", "text"), similarity).checkpoint()
    component = connected_components(found.filter("links = 0").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.select("node", "copies", "low").join(links, "node", "left").join(component, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    lowest = known.groupBy("component").agg(F.min("low").alias("class_id"))
    nodes = known.join(lowest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "class_id")
    return (signed.select("id", "node").join(nodes, "node", "left")
                  .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                          F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
                  .withColumn("kept", F.coalesce(F.col(id_col) == F.col("class_id"), F.lit(False))))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class, links and keeper of every document."""
    return join_similar(read_table(spark, tables_dir, "documents"))
