"""Place rows in shards by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks.  At every level each
child draws a number from a hash of the row's key and the child's name, scaled
by the child's weight, and the best draw wins; a child is chosen in proportion
to its weight.  Changing a weight moves rows only into or out of the subtrees
whose weight changed.  A shard added in a region of its own therefore takes
rows only into itself.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from concord.session import ensure_checkpoint_dir
from concord.sources.tables import read_table

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Tree:
    """Equal shards dealt over regions and racks, in order."""
    tree: Tree = {}
    for shard in range(shards):
        place = shard * regions * racks // shards
        tree.setdefault(f"region-{place // racks}", {}).setdefault(f"rack-{place % racks}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard in a region of its own."""
    return {**tree, f"region-of-{shard}": {"rack-0": {shard: weight}}}


def weighted_draw(key: Column, children: dict[str, float]) -> Column:
    """The name of the child with the best weighted draw for ``key``."""
    draws = []
    for name, weight in children.items():
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + 0.5) / float(1 << 52)
            draws.append(F.struct((-F.log(u) / weight).alias("draw"), F.lit(name).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def by_parent(parent: Column, choices: dict[str, Column]) -> Column:
    return reduce(lambda column, name: column.when(parent == name, choices[name]), choices, F)


def add_shard(rows: DataFrame, key_col: str, tree: Tree, out: str = "shard") -> DataFrame:
    """Add ``out``, the shard of each row, decided by its key and the tree
    alone.  A NULL key is a key like any other; children of weight 0 get no
    rows."""
    key = F.col(key_col).cast("string")
    weight = {region: {rack: sum(shards.values()) for rack, shards in racks.items()} for region, racks in tree.items()}
    placed = rows.withColumn("_region", weighted_draw(key, {r: sum(racks.values()) for r, racks in weight.items()}))
    placed = placed.withColumn("_rack", by_parent(F.col("_region"), {
        region: weighted_draw(key, {f"{region}/{rack}": w for rack, w in racks.items()})
        for region, racks in weight.items() if sum(racks.values()) > 0}))
    placed = placed.withColumn(out, by_parent(F.col("_rack"), {
        f"{region}/{rack}": weighted_draw(key, {f"{region}/{rack}/{shard}": w for shard, w in shards.items()})
        for region, racks in tree.items() for rack, shards in racks.items() if sum(shards.values()) > 0}))
    return placed.withColumn(out, F.substring_index(out, "/", -1).cast("int")).drop("_region", "_rack")


def add_slot(rows: DataFrame, shard_col: str, order: list[str], out: str = "slot",
             chunk_rows: int = 20_000) -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    Each shard is dealt into chunks by a hash of the ``order`` columns; rows
    are numbered within their chunk and moved on by the rows of the chunks
    before it, so no task sorts a whole shard.  Rows equal in ``order`` are
    numbered in any order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    total = rows.count()
    chunks = max(1, math.ceil(total / chunk_rows))
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = dealt.groupBy(shard_col, "_chunk").count()
    before = Window.partitionBy(shard_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard_col, "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(shard_col, "_chunk").orderBy(*order)
    return (dealt.withColumn("_number", F.row_number().over(within)).join(offsets, [shard_col, "_chunk"])
                 .withColumn(out, F.col("_before") + F.col("_number") - 1).drop("_chunk", "_number", "_before"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard once one is added."""
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"), F.lit("key").alias("law"))
    tree = even_tree(shards)
    placed = add_shard(add_shard(rows, "doc_id", tree), "doc_id", with_new_region(tree, shards), "grown_shard")
    numbered = add_slot(placed.checkpoint(), "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
