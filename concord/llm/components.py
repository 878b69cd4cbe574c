"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it reaches.

    Returns ``node, component``.  Each round hands every node the smallest
    label among its neighbours, then follows that label's own label, which
    halves the remaining distance.  Labels live in Spark throughout and are
    checkpointed every round, so a lost executor costs one round at most.
    Loops and repeated edges are harmless; an edge with a NULL end is ignored;
    an empty edge table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select("a", "b").dropna().filter("a <> b")
    both = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    for _ in range(max_rounds):
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lowered = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("low"))
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = (lowered.join(target, "low")
                        .select("node", F.least("low", "next").alias("component"),
                                (F.least("low", "next") < F.col("component")).alias("moved"))
                        .checkpoint())
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
    raise RuntimeError(f"components still change after {max_rounds} rounds")
