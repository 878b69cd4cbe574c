"""Greedy split of ordered items into parts whose totals stay within a cap,
computed without walking a group in one task.

The walk: an item joins the current part unless that would bring the
part's total above the cap; then it starts a new part (so an item above the
cap alone forms a part).  With non-negative values the running total P
never falls, and the part starting at item p ends just before the first
item q with P(q) > P(p-1) + cap.  Call that start ``next(p)``.  The part
starts are 1, next(1), next(next(1)), ...  Each ``next`` is an as-of count
over the running totals; the chain is expanded by pointer doubling
(``next`` composed with itself 1, 2, 4, ... times), so the number of
rounds grows with the logarithm of the number of parts, and every round
is a join on unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.operators.prefix import running_total


def capacity_parts(df: DataFrame, group: str, order: str, value: str, cap: int,
                   out: str = "part_no") -> DataFrame:
    """``group, order, out``: each row's part number (from 1) when the rows
    of each group, in ``order`` order, are split greedily at ``cap``.

    ``value`` must be non-negative and non-NULL; ``order`` unique per group.
    """
    items = df.select(group, order, F.struct(F.lit(1).cast("long").alias("one"),
                                             F.col(value).cast("long").alias("v")).alias("both"))
    rows = (running_total(items, group, [order], "both", "sums")
               .select(group, order, F.col("sums.one").alias("pos"), F.col("sums.v").alias("upto"),
                       F.col("both.v").alias("v"))
               .select(group, order, F.col("pos").cast("long").alias("pos"), "upto",
                       (F.col("upto") - F.col("v")).alias("before"))
               .checkpoint())
    sizes = rows.groupBy(group).agg(F.max("pos").alias("n"))

    # next(p): 1 + the number of running totals <= before(p) + cap
    points = rows.select(group, F.col("upto").alias("key"), F.lit(0).alias("kind"),
                         F.lit(0).cast("long").alias("p"), F.lit(1).alias("w"))
    queries = rows.select(group, (F.col("before") + F.lit(cap)).alias("key"), F.lit(1).alias("kind"),
                          F.col("pos").alias("p"), F.lit(0).alias("w"))
    counted = running_total(points.unionByName(queries), group, ["key", "kind", "p"], "w", "le")
    jumps = (counted.filter(F.col("kind") == 1)
                    .select(group, F.col("p").alias("pos"),
                            F.greatest(F.col("p") + 1, F.col("le") + 1).alias("nxt"))
                    .checkpoint())

    # doubling: tables[t] maps a start to the start 2**t parts later
    tables = [jumps]
    while True:
        last = tables[-1]
        open_chains = (last.filter(F.col("pos") == 1).join(sizes, group)
                           .filter(F.col("nxt") <= F.col("n")).limit(1).count())
        if open_chains == 0:
            break
        a, b = last.alias("a"), last.alias("b")
        doubled = (a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}"))
                          & (F.col("a.nxt") == F.col("b.pos")), "left")
                    .select(F.col(f"a.{group}").alias(group), F.col("a.pos").alias("pos"),
                            F.coalesce(F.col("b.nxt"), F.col("a.nxt")).alias("nxt"))
                    .checkpoint())
        tables.append(doubled)

    # expand the chain from position 1: after using tables[t..T], the set
    # holds the starts 0 .. 2**(T-t+1) - 1 parts after the first
    starts = sizes.select(group, F.lit(1).cast("long").alias("pos"))
    for table in reversed(tables[:-1]):
        moved = (starts.join(table, [group, "pos"])
                       .select(group, F.col("nxt").alias("pos"))
                       .join(sizes, group).filter(F.col("pos") <= F.col("n")).drop("n"))
        starts = starts.unionByName(moved).checkpoint()

    # part number: how many starts lie at or before each position
    marks = starts.select(group, "pos", F.lit(0).alias("kind"), F.lit(1).alias("w"))
    probes = rows.select(group, "pos", F.lit(1).alias("kind"), F.lit(0).alias("w"))
    numbered = running_total(marks.unionByName(probes), group, ["pos", "kind"], "w", "k")
    parts = numbered.filter(F.col("kind") == 1).select(group, "pos", F.col("k").cast("int").alias(out))
    return rows.select(group, order, "pos").join(parts, [group, "pos"]).select(group, order, out)
