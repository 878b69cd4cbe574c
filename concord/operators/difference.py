"""Find where two copies of a table differ by comparing sums, not rows.

Ids form a tree: each level cuts a range of ids into 4,096 smaller ones.  Every
copy adds up the hashes of its rows per range; only these sums are compared.
Ranges with equal sums are left alone, and the others are cut again, down to
single ids.  Each copy is aggregated where it lies, so no row leaves it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.operators.prefix import running_total
from concord.session import ensure_checkpoint_dir

BITS = 12  # 4,096 ranges a level


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of the row that also tells which of the columns are NULL."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def range_sums(rows: DataFrame, at: Column, side: str) -> DataFrame:
    """Row count and hash sums per range.  The halves of the hashes are summed
    apart, as whole ones would overflow."""
    return rows.groupBy(at.alias("range")).agg(
        F.count("*").alias(f"rows_{side}"), F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)).alias(f"low_{side}"),
        F.sum(F.shiftrightunsigned("hash", 32)).alias(f"high_{side}"))


def compare_ids(left: DataFrame, right: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Ids whose rows differ between the copies, and marks of what lies between.

    Returns ``id``, ``differs``, ``rows_left`` and ``rows_right``.  A row that
    does not differ stands for an id, or a range of ids from ``id`` on, on which
    both copies agree.  Rows count as often as they occur; NULL equals NULL.
    """
    ensure_checkpoint_dir(left.sparkSession)
    sides = {name: df.select(F.col(id_col).alias("id"), row_hash([id_col, *columns]).alias("hash"))
             for name, df in (("left", left), ("right", right))}
    ends = sides["left"].select("id").unionByName(sides["right"].select("id")).agg(F.min("id"), F.max("id")).first()
    spread = (ends[0] ^ ends[1]) & (1 << 64) - 1 if ends[0] is not None else 0
    levels = max(1, -(-spread.bit_length() // BITS))
    agreed, open_ranges = [], None
    for level in reversed(range(levels)):
        shift = BITS * level
        sums = []
        for name, rows in sides.items():
            if open_ranges is not None:
                rows = rows.join(open_ranges, F.shiftright("id", shift + BITS) == F.col("open"), "left_semi")
            sums.append(range_sums(rows, F.shiftright("id", shift) if shift else F.col("id"), name))
        both = sums[0].join(sums[1], "range", "full")
        same = F.lit(True)
        for part in ("rows", "low", "high"):
            same = same & F.col(f"{part}_left").eqNullSafe(F.col(f"{part}_right"))
        compared = both.withColumn("differs", ~same).checkpoint()
        columns_out = [F.shiftleft("range", shift).alias("id") if shift else F.col("range").alias("id"), "differs",
                       *[F.coalesce(f"rows_{name}", F.lit(0)).alias(f"rows_{name}") for name in sides]]
        agreed.append((compared if level == 0 else compared.filter("NOT differs")).select(*columns_out))
        open_ranges = compared.filter("differs").select(F.col("range").alias("open"))
    found = agreed[0]
    for part in agreed[1:]:
        found = found.unionByName(part)
    return found


def difference_ranges(compared: DataFrame) -> DataFrame:
    """The longest runs of differing ids with no id in between on which the
    copies agree: ``first_id, last_id, ids, rows_left, rows_right``."""
    marks = compared.select("id", (~F.col("differs")).cast("long").alias("agreed"), F.lit(0).alias("all"))
    before = running_total(marks, "all", ["id"], "agreed", "run").select("id", "run")
    return (compared.filter("differs").join(before, "id").groupBy("run")
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("ids"),
                 F.sum("rows_left").alias("rows_left"), F.sum("rows_right").alias("rows_right")).drop("run"))
