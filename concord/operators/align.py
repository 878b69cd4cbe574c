"""Align two systems' rows on a key (an inner equi-join with suffixes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align(left: DataFrame, right: DataFrame, keys: Sequence[str],
          suffixes: tuple[str, str] = ("_left", "_right"),
          null_safe: bool = True, salt: int = 1) -> DataFrame:
    """Pair rows of ``left`` and ``right`` whose keys are equal.

    The key columns appear once; every other column of each side gets that
    side's suffix.  With ``null_safe`` a NULL key matches a NULL key (the
    join still plans as a hash or sort-merge equi-join).  Repeated keys
    multiply, as in any inner join.

    ``salt`` > 1 spreads every key over that many join tasks: each left row
    takes a bucket from a hash of the row and each right row is repeated
    once per bucket,
    so a key with many rows on both sides is paired by ``salt`` tasks and
    every pair still appears exactly once.  Without it, adaptive execution
    splits skewed join partitions when it detects them at run time.
    """
    lsuf, rsuf = suffixes
    keys = list(keys)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    l2 = left.select(*[F.col(k).alias(lk[k]) for k in keys],
                     *[F.col(c).alias(c + lsuf) for c in lcols])
    r2 = right.select(*[F.col(k).alias(rk[k]) for k in keys],
                      *[F.col(c).alias(c + rsuf) for c in rcols])
    cond = None
    if salt > 1:
        # a hash of the whole row, not a random draw: a task recomputed
        # after a lost executor puts every row in the same bucket again
        l2 = l2.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in l2.columns]),
                                            F.lit(salt)).cast("int"))
        r2 = r2.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        cond = l2["__salt"] == r2["__salt"]
    for k in keys:
        term = (F.col(lk[k]).eqNullSafe(F.col(rk[k])) if null_safe
                else F.col(lk[k]) == F.col(rk[k]))
        cond = term if cond is None else cond & term
    joined = l2.join(r2, cond, "inner")
    return joined.select(*[F.col(lk[k]).alias(k) for k in keys],
                         *[c + lsuf for c in lcols], *[c + rsuf for c in rcols])
