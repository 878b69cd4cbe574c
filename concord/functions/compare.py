"""Comparison rules for reconciling two systems' values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def decimal_lit(value) -> Column:
    """An exact decimal literal (``1`` becomes DECIMAL(1,0), ``0.5`` DECIMAL(1,1))."""
    return F.lit(Decimal(str(value)))


def beyond_tolerance(base: str | Column, other: str | Column, pct=1) -> Column:
    """True when ``|base - other| * 100 > pct * |base|``, exactly.

    The rule is multiplied out so it stays in decimal arithmetic: exactly
    ``pct`` percent is not flagged, the baseline is the denominator, a zero
    baseline with a non-zero other side is flagged.  A NULL on either side
    gives NULL, which callers treat as not flagged.
    """
    b, o = _col(base), _col(other)
    return F.abs(b - o) * F.lit(100) > decimal_lit(pct) * F.abs(b)


def flagged(rule: Column) -> Column:
    """A rule's NULL outcome counts as not flagged."""
    return F.coalesce(rule, F.lit(False))


def percent_difference(base: str | Column, other: str | Column) -> Column:
    """``|(base - other) / base| * 100`` as a double, unrounded.

    NULL when the baseline is 0 or either side is NULL.
    """
    b, o = _col(base), _col(other)
    ratio = (b - o).cast("double") / b.cast("double")
    return F.when(b != 0, F.abs(ratio) * F.lit(100.0))


def differs(left: str | Column, right: str | Column, nulls_equal: bool = False) -> Column:
    """Values differ.  By default a NULL on either side (both included)
    counts as different; with ``nulls_equal`` NULL matches NULL."""
    lcol, rcol = _col(left), _col(right)
    if nulls_equal:
        return ~lcol.eqNullSafe(rcol)
    return F.coalesce(lcol != rcol, F.lit(True))


def nan_to_null(df, columns):
    """Replace NaN with NULL in the floating-point ``columns`` of ``df``.

    Spark orders NaN above every number and treats NaN = NaN as true, so a
    NaN total would be flagged by the tolerance rule and match itself in a
    comparison; as NULL it is never flagged.  Other column types pass
    through unchanged.
    """
    kinds = dict(df.dtypes)
    for c in columns:
        if kinds.get(c) in ("float", "double"):
            df = df.withColumn(c, F.when(~F.isnan(F.col(c)), F.col(c)))
    return df
