"""Pick the current row per key from a history of snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.dates import ntz_micros


def snapshot_order(ts: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Sort fields under which the current row is the *smallest*.

    Newest ``ts`` first with NULL below every timestamp; then each tie
    breaker ascending with NULL last.  Strings compare by code point.
    """
    fields = [F.col(ts).isNull().alias("_ts_null"),
              (-ntz_micros(ts)).alias("_ts_neg")]
    for i, c in enumerate(tie_breakers):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return fields


def current_struct(ts: str, tie_breakers: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct whose minimum over a group is that group's current row."""
    return F.struct(*snapshot_order(ts, tie_breakers),
                    F.struct(*[F.col(c) for c in payload]).alias("row"))


def latest_rows(df: DataFrame, keys: Sequence[str], ts: str, tie_breakers: Sequence[str],
                payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the newest by ``ts``, ties broken by ``tie_breakers``.

    ``min`` over a struct is an ordinary aggregate, so each task keeps only
    its best candidate per key before the shuffle: a product with a long
    history costs no more than a short one, unlike a row_number window that
    sorts the whole group in one task.
    """
    payload = list(payload or [c for c in df.columns if c not in keys])
    best = df.groupBy(*keys).agg(F.min(current_struct(ts, tie_breakers, payload)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.row.{c}").alias(c) for c in payload])


def latest_per_side(df: DataFrame, key: str, side: str, sides: Sequence[str], ts: str,
                    tie_breakers: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per ``key``, the current row of each side as a struct column named by
    the side (NULL when the side has no row): one aggregation for all sides."""
    cur = current_struct(ts, tie_breakers, payload)
    best = df.groupBy(key).agg(*[F.min(F.when(F.col(side) == s, cur)).alias(s) for s in sides])
    return best.select(key, *[F.col(f"{s}.row").alias(s) for s in sides])
