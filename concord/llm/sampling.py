"""Bounded samples of labelled rows, and hash-based splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_part(key: str | Column, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that ``key`` falls into: the CRC-32 of
    the key written as text, modulo ``parts``.  NULL for a NULL key."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``rows``, chosen by a hash of ``key``.

    The share to keep follows from the row count, so no more than a little
    over the bound reaches the final limit; equal tables give equal samples.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    share = 1.1 * max_rows / total
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    near = rows.filter(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))
    return near.orderBy(order, key).limit(max_rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                   columns: list[str], max_rows: int) -> DataFrame:
    """The texts of a bounded sample of labelled documents.

    The sampled labels are broadcast (``max_rows`` bounds them), so the
    documents are filtered where they are read and never shuffled.  Rows with
    a NULL id, text or label are left out.
    """
    known = labels.select(id_col, *columns).dropna()
    chosen = bounded_sample(known, id_col, max_rows).dropDuplicates([id_col])
    texts = documents.select(id_col, text_col).dropna()
    return texts.join(F.broadcast(chosen), id_col).dropDuplicates([id_col])
