"""Read the rows of each group in order, one after another.

A group may hold any number of rows: Spark sorts them on disk if need be, and
a task only keeps what the reader itself keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

OUT_CHARS = 1 << 24


def arrange(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Bring each group's rows together, in order."""
    return rows.repartition(group).sortWithinPartitions(group, *order)


def read_in_order(rows: DataFrame, read: Callable[[object, Iterator[tuple]], Iterator[tuple]],
                  fields: list[tuple[str, pa.DataType]]) -> DataFrame:
    """Call ``read(group, its rows)`` for every group of ``rows``, which
    ``arrange`` has put in order.

    The first column is the group; a NULL group is one like any other and
    reaches ``read`` as None.  Rows are tuples of all columns.  ``read`` yields
    tuples of ``fields``, which follow the group in the result.
    """
    schema = StructType([rows.schema[0], *from_arrow_schema(pa.schema(fields))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        result = pa.schema([first.schema.field(0), *fields])

        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), result)], schema=result)

        members = (row for part in chain([first], batches) for row in zip(*(c.to_pylist() for c in part.columns)))
        found, size = [], 0
        for key, group in groupby(members, itemgetter(0)):
            for row in read(key, group):
                found.append((key, *row))
                size += 100 + sum(len(value) for value in row if isinstance(value, str))
                if size > OUT_CHARS:
                    yield batch(found)
                    found, size = [], 0
        if found:
            yield batch(found)

    return rows.mapInArrow(work, schema)
