"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, recursive: bool = True) -> DataFrame:
    """A stream of the files landing in ``path`` or its sub-folders (oldest first)."""
    reader = spark.readStream.schema(schema).format(fmt).option(
        "recursiveFileLookup", str(recursive).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


STATE = "spark.sql.streaming.stateStore."


def keep_state_on_disk(spark: SparkSession) -> None:
    """Have streams that ``spark`` starts from now on keep their state in RocksDB.

    Spark's default keeps every key on the heap and copies them all in each
    batch; these streams hold a key for each message, and never drop one.  A
    store that the session's owner has set stays.
    """
    if STATE + "providerClass" not in spark.conf.getAll:
        spark.conf.set(STATE + "providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set(STATE + "rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set(STATE + "rocksdb.boundedMemoryUsage", "true")


def start(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``writer`` with progress kept in ``checkpoint``.

    ``available_now`` processes what has arrived, in micro-batches, then
    stops (scheduled runs); otherwise ``processing_time`` sets a trigger.
    """
    w = (stream.writeStream.foreachBatch(writer).outputMode(output_mode)
               .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
