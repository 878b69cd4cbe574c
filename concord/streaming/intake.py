"""Parse check-exchange files as they are received, each exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concord.plans.received_files import parse_records
from concord.sources.versions import read_batches, write_batch
from concord.streaming.common import start


def write_records(records_table: str, quarantine_table: str) -> Callable[[DataFrame, int], None]:
    """A batch writer: valid records to one table, malformed lines with
    their reason to a quarantine table.  A batch that is run again counts
    once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        records = parse_records(batch.select("file_name", "content")).cache()
        for table, cond in ((records_table, F.col("valid")), (quarantine_table, ~F.col("valid"))):
            write_batch(records.filter(cond), table, batch_id)
        records.unpersist()
    return write


def raw_file_stream(spark: SparkSession, landing: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Exchange files as they land in ``landing``, one row per file
    (``file_name, content``).  ``wholetext`` keeps each file in one value,
    line ends included, so files are parsed whole; the source's checkpoint
    records which files were taken."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select(F.col("_metadata.file_name").alias("file_name"),
                                       F.col("value").alias("content"))


def start_file_intake(files: DataFrame, records_table: str, quarantine_table: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving files (one row per file: ``file_name, content``).

    A file is one row, so it is parsed whole within one batch; the source's
    checkpoint remembers finished files, so a restart never re-parses them.
    """
    return start(files, write_records(records_table, quarantine_table), checkpoint, "append",
                 available_now, name="file_intake")


def intake_records(spark: SparkSession, records_table: str, quarantine_table: str) -> DataFrame:
    """All parsed records, valid and quarantined, as read from the tables."""
    return read_batches(spark, records_table).unionByName(read_batches(spark, quarantine_table))
