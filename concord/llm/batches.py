"""The size of the batches in which whole texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 2_000


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with its session set to hand fewer rows to Python at a time.

    Spark's default of 10,000 rows suits narrow rows; as many long texts take
    hundreds of megabytes in the executor and again in each worker.  A value
    that the session's owner has set stays.
    """
    conf = texts.sparkSession.conf
    if BATCH_KEY not in conf.getAll:
        conf.set(BATCH_KEY, str(TEXTS_PER_BATCH))
    return texts
