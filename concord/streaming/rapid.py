"""Flag card authorizations that follow others of the same account closely."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concord.functions.dates import ntz_micros
from concord.sources.versions import read_batches, write_batch
from concord.streaming.common import keep_state_on_disk, start

SLOT_WIDTHS = 6  # a slot's length, as a multiple of the time in which authorizations are counted


def slot_of(at: Column, length: int) -> Column:
    """The start of the slot in which ``at`` lies."""
    return at - F.pmod(at, F.lit(length))


def flag_slots(slots: DataFrame, width: int, limit: int) -> DataFrame:
    """The authorizations of each slot that at least ``limit`` - 1 others precede
    by at most ``width``.  ``seen`` holds those of the slot and of the ``width``
    before it, which only count."""
    @F.pandas_udf("array<bigint>")
    def count_recent(times: pd.Series) -> pd.Series:
        return times.map(lambda at: np.searchsorted(at, at, "right") - np.searchsorted(at, at - width))

    busy = slots.filter(F.size("seen") >= limit).withColumn("seen", F.array_sort("seen"))
    counted = busy.withColumn("requests", count_recent("seen.at"))
    each = counted.select("account_id", "slot", F.explode(F.arrays_zip("seen", "requests")).alias("one"))
    return (each.filter((F.col("one.seen.at") >= F.col("slot")) & (F.col("one.requests") >= limit))
                .select("one.seen.auth_id", "account_id", "one.seen.at", "one.requests"))


def start_rapid_authorizations(requests: DataFrame, table: str, checkpoint: str, minutes: int = 60, limit: int = 3,
                               available_now: bool = True) -> StreamingQuery:
    """Flag each authorization that at least ``limit`` - 1 others of its account
    precede by at most ``minutes``, however late and in whatever order they come.

    Time is cut into slots.  A message goes to its own slot and, from the last
    ``minutes`` of that, to the next one too, so each slot of an account can be
    counted alone and a busy account spreads over many tasks.  Spark gathers the
    messages of each slot; most slots hold fewer than ``limit`` and go no further.
    Counts only grow: a flag is written again when more messages arrive, and
    ``rapid_authorizations`` reads the last one.  As any message may still come,
    the state keeps the id and time of each.
    """
    keep_state_on_disk(requests.sparkSession)
    width = minutes * 60_000_000
    length = SLOT_WIDTHS * width
    at = F.col("at")
    slots = (requests.select("auth_id", "account_id", ntz_micros("requested_at").alias("at"))
                     .select("*", F.explode(F.array_distinct(F.array(slot_of(at, length), slot_of(at + width, length))))
                             .alias("slot"))
                     .groupBy("account_id", "slot").agg(F.collect_set(F.struct("at", "auth_id")).alias("seen")))
    return start(slots, lambda batch, batch_id: write_batch(flag_slots(batch, width, limit), table, batch_id),
                 checkpoint, "update", available_now, name="rapid_authorizations")


def ntz_from_micros(micros: str) -> Column:
    """The zone-less timestamp so many microseconds after 1970-01-01 00:00:00."""
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {micros} * 0.000001)")


def rapid_authorizations(spark: SparkSession, table: str) -> DataFrame:
    """The flagged authorizations, each with its number of requests so far."""
    latest = read_batches(spark, table).groupBy("auth_id", "account_id", "at").agg(F.max("requests").alias("requests"))
    return latest.select("auth_id", "account_id", ntz_from_micros("at").alias("requested_at"), "requests")


RAPID_AUTHORIZATIONS_SQL = """
WITH a AS (SELECT DISTINCT auth_id, account_id, requested_at FROM auth_requests)
SELECT a.auth_id, a.account_id, a.requested_at, count(*)
FROM a JOIN a b ON a.account_id = b.account_id AND b.requested_at BETWEEN a.requested_at - INTERVAL 60 MINUTE AND a.requested_at
GROUP BY ALL HAVING count(*) >= 3
"""
