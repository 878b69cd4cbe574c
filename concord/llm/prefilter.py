"""Tell which rows of a wide table a join can match, before any is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25  # a bit each: 4 MB


def add_may_match(rows: DataFrame, keys: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Add ``out``: false where no row of ``keys`` has the same ``columns``.

    The keys' hashes are marked in a bitmap that every task gets; its size does
    not grow with the tables.  Other rows whose hash is marked are true as
    well, so an exact join has to follow on these.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(SLOTS))
    page, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = (keys.select(page.alias("_page"), place.alias("_bit")).repartition("_page")
                 .groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_marks")))
    byte = F.conv(F.hex(F.substr("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return (rows.join(F.broadcast(marks), page == F.col("_page"), "left")
                .withColumn(out, F.coalesce(marked, F.lit(False))).drop("_page", "_marks"))
