"""Date cutoffs and calendar buckets.

Every job takes one ``as_of`` date per run instead of each database's own
clock, so all systems are cut at the same instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def to_pydate(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_pydatetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_lit(value: DateLike) -> Column:
    return F.lit(to_pydate(value))


def timestamp_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, comparable with TIMESTAMP_NTZ columns
    without a cast on the column side (so the filter reaches the scan).

    Built from text: a Python datetime literal would pass through the
    process's and the session's time zones.
    """
    return F.lit(to_pydatetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def months_back(as_of: DateLike | Column, months: int = 1) -> Column:
    """``as_of`` moved back by calendar months, the day clamped to the
    target month's last day (2026-03-31 gives 2026-02-28)."""
    start = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return F.add_months(start, -months)


def midnight_days_back(as_of: DateLike, days: int = 7) -> Column:
    """00:00:00 of ``as_of`` minus ``days``, as a TIMESTAMP_NTZ literal."""
    day = to_pydate(as_of) - dt.timedelta(days=days)
    return timestamp_lit(day)


def calendar_day(ts: str | Column) -> Column:
    """The calendar date of a zone-less timestamp, time dropped.

    ``to_date`` is used rather than ``date_trunc``, which turns a zone-less
    input into a zoned timestamp.
    """
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp,
    computed from its calendar parts so the session time zone plays no part
    (a cast to a zoned timestamp would merge wall times around daylight
    saving changes)."""
    c = ts if isinstance(ts, Column) else F.col(ts)
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def micros_text(ts: str | Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``; ``date_format``
    would pass through the session's time zone."""
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
