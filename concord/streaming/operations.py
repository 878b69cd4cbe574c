"""The daily processing summary per route, kept current as attempts are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from concord.plans.operations import daily_operations_from
from concord.sources.versions import write_version
from concord.streaming.common import start


def start_daily_operations(attempts: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Stream the same aggregation as the batch summary into ``sink``.

    Groups are days and routes, so the state and the complete output stay
    small however many attempts arrive; attempts logged days after their
    time still update their day.  Each batch is a new version of the sink.
    """
    summary = daily_operations_from(attempts)
    return start(summary, lambda batch, batch_id: write_version(batch, sink), checkpoint, "complete", available_now,
                 name="daily_operations")
