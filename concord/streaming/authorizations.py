"""Label authorizations as they arrive and append each once to the
analytics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from concord.plans.authorizations import label_authorizations
from concord.sources.versions import read_batches, write_batch
from concord.streaming.common import keep_state_on_disk, start


def start_authorization_routing(requests: DataFrame, table: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Label each arriving authorization and append it once to ``table``.

    The stream's state holds the ids seen so far, so a batch costs its own
    messages and never reads the table.  A message may be replayed at any time,
    so no id is dropped from the state.  A batch that is run again after a
    failure replaces what it wrote before.
    """
    keep_state_on_disk(requests.sparkSession)
    labeled = label_authorizations(requests).select("auth_id", "label").dropDuplicates(["auth_id"])
    return start(labeled, lambda batch, batch_id: write_batch(batch, table, batch_id), checkpoint, "append",
                 available_now, name="authorization_routing")


def analytics_table(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table).select("auth_id", "label")
