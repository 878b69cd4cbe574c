"""Card authorization gates: label each authorization by the first gate it
meets, count labels per day, and queue the ones that open a fraud case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.dates import calendar_day
from concord.session import output_folder
from concord.sources.tables import read_table
from concord.sources.versions import write_version

# Gates in order; the first whose predicate is true labels the message.
# A NULL flag is not true, so the message passes on to the next gate.
DEFAULT_GATES: tuple[tuple[str, str], ...] = (
    ("system_declined", "system_declined"),
    ("basic_fraud", "basic_fraud"),
    ("funds_declined", "funds_declined"),
    ("case_with_call", "fraud_rules_met AND outbound_call"),
    ("case_without_call", "fraud_rules_met"),
)
DEFAULT_LABEL = "analytics_only"
CASE_LABELS = ("case_with_call", "case_without_call")


def first_gate(gates: Sequence[tuple[str, str | Column]] = DEFAULT_GATES,
               default: str = DEFAULT_LABEL) -> Column:
    """An ordered CASE over caller-supplied predicates (SQL text or Columns)."""
    expr = None
    for label, predicate in gates:
        cond = F.expr(predicate) if isinstance(predicate, str) else predicate
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auth_requests")


def label_authorizations(df: DataFrame, gates=DEFAULT_GATES, default=DEFAULT_LABEL) -> DataFrame:
    """Each row with its ``label``; replayed copies are identical, so the
    label depends only on the row."""
    return df.withColumn("label", first_gate(gates, default))


def authorization_routing(spark: SparkSession, tables_dir: str,
                          output_path: str | None = None, write: bool = True) -> DataFrame:
    """One row per distinct authorization with its gate label.

    The labels are written as the analytics table (``output_path``, by
    default a folder per input below the checkpoint root) and read back;
    ``write=False`` returns them unwritten.
    """
    out = label_authorizations(requests(spark, tables_dir)).select("auth_id", "label").distinct()
    if not write:
        return out
    return write_version(out, output_path or output_folder(spark, "authorization_routing", tables_dir))


def authorization_gate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authorizations per calendar day and label."""
    labeled = label_authorizations(requests(spark, tables_dir))
    distinct = labeled.select("auth_id", calendar_day("requested_at").alias("day"), "label").distinct()
    return distinct.groupBy("day", "label").agg(F.count(F.lit(1)).alias("n"))


def fraud_case_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorizations that open a fraud case, and whether a call is needed."""
    labeled = label_authorizations(requests(spark, tables_dir))
    cases = labeled.filter(F.col("label").isin(*CASE_LABELS))
    return cases.select("auth_id", "account_id", "requested_at", "amount",
                        (F.col("label") == "case_with_call").alias("call_required")).distinct()


def auth_replay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed authorization messages per account and request day.

    ``messages`` counts rows, ``authorizations`` distinct ids and ``replays``
    the difference; only account-days with a replay appear.  Copies are
    counted per id first (pre-combined on every task), then summed per
    account and day, so a busy account costs one partial row per task.
    """
    per_id = (requests(spark, tables_dir)
              .select("auth_id", "account_id", calendar_day("requested_at").alias("day"))
              .groupBy("auth_id", "account_id", "day").agg(F.count(F.lit(1)).alias("copies")))
    per_day = per_id.groupBy("account_id", "day").agg(
        F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("authorizations"))
    return (per_day.withColumn("replays", F.col("messages") - F.col("authorizations"))
                   .filter(F.col("replays") > 0))


LABEL_SQL = """
CASE WHEN system_declined THEN 'system_declined' WHEN basic_fraud THEN 'basic_fraud'
     WHEN funds_declined THEN 'funds_declined'
     WHEN fraud_rules_met AND outbound_call THEN 'case_with_call'
     WHEN fraud_rules_met THEN 'case_without_call' ELSE 'analytics_only' END
"""

AUTHORIZATION_ROUTING_SQL = f"SELECT DISTINCT auth_id, {LABEL_SQL} FROM auth_requests"

AUTHORIZATION_GATE_COUNTS_SQL = f"""
SELECT day, label, count(*) FROM (
  SELECT DISTINCT auth_id, CAST(requested_at AS DATE) AS day, {LABEL_SQL} AS label
  FROM auth_requests) t
GROUP BY 1, 2
"""

FRAUD_CASE_QUEUE_SQL = f"""
SELECT DISTINCT auth_id, account_id, requested_at, amount, label = 'case_with_call'
FROM (SELECT *, {LABEL_SQL} AS label FROM auth_requests) t
WHERE label IN ('case_with_call', 'case_without_call')
"""

AUTH_REPLAY_SUMMARY_SQL = """
SELECT account_id, CAST(requested_at AS DATE) AS day, count(*) AS messages,
       count(DISTINCT auth_id) AS authorizations, count(*) - count(DISTINCT auth_id) AS replays
FROM auth_requests GROUP BY 1, 2 HAVING count(*) > count(DISTINCT auth_id)
"""
