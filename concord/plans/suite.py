"""Run several checks as one suite and report every verdict in a table.

Checks run in a fixed order.  Each is built and evaluated inside its own
``try`` so one failing check (a missing table, bad data found at run time)
becomes that check's ERROR row and the others still run.  Only the one-row
summaries reach the driver; the discrepancy rows stay available as lazy
frames for export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.dates import timestamp_lit
from concord.operators.verdict import ERROR, CheckResult, error_text
from concord.plans import checks
from concord.session import output_folder
from concord.sources.versions import write_version

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("validation_status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("compared_count", T.LongType()),
    T.StructField("discrepancy_count", T.LongType()),
])


class Check(NamedTuple):
    name: str
    build: Callable[[], CheckResult]
    error_prefix: str = checks.ERROR_PREFIX


class SuiteResult(NamedTuple):
    report: DataFrame
    details: dict[str, DataFrame]
    records: dict[str, DataFrame]


def evaluate_check(check: Check) -> tuple[tuple, CheckResult | None]:
    """One report row for ``check`` and its result; a failure becomes the
    check's ERROR row."""
    try:
        result = check.build()
        got = result.summary.select(*REPORT_SCHEMA.fieldNames()[1:]).collect()
        if len(got) != 1:
            raise RuntimeError(f"summary has {len(got)} rows")
        return (check.name, *got[0]), result
    except Exception as exc:  # a failing check is reported as its ERROR row
        return (check.name, ERROR, check.error_prefix + error_text(exc), None, None), None


def run_suite(spark: SparkSession, suite: Sequence[Check], report_path: str | None = None,
              run_at: dt.datetime | None = None, parallelism: int = 1) -> SuiteResult:
    """Evaluate each check's summary; report the rows in the suite's order.

    With ``parallelism`` > 1 up to that many checks run at once as
    concurrent Spark jobs (they read different tables, so they can share
    the cluster); the report order and each check's error isolation do not
    change.  With ``report_path`` the rows are appended, with the run time,
    to a Parquet report table there.
    """
    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            outcomes = list(pool.map(evaluate_check, suite))
    else:
        outcomes = [evaluate_check(check) for check in suite]
    rows = [row for row, _ in outcomes]
    found = {check.name: result for check, (_, result) in zip(suite, outcomes) if result and result.details is not None}
    details = {name: result.details for name, result in found.items()}
    records = {name: result.details if result.record is None else result.record for name, result in found.items()}
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    if report_path:
        stamp = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (report.withColumn("run_at", timestamp_lit(stamp))
               .write.mode("append").parquet(report_path))
    return SuiteResult(report, details, records)


CheckBuilder = Callable[[SparkSession, str], CheckResult]


class CheckRegistry:
    """Checks by name, run in the order they were registered.

    A registered builder takes ``(spark, tables_dir)`` and returns a
    ``CheckResult``; ``error_prefix`` starts the message of its ERROR row.
    """

    def __init__(self) -> None:
        self._checks: list[tuple[str, CheckBuilder, str]] = []

    def register(self, name: str, build: CheckBuilder,
                 error_prefix: str = checks.ERROR_PREFIX) -> CheckRegistry:
        if any(n == name for n, _, _ in self._checks):
            raise ValueError(f"check {name!r} is already registered")
        self._checks.append((name, build, error_prefix))
        return self

    def names(self) -> list[str]:
        return [n for n, _, _ in self._checks]

    def suite(self, spark: SparkSession, tables_dir: str) -> list[Check]:
        return [Check(name, (lambda b=build: b(spark, tables_dir)), prefix)
                for name, build, prefix in self._checks]


def standard_registry(as_of=checks.DEFAULT_AS_OF, once: bool = False) -> CheckRegistry:
    """The customer, revenue and inventory checks.  With ``once`` each reads its
    table a single time for its verdict and its discrepancy rows."""
    return (CheckRegistry()
            .register("customer_data", lambda s, d: checks.customer_check(s, d, as_of, once=once))
            .register("revenue_data", lambda s, d: checks.revenue_check(s, d, as_of, once=once))
            .register("inventory_levels", lambda s, d: checks.inventory_check(s, d, once=once),
                      checks.INVENTORY_ERROR_PREFIX))


def standard_suite(spark: SparkSession, tables_dir: str, as_of=checks.DEFAULT_AS_OF,
                   extra: Sequence[Check] = (), once: bool = False) -> list[Check]:
    """The customer, revenue and inventory checks, then any extra checks."""
    return [*standard_registry(as_of, once).suite(spark, tables_dir), *extra]


def export_details(result: SuiteResult, folder: str) -> dict[str, str]:
    """Write the record of each check's discrepancies (see ``CheckResult``) as the
    newest version of the table at ``folder/<check_name>``; returns the paths."""
    paths = {}
    for name, record in result.records.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_version(record, path)
        paths[name] = path
    return paths


def validation_report(spark: SparkSession, tables_dir: str, as_of=checks.DEFAULT_AS_OF,
                      report_path: str | None = None, parallelism: int = 3) -> DataFrame:
    """The standard suite's verdicts, one row per check.

    The three checks run as concurrent Spark jobs (``parallelism``).  The
    rows are also appended, with the run time, to the report table
    (``report_path``, by default a folder per input below the checkpoint
    root), and the record of each check's discrepancies is stored beside it, in
    ``<report_path>_details/<check_name>``; ``checks.discrepancies_of_record``
    forms the inventory pairs from it.
    """
    path = (report_path or output_folder(spark, "validation_report", tables_dir)).rstrip("/")
    result = run_suite(spark, standard_suite(spark, tables_dir, as_of, once=True), path, parallelism=parallelism)
    export_details(result, f"{path}_details")
    return result.report
