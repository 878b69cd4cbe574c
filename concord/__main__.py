"""Command line: run the validation suite over a folder of tables.

    python -m concord validate /data/tables [--as-of 2026-09-30] [--report PATH]
    spark-submit --py-files concord.zip -m concord validate ...

Prints each check's status and message and appends the rows to the report
table; exits with status 1 when any check did not pass.
"""

from __future__ import annotations

import argparse
import sys

from concord.plans import checks, suite
from concord.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="concord")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("validate", help="run the customer, revenue and inventory checks")
    run.add_argument("tables_dir")
    run.add_argument("--as-of", default=checks.DEFAULT_AS_OF.isoformat())
    run.add_argument("--report", default=None, help="report table folder (appended)")
    run.add_argument("--parallelism", type=int, default=3, help="checks run at once")
    args = parser.parse_args(argv)

    spark = build_session()
    report = suite.validation_report(spark, args.tables_dir, args.as_of, args.report,
                                     args.parallelism)
    rows = report.collect()
    for row in rows:
        print(f"{row.validation_status:7} {row.check_name}: {row.message}")
    return 0 if all(r.validation_status == "PASSED" for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
