"""concord: reconcile business tables held by several systems, on Spark.

The package compares the same logical table as extracted from several
databases (row counts, daily totals within a tolerance, keyed records value
by value) and returns a PASSED / FAILED / ERROR verdict per check, with the
offending rows kept as DataFrames.  Further jobs build, read and verify
check-exchange files, route items and authorizations, and summarise daily
scanning operations.

Layout:
    sources/    table, multi-system and JDBC readers
    functions/  column expressions (date cutoffs, tolerance rules, codecs)
    operators/  reusable DataFrame operators (align, counts, verdicts, ...)
    plans/      the jobs, each a function of (spark, tables_dir, **params)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
