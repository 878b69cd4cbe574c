"""The jobs.  Each public job is a function of ``(spark, tables_dir, **params)``
that returns a lazy DataFrame over the tables in ``tables_dir``."""
