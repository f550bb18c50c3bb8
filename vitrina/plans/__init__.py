"""End-to-end jobs over a folder of Parquet tables.

Each public job takes ``(spark, folder)`` (plus keyword parameters with
sensible defaults), reads the tables it needs from ``folder`` and returns the
result as a lazy ``DataFrame``; writing jobs also take target folders.
Modules that can state their result in SQL carry a ``*_SQL`` constant beside
the job: a DuckDB query over the same tables, used by the test-suite to
cross-check the Spark plan.
"""
