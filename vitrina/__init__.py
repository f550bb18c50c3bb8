"""vitrina: Spark-native retail, pharmacy and learning-platform analytics.

The package turns raw till drops, receipt lines, an e-document register,
pharmacy goods receipts, grader attempt feeds and a course-platform model into
clean tables and reports.  Every operator is a ``DataFrame -> DataFrame`` (or
``Column -> Column``) function built on Spark's public DataFrame API, so the
optimizer can prune columns, push filters into Parquet scans and plan joins
and aggregations for the cluster it runs on.

Subpackages
-----------
functions   column expressions (money, dates, text parsing, CSV splitting)
operators   reusable DataFrame transforms, one module per subject area
sources     readers: named tables, CSV folders with lineage, workbooks, HTTP
sinks       writers: partitioned tables, per-key CSV and workbook reports, JDBC
plans       end-to-end jobs that chain operators, sources and sinks
streaming   Structured Streaming versions of the daily jobs
"""

__version__ = "0.1.0"
