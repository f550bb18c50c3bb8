"""Grader attempt jobs over ``attempts_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import parse_event_time
from vitrina.operators import attempts
from vitrina.session import read_table
from vitrina.sinks.jdbc import write_jdbc
from vitrina.sinks.senders import publish_json_rows
from vitrina.sinks.tables import table_exists, write_partitions
from vitrina.sources.attempts_api import FEED_SCHEMA, read_attempt_feed, time_slices


def _raw(spark, folder):
    return read_table(spark, folder, "attempts_raw")


def validate_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records with the names of their missing fields."""
    return attempts.validate_attempts(_raw(spark, folder))


def flatten_passback(spark: SparkSession, folder: str) -> DataFrame:
    """Callback fields of every distinct passback text."""
    return attempts.flatten_passback(_raw(spark, folder))


def load_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, typed, de-duplicated attempts."""
    return attempts.load_attempts(_raw(spark, folder))


def daily_attempt_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily attempts, successes and exact distinct learners."""
    return attempts.daily_attempt_report(attempts.load_attempts(_raw(spark, folder)))


def first_report_day(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest day of the daily report."""
    return attempts.first_report_day(daily_attempt_report(spark, folder))


def attempt_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch day: received, repeats, rejected and loaded."""
    return attempts.attempt_load_audit(_raw(spark, folder))


def user_attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-learner attempt summary."""
    return attempts.user_attempt_summary(attempts.load_attempts(_raw(spark, folder)))


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report with approximate distinct learners."""
    return attempts.approx_daily_unique_users(attempts.load_attempts(_raw(spark, folder)))


def attempt_quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records per fetch day and missing-field combination."""
    return attempts.attempt_quarantine_by_reason(_raw(spark, folder))


def exercise_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Who solves each week's assignment, and after how many tries."""
    return attempts.exercise_difficulty(load_attempts(spark, folder))


def publish_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """JSON payload per report day (the rows a sender would deliver)."""
    return attempts.report_json(daily_attempt_report(spark, folder))


def publish_daily_report_job(spark: SparkSession, folder: str, sender) -> DataFrame:
    """Send one JSON object per report day through ``sender``; returns the
    delivery status of every day (first failure stops the rest)."""
    return publish_json_rows(publish_daily_report(spark, folder), sender, key="date")


def publish_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of each day's report, as late records changed it."""
    return attempts.report_revisions(_raw(spark, folder))


def publish_report_corrections_job(spark: SparkSession, folder: str, sender, outbox: str) -> DataFrame:
    """Send the revisions that the ``outbox`` doesn't have yet, a date's in order; returns their status."""
    rows = publish_report_corrections(spark, folder)
    key = F.format_string("%s %05d", F.col("date").cast("string"), F.col("revision"))
    return publish_json_rows(rows.select(key.alias("key"), F.to_json(F.struct("*")).alias("payload")), sender, "key", outbox=outbox)


SLICES_SCHEMA = (
    "lti_user_id string, passback_params string, is_correct string, attempt_type string, created_at string, "
    "fetched_at timestamp_ntz, copies long, created_date date, batch_id long"
)

ATTEMPTS_SCHEMA = (
    "user_id string, oauth_consumer_key string, lis_result_sourcedid string, lis_outcome_service_url string, "
    "is_correct boolean, attempt_type string, created_at timestamp_ntz, fetched_at timestamp_ntz, batch_id long, created_date date"
)
QUARANTINE_SCHEMA = (
    "lti_user_id string, passback_params string, is_correct string, attempt_type string, created_at string, "
    "missing array<string>, fetched_at timestamp_ntz, batch_id long, created_date date"
)
AUDIT_SCHEMA = "slice_id long, fetch_date date, received long, rejected long, loaded long, created_date date"
REPORT_SCHEMA = "total_attempts long, successful_attempts long, unique_users long, date date"


def slices_path(attempts_target: str) -> str:
    """Where the records of each slice are kept, beside the attempts table."""
    return f"{attempts_target.rstrip('/')}-slices"


def _of_days(rows: DataFrame, days: set) -> DataFrame:
    known = F.col("created_date").isin([d for d in days if d is not None])
    return rows.where(known | F.col("created_date").isNull() if None in days else known)


def _keep_slice(spark: SparkSession, raw: DataFrame, batch_id: int, path: str) -> set:
    """Replace the kept records of one slice; returns the days of its old and new records."""
    folder = f"{path}/batch_id={batch_id}"
    days = lambda: {r[0] for r in spark.read.parquet(folder).select("created_date").distinct().collect()}
    before = days() if table_exists(spark, folder) else set()
    records = raw.groupBy(*attempts.RECORD_COLUMNS).agg(F.min("fetched_at").alias("fetched_at"), F.count("*").alias("copies"))
    records = records.withColumn("created_date", F.to_date(parse_event_time("created_at")))
    records.hint("rebalance").sortWithinPartitions("created_date").write.mode("overwrite").parquet(folder)
    return before | days()


def load_attempt_slice(spark: SparkSession, raw: DataFrame, batch_id: int, attempts_target: str,
                       quarantine_target: str, audit_target: str | None = None) -> set:
    """Load one slice (or micro-batch) of raw records; returns the days it touches or touched before.

    The records of every slice are kept beside the attempts table.  Each load
    replaces those of its slice and then works out anew, from all slices, the
    clean attempts, the rejects and the audit of the days concerned.  So the
    tables are the same in whatever order slices come, are corrected or repeated.
    A record that several slices have belongs to the one that fetched it first.

    All tables are partitioned by ``created_date``, the day of the attempt;
    rejects without a valid one share a partition.
    """
    slices = slices_path(attempts_target)
    days = _keep_slice(spark, raw, batch_id, slices) or {None}  # even without records, there are tables afterwards
    kept = _of_days(spark.read.schema(SLICES_SCHEMA).parquet(slices), days)
    records = kept.groupBy(*attempts.RECORD_COLUMNS, "created_date").agg(F.min(F.struct("fetched_at", "batch_id")).alias("first"))
    records = records.select("*", "first.*", attempts.missing_fields().alias("missing")).drop("first").persist()
    try:
        replaced = {(day,) for day in days}
        own = ("fetched_at", "batch_id", "created_date")
        valid = attempts.flatten_record(records.where(F.size("missing") == 0), keep=own)
        write_partitions(valid, attempts_target, ["created_date"], replaced=replaced)
        rejected = records.where(F.size("missing") > 0).select(*attempts.RECORD_COLUMNS, "missing", *own)
        write_partitions(rejected, quarantine_target, ["created_date"], replaced=replaced)
        if audit_target:
            keys = ["created_date", "batch_id", "fetch_date"]
            fetch_date = F.to_date("fetched_at").alias("fetch_date")
            received = kept.groupBy("created_date", "batch_id", fetch_date).agg(F.sum("copies").alias("received"))
            stored = records.groupBy("created_date", "batch_id", fetch_date).agg(
                F.count_if(F.size("missing") > 0).alias("rejected"), F.count_if(F.size("missing") == 0).alias("loaded"))
            # A day without a date is a key too.
            same = [received[k].eqNullSafe(stored[k]) for k in keys]
            counts = [F.coalesce(stored[c], F.lit(0)).alias(c) for c in ("rejected", "loaded")]
            audit = received.join(stored, same, "left").select(*(received[k] for k in keys), "received", *counts)
            write_partitions(audit.withColumnRenamed("batch_id", "slice_id"), audit_target, ["created_date"], replaced=replaced)
    finally:
        records.unpersist()
    return days


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The attempts table written by :func:`load_attempt_slice`."""
    return spark.read.schema(ATTEMPTS_SCHEMA).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected records written by :func:`load_attempt_slice`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Per slice and fetch date: records received, repeats of records stored otherwise, rejected and loaded."""
    total = spark.read.schema(AUDIT_SCHEMA).parquet(path).groupBy("slice_id", "fetch_date").agg(
        *(F.sum(c).alias(c) for c in ("received", "rejected", "loaded")))
    repeats = F.col("received") - F.col("rejected") - F.col("loaded")
    return total.select("slice_id", "fetch_date", "received", repeats.alias("repeats"), "rejected", "loaded")


def append_attempts(spark: SparkSession, attempts_target: str, slice_id: int, url: str, table: str,
                    properties: dict | None = None) -> None:
    """Append what one slice loaded to a database table with the seven attempt columns."""
    loaded = read_loaded(spark, attempts_target).where(F.col("batch_id") == slice_id)
    write_jdbc(loaded.select(*attempts.ATTEMPT_COLUMNS), url, table, properties)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The daily report written by :func:`run_attempt_load`."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def run_attempt_load(spark: SparkSession, raw: DataFrame, slice_id: int, attempts_target: str,
                     quarantine_target: str, report_target: str, audit_target: str, sender=None) -> DataFrame:
    """Load one landed slice end to end and return its audit.

    Steps: validate and flatten into the attempts table (rejects to the
    quarantine with the missing fields named); rebuild the daily report rows
    of the days the slice touches or touched before from the loaded table; send
    those days' JSON objects through ``sender`` when given.  The audit counts
    what is stored: a record that an earlier fetch has is a repeat.
    """
    days = load_attempt_slice(spark, raw, slice_id, attempts_target, quarantine_target, audit_target) - {None}
    if days:
        report = attempts.daily_attempt_report(_of_days(read_loaded(spark, attempts_target), days))
        write_partitions(report, report_target, ["date"], replaced={(day,) for day in days})
    if sender is not None and days:
        publish_json_rows(attempts.report_json(read_report(spark, report_target).where(F.col("date").isin(list(days)))),
                          sender, key="date")
    return read_audit(spark, audit_target).where(F.col("slice_id") == slice_id)


def land_attempt_slices(spark: SparkSession, url: str, start, end, target: str, step_seconds: int = 86400,
                        params: dict | None = None, transport: str | None = None) -> DataFrame:
    """Fetch ``[start, end)`` slice by slice, land the raw records under
    ``target`` partitioned by ``slice_start`` and return those of this range.

    Later steps read the landed copy, so the endpoint is called once per
    slice; fetching a slice again replaces that slice's records, also when
    none are left.
    """
    feed = read_attempt_feed(spark, url, start, end, step_seconds, params, transport)
    bounds = time_slices(start, end, step_seconds)
    write_partitions(feed, target, ["slice_start"], replaced={(first,) for first, _ in bounds})
    landed = spark.read.schema(FEED_SCHEMA).parquet(target)
    return landed.where(F.col("slice_start").between(F.lit(bounds[0][0]), F.lit(bounds[-1][0]))) if bounds else landed.limit(0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Python-literal parsing of passback_params has no
# DuckDB equivalent, so queries that flatten it are checked in the tests
# against Python's own literal parser instead.

_RECORDS = """
WITH records AS (
  SELECT lti_user_id, passback_params, is_correct, attempt_type, created_at, min(fetched_at) AS fetched_at
  FROM attempts_raw GROUP BY ALL),
checked AS (
  SELECT *, list_filter([CASE WHEN lti_user_id IS NULL THEN 'lti_user_id' END,
                         CASE WHEN attempt_type IS NULL THEN 'attempt_type' END,
                         CASE WHEN TRY_CAST(created_at AS TIMESTAMP) IS NULL THEN 'created_at' END],
                        lambda x: x IS NOT NULL) AS missing
  FROM records),
loaded AS (
  SELECT lti_user_id AS user_id,
         CASE WHEN trim(is_correct) IN ('true') OR TRY_CAST(CASE WHEN regexp_matches(trim(is_correct), '^-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$') THEN trim(is_correct) END AS DOUBLE) = 1 THEN true
              WHEN trim(is_correct) IN ('false') OR TRY_CAST(CASE WHEN regexp_matches(trim(is_correct), '^-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$') THEN trim(is_correct) END AS DOUBLE) = 0 THEN false END AS is_correct,
         attempt_type, CAST(created_at AS TIMESTAMP) AS created_at, fetched_at
  FROM checked WHERE len(missing) = 0)
"""

PUBLISH_REPORT_CORRECTIONS_SQL = _RECORDS + """
, known AS (SELECT CAST(created_at AS DATE) AS date, CAST(fetched_at AS DATE) AS known_on, user_id, is_correct FROM loaded),
days AS (SELECT DISTINCT date, known_on FROM known)
SELECT d.date, CAST(row_number() OVER (PARTITION BY d.date ORDER BY d.known_on) AS INTEGER) AS revision, d.known_on,
       count(*) AS total_attempts, count(*) FILTER (WHERE is_correct) AS successful_attempts,
       count(DISTINCT user_id) AS unique_users
FROM days d JOIN known k ON k.date = d.date AND k.known_on <= d.known_on GROUP BY d.date, d.known_on
"""

VALIDATE_ATTEMPTS_SQL = _RECORDS + """
SELECT lti_user_id, passback_params, is_correct, attempt_type, created_at, fetched_at, missing
FROM checked WHERE len(missing) > 0
"""

ATTEMPT_QUARANTINE_BY_REASON_SQL = _RECORDS + """
SELECT CAST(fetched_at AS DATE) AS fetch_date, missing, CAST(count(*) AS BIGINT) AS records
FROM checked WHERE len(missing) > 0 GROUP BY 1, 2
"""

DAILY_ATTEMPT_REPORT_SQL = _RECORDS + """
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_attempts,
       CAST(count(*) FILTER (WHERE is_correct) AS BIGINT) AS successful_attempts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM loaded GROUP BY 1
"""

FIRST_REPORT_DAY_SQL = "SELECT * FROM (" + DAILY_ATTEMPT_REPORT_SQL + ") ORDER BY date LIMIT 1"

ATTEMPT_LOAD_AUDIT_SQL = _RECORDS + """
, received AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS received FROM attempts_raw GROUP BY 1),
firsts AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) FILTER (WHERE len(missing) > 0) AS rejected,
                  count(*) FILTER (WHERE len(missing) = 0) AS loaded FROM checked GROUP BY 1)
SELECT r.fetch_date, CAST(received AS BIGINT) AS received,
       CAST(received - coalesce(rejected, 0) - coalesce(loaded, 0) AS BIGINT) AS repeats,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(loaded, 0) AS BIGINT) AS loaded
FROM received r LEFT JOIN firsts f USING (fetch_date)
"""

USER_ATTEMPT_SUMMARY_SQL = _RECORDS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE attempt_type = 'submit') AS BIGINT) AS submits,
       CAST(count(is_correct) AS BIGINT) AS graded,
       CAST(count(*) FILTER (WHERE is_correct) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE is_correct) AS DOUBLE) / NULLIF(count(is_correct), 0) AS success_rate,
       min(created_at) AS first_attempt, max(created_at) AS last_attempt
FROM loaded GROUP BY user_id
"""

EXERCISE_DIFFICULTY_SQL = _RECORDS + """
, tried AS (SELECT CAST(date_trunc('week', created_at) AS DATE) AS exercise, user_id, is_correct, created_at,
                   min(created_at) FILTER (WHERE is_correct) OVER (
                     PARTITION BY date_trunc('week', created_at), user_id) AS solved_at
            FROM loaded WHERE attempt_type = 'submit'),
learners AS (SELECT exercise, user_id, count(*) AS submissions, count(*) FILTER (WHERE created_at <= solved_at) AS tries
             FROM tried GROUP BY 1, 2)
SELECT exercise, CAST(sum(submissions) AS BIGINT) AS submissions, count(*) AS learners,
       count(*) FILTER (WHERE tries > 0) AS solvers, count(*) FILTER (WHERE tries = 1) AS first_try_solvers,
       CAST(count(*) FILTER (WHERE tries > 0) AS DOUBLE) / count(*) AS solve_rate,
       avg(tries) FILTER (WHERE tries > 0) AS mean_tries
FROM learners GROUP BY 1
"""

PUBLISH_DAILY_REPORT_SQL = "SELECT date, to_json({'date': strftime(date, '%Y-%m-%d'), " \
    "'total_attempts': total_attempts, 'successful_attempts': successful_attempts, " \
    "'unique_users': unique_users})::VARCHAR AS payload FROM (" + DAILY_ATTEMPT_REPORT_SQL + ")"
