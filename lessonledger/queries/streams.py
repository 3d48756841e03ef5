"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from lessonledger.operators.validation import workbook_batches
from lessonledger.queries import sql
from lessonledger.queries.common import create_scratch_store
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.tables import read_table, stream_table
from lessonledger.streaming.first_seen import first_seen_table, track_first_seen
from lessonledger.streaming.latest_rates import latest_rates_table, track_latest_rates
from lessonledger.streaming.loads import watch_files
from lessonledger.streaming.upload_monitor import monitor_uploads, upload_counts_table
from lessonledger.streaming.weekly_amounts import (
    track_weekly_amounts,
    weekly_amounts_table,
)


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every workbook as it arrives, not just the latest, and return the appended lessons."""
    base_dir = scratch_path(spark, "workbook-stream")
    store = create_scratch_store(spark, data_dir)
    files = stream_table(spark, data_dir, "drop_files")
    query = watch_files(
        files, workbook_batches, store, f"{base_dir}/log", f"{base_dir}/checkpoint"
    )
    query.awaitTermination()
    return store.appended()


def stream_sheet_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sheet rows by lesson key, tracking first-seen time and days late."""
    base_dir = scratch_path(spark, "first-seen")
    table = first_seen_table(spark, f"{base_dir}/table")
    sheet_rows = stream_table(spark, data_dir, "sheet_rows")
    track_first_seen(sheet_rows, table, f"{base_dir}/checkpoint").awaitTermination()
    return table.read()


STREAM_SHEET_FIRST_SEEN_SQL = f"""
    SELECT {sql.LESSON_KEY_COLUMNS}, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           count(*) AS times_sent,
           CAST({sql.utc_day("first_seen")} - lesson_date AS INTEGER) AS days_late
    FROM ({sql.FETCHED_ROWS}) WHERE student_id IS NOT NULL AND lesson_date IS NOT NULL
    GROUP BY {sql.LESSON_KEY_COLUMNS}"""


def stream_weekly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly revenue per currency as lessons are stored."""
    base_dir = scratch_path(spark, "weekly-amounts")
    table = weekly_amounts_table(spark, f"{base_dir}/table")
    lessons = stream_table(spark, data_dir, "lesson")
    students = read_table(spark, data_dir, "students")
    track_weekly_amounts(
        lessons, students, table, f"{base_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


STREAM_WEEKLY_AMOUNTS_SQL = f"""
    SELECT {sql.WEEK_END} AS week_end, currency, count(*) AS lessons,
           {sql.to_money("sum(fee)")} AS amount
    FROM ({sql.join_price_list()}) GROUP BY ALL"""


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest valid rate per currency, handling out-of-order payloads."""
    base_dir = scratch_path(spark, "latest-rates")
    table = latest_rates_table(spark, f"{base_dir}/table")
    payloads = stream_table(spark, data_dir, "fx_payloads")
    track_latest_rates(
        payloads, table, f"{base_dir}/log", f"{base_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


STREAM_LATEST_RATES_SQL = f"""
    SELECT currency, rate, payload_id, fetched_at FROM ({sql.select_valid_rates(sql.VALIDATED_PAYLOADS)})
    QUALIFY row_number() OVER (
        PARTITION BY currency ORDER BY fetched_at DESC, payload_id DESC) = 1"""


def stream_upload_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and row streams, and count errors per folder and day."""
    base_dir = scratch_path(spark, "upload-monitor")
    table = upload_counts_table(spark, f"{base_dir}/table")
    uploads, rows = (
        stream_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    monitor_uploads(uploads, rows, table, f"{base_dir}/checkpoint").awaitTermination()
    return table.read()


STREAM_UPLOAD_MONITOR_SQL = f"""
    SELECT split_part(path, '/', 1) AS folder, {sql.utc_day("created_at")} AS upload_date,
           count(*) AS data_rows, count(*) - count(lesson_date) AS bad_dates,
           count(*) - count(student_id) AS bad_ids
    FROM uploads JOIN ({sql.UPLOADED_ROWS}) USING (upload_id) GROUP BY ALL"""
