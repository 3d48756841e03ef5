"""Queries that inspect and validate tutor submissions before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lessonledger.functions import dates
from lessonledger.operators import validation
from lessonledger.plans.loading import scan_workbooks
from lessonledger.queries import sql
from lessonledger.queries.common import read_fetches, read_uploads
from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sources.folders import list_workbooks, get_latest_per_folder
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.sheets import parse_csv_exports, drop_header
from lessonledger.sources.tables import read_table


def sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lesson rows from all CSV exports, mapping columns by position and dropping headers."""
    records = parse_csv_exports(read_table(spark, data_dir, "sheet_exports"))
    return drop_header(records).select("path", *LESSON_COLUMNS)


SHEET_SCAN_SQL = f"""
    SELECT path, {sql.LESSON_KEY_COLUMNS}, student_name FROM ({sql.EXPORTED_TEXT}) WHERE row_no > 0"""


def excel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lesson rows from each workbook's first worksheet, selecting columns by name."""
    return scan_workbooks(
        read_table(spark, data_dir, "drop_files"), scratch_path(spark, "log")
    )


def workbook_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and any rejection reason for each drop folder workbook."""
    verdicts = validation.workbook_batches(
        read_table(spark, data_dir, "drop_files")
    ).verdicts
    path = col("batch_id").alias("path")
    return verdicts.select(
        path, *validation.ROW_COUNT_COLUMNS, "first_bad_row", "verdict", "reason"
    )


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks in the drop folders, with their creation times and sizes."""
    return list_workbooks(read_table(spark, data_dir, "drop_files"))


FILE_LISTING_SQL = f"""
    SELECT path, split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS file_name,
           created_at, octet_length(content) AS size_bytes
    FROM drop_files WHERE {sql.IS_WORKBOOK_PATH}"""


def latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workbook per drop folder, including folders with no workbooks."""
    return get_latest_per_folder(read_table(spark, data_dir, "drop_files"))


LATEST_FILE_SQL = f"""
    SELECT split_part(path, '/', 1) AS folder,
           last(path ORDER BY created_at, path) FILTER ({sql.IS_WORKBOOK_PATH}) AS path,
           max(created_at) FILTER ({sql.IS_WORKBOOK_PATH}) AS created_at,
           count(*) FILTER ({sql.IS_WORKBOOK_PATH}) AS workbooks
    FROM drop_files WHERE path LIKE '%/%' GROUP BY folder"""


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format dates in uploaded rows into dates and ISO strings, or null if invalid."""
    return (
        read_table(spark, data_dir, "upload_rows")
        .select("upload_id", "row_no", col("lesson_date").alias("raw_date"))
        .withColumn("lesson_date", dates.coerce_date(col("raw_date")))
        .withColumn("iso_date", dates.iso_date(col("lesson_date")))
    )


COERCE_DATE_SQL = f"""
    SELECT *, strftime(lesson_date, '%Y-%m-%d') AS iso_date FROM (
        SELECT upload_id, row_no, lesson_date AS raw_date,
               {sql.parse_date("lesson_date")} AS lesson_date
        FROM upload_rows)"""


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that lack required columns and list the missing columns for each."""
    return validation.find_incomplete_uploads(read_table(spark, data_dir, "uploads"))


CHECK_REQUIRED_COLUMNS_SQL = f"""
    SELECT * FROM (SELECT upload_id, path, {sql.MISSING_COLUMNS} AS missing_columns FROM uploads)
    WHERE len(missing_columns) > 0"""


def invalid_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploaded cells that fail date or ID validation, so that tutors can correct them."""
    return validation.find_invalid_cells(read_table(spark, data_dir, "upload_rows"))


INVALID_UPLOAD_ROWS_SQL = f"""
    SELECT *, if(trim(coalesce(raw_value, ''), ' ') = '', 'missing', 'unreadable') AS problem FROM (
        SELECT upload_id, row_no, 'student_id' AS column_name, student_id AS raw_value
        FROM upload_rows WHERE {sql.parse_student_id("student_id")} IS NULL
        UNION ALL
        SELECT upload_id, row_no, 'lesson_date', lesson_date
        FROM upload_rows WHERE {sql.parse_date("lesson_date")} IS NULL)"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each upload, with counts of invalid dates and IDs."""
    verdicts = read_uploads(spark, data_dir).verdicts
    return verdicts.select(
        col("batch_id").alias("upload_id"), *validation.ROW_COUNT_COLUMNS, "verdict"
    )


VALIDATION_SUMMARY_SQL = f"""
    SELECT upload_id, count(row_no) AS data_rows, data_rows - count(lesson_date) AS bad_dates,
           data_rows - count(student_id) AS bad_ids,
           CASE WHEN bool_or(len({sql.MISSING_COLUMNS}) > 0) THEN 'missing_columns'
                WHEN bad_dates > 0 THEN 'bad_date'
                WHEN bad_ids > 0 THEN 'bad_id'
                ELSE 'ok' END AS verdict
    FROM uploads LEFT JOIN ({sql.UPLOADED_ROWS}) USING (upload_id) GROUP BY upload_id"""


def sheet_fetch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet fetch's IDs and dot-separated dates, and report its first invalid row."""
    return read_fetches(spark, data_dir).verdicts.select(
        col("batch_id").alias("sheet_id"),
        col("arrived_at").alias("fetched_at"),
        "data_rows",
        "bad_ids",
        "bad_dates",
        "first_bad_row",
        "first_date",
        "last_date",
        validation.is_accepted().alias("accepted"),
    )


SHEET_FETCH_VERDICTS_SQL = f"""
    SELECT sheet_id, fetched_at, count(row_no) AS data_rows,
           data_rows - count(student_id) AS bad_ids, data_rows - count(lesson_date) AS bad_dates,
           min(row_no) FILTER (student_id IS NULL OR lesson_date IS NULL) AS first_bad_row,
           min(lesson_date) AS first_date, max(lesson_date) AS last_date,
           bad_ids + bad_dates = 0 AS accepted
    FROM (SELECT DISTINCT sheet_id, fetched_at FROM sheet_rows)
    LEFT JOIN ({sql.FETCHED_ROWS}) ON batch_id = sheet_id AND arrived_at = fetched_at
    GROUP BY sheet_id, fetched_at"""
