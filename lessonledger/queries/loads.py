"""Queries that load lessons into a store seeded from the ``lesson`` table and audit the loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lessonledger.analytics import load_audit
from lessonledger.operators import validation
from lessonledger.operators.dedupe import filter_new_rows
from lessonledger.plans.loading import (
    dedupe_store,
    load_batches,
    load_newest_workbooks,
    rebuild_store,
)
from lessonledger.queries import sql
from lessonledger.queries.common import (
    AS_OF,
    read_fetches,
    read_rates,
    read_uploads,
    create_scratch_store,
)
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.store import ParquetStore
from lessonledger.sources.tables import read_table, read_tables


def _load_into_scratch_store(
    spark: SparkSession, data_dir: str, batches: validation.Batches
) -> ParquetStore:
    store = create_scratch_store(spark, data_dir)
    load_batches(batches, store, scratch_path(spark, "log"))
    return store


def load_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid uploads, all or nothing per upload, and return all stored lessons."""
    return _load_into_scratch_store(
        spark, data_dir, read_uploads(spark, data_dir)
    ).read()


LOAD_LESSONS_SQL = sql.store_after_load(sql.ACCEPTED_UPLOADED_ROWS)


def load_sheet_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid sheet fetches and return all stored lessons."""
    return _load_into_scratch_store(
        spark, data_dir, read_fetches(spark, data_dir)
    ).read()


LOAD_SHEET_LESSONS_SQL = sql.store_after_load(sql.ACCEPTED_FETCHED_ROWS)


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV exports and return the appended lessons."""
    batches = validation.export_batches(read_table(spark, data_dir, "sheet_exports"))
    return _load_into_scratch_store(spark, data_dir, batches).appended()


LOAD_CSV_EXPORTS_SQL = sql.appended(sql.ACCEPTED_EXPORTED_ROWS)


def load_latest_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each drop folder's latest workbook, if valid, and return the appended lessons."""
    files = read_table(spark, data_dir, "drop_files")
    store = create_scratch_store(spark, data_dir)
    return load_newest_workbooks(files, store, scratch_path(spark, "log")).appended


def anti_join_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid uploaded rows whose lesson key is not yet stored, as a dry run before loading."""
    upload_rows, stored_lessons = read_tables(spark, data_dir, "upload_rows", "lesson")
    parsed_rows = validation.parse_upload_rows(upload_rows)
    return filter_new_rows(validation.filter_valid_rows(parsed_rows), stored_lessons)


ANTI_JOIN_NEW_SQL = f"""
    SELECT * FROM ({sql.UPLOADED_ROWS}) AS sent
    WHERE student_id IS NOT NULL AND lesson_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM lesson WHERE {sql.lesson_key_condition("lesson", "sent")})"""


def dedupe_lesson_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored lessons by lesson key and write them to a new store."""
    return dedupe_store(
        read_table(spark, data_dir, "lesson"), scratch_path(spark, "store")
    )


DEDUPE_LESSON_STORE_SQL = f"""
    SELECT {sql.LESSON_KEY_COLUMNS}, min(student_name) AS student_name, count(*) AS copies
    FROM lesson GROUP BY ALL"""


def union_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from all fetches and uploads, keeping each lesson's first row and lineage."""
    fetches = read_fetches(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    return rebuild_store(fetches, uploads, scratch_path(spark, "store"))


UNION_KEEP_FIRST_SQL = f"""
    SELECT {sql.LESSON_KEY_COLUMNS}, student_name, source, batch_id AS source_id, arrived_at, row_no FROM (
        SELECT *, 'sheet' AS source FROM ({sql.ACCEPTED_FETCHED_ROWS})
        UNION ALL
        SELECT *, 'upload' FROM ({sql.ACCEPTED_UPLOADED_ROWS}))
    QUALIFY row_number() OVER (
        PARTITION BY {sql.LESSON_KEY_COLUMNS} ORDER BY arrived_at, source, batch_id, row_no) = 1"""


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, already stored, duplicate and inserted rows for each upload."""
    stored_lessons = read_table(spark, data_dir, "lesson")
    load_summary = load_audit.summarize_batch_loads(
        read_uploads(spark, data_dir), stored_lessons
    )
    return load_summary.drop("arrived_at").withColumnRenamed("batch_id", "upload_id")


LOAD_LEDGER_SQL = f"""
    WITH outcomes AS (
        SELECT batch_id AS upload_id, row_no, CASE
            WHEN EXISTS (SELECT 1 FROM lesson WHERE {sql.lesson_key_condition("lesson", "sent")})
                THEN 'stored'
            WHEN row_number() OVER (
                PARTITION BY {sql.LESSON_KEY_COLUMNS} ORDER BY arrived_at, batch_id, row_no) > 1 THEN 'repeated'
            ELSE 'inserted' END AS outcome
        FROM ({sql.ACCEPTED_UPLOADED_ROWS}) AS sent)
    SELECT upload_id,
           bool_and(len({sql.MISSING_COLUMNS}) = 0) AND count(row_no) = count(outcome) AS accepted,
           count(row_no) AS data_rows, count(row_no) - count(outcome) AS rejected_rows,
           count(*) FILTER (outcome = 'stored') AS already_stored,
           count(*) FILTER (outcome = 'repeated') AS repeated,
           count(*) FILTER (outcome = 'inserted') AS inserted
    FROM uploads LEFT JOIN upload_rows USING (upload_id)
    LEFT JOIN outcomes USING (upload_id, row_no) GROUP BY upload_id"""


def late_lesson_restatement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute how loading the pending uploads would change previously reported monthly totals."""
    stored_lessons, students = read_tables(spark, data_dir, "lesson", "students")
    uploads = read_uploads(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return load_audit.restate_monthly_totals(
        uploads, stored_lessons, students, rates, as_of
    )


LATE_LESSON_RESTATEMENT_SQL = f"""
    WITH added AS (
        SELECT last_day(lesson_date) AS lesson_date, count(*) AS lessons
        FROM ({sql.appended(sql.ACCEPTED_UPLOADED_ROWS)}) AS new
        WHERE new.lesson_date <= {sql.TODAY} GROUP BY 1)
    SELECT lesson_date AS month_end, coalesce(lessons, 0) AS lessons_added,
           {sql.to_money("old.total_eur")} AS eur_before, new.total_eur AS eur_after,
           {sql.to_money("eur_after - eur_before")} AS eur_change,
           {sql.to_money("old.total_krw")} AS krw_before, new.total_krw AS krw_after,
           {sql.to_money("krw_after - krw_before")} AS krw_change
    FROM ({sql.all_reports(sql.daily_report(sql.store_after_load(sql.ACCEPTED_UPLOADED_ROWS)))}) AS new
    LEFT JOIN ({sql.REPORTS}) AS old USING (report, lesson_date)
    LEFT JOIN added USING (lesson_date) WHERE report = 'monthly'"""
