"""Store maintenance: backfill, sync, compaction and unique index conflict handling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lessonledger.plans.backfill import backfill_nights
from lessonledger.plans.loading import load_batches
from lessonledger.plans.syncing import sync_store
from lessonledger.queries import sql
from lessonledger.queries.common import (
    AS_OF,
    read_fetches,
    read_uploads,
    create_scratch_context,
    create_scratch_store,
)
from lessonledger.queries.intake import SHEET_FETCH_VERDICTS_SQL
from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sources.case_blind import CaseInsensitiveStore
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.tables import read_table

_FIRST_MISSED_NIGHT = date(2024, 10, 1)


def nightly_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill nightly runs from October 2024; return each run's load counts and latest report."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    context = create_scratch_context(spark, data_dir)
    progress_dir = scratch_path(spark, "backfill")
    return backfill_nights(
        sheet_rows, context, progress_dir, _FIRST_MISSED_NIGHT, as_of
    )


def _madrid_date_sql(timestamp: str) -> str:
    return f"CAST(timezone('Europe/Madrid', make_timestamptz(epoch_us({timestamp}))) AS DATE)"


_FIRST_NIGHT = f"DATE '{_FIRST_MISSED_NIGHT}'"
NIGHTLY_BACKFILL_SQL = f"""
    WITH nights AS (SELECT {sql.date_series(_FIRST_NIGHT, sql.TODAY)} AS run_date),
    tallies AS (
        SELECT greatest({_madrid_date_sql("fetched_at")}, {_FIRST_NIGHT}) AS run_date,
               count(*) AS fetches, count(*) FILTER (NOT accepted) AS rejected
        FROM ({SHEET_FETCH_VERDICTS_SQL}) GROUP BY ALL),
    arrivals AS (
        SELECT {sql.LESSON_KEY_COLUMNS}, greatest(min({_madrid_date_sql("arrived_at")}), {_FIRST_NIGHT}) AS since
        FROM ({sql.ACCEPTED_FETCHED_ROWS}) ANTI JOIN lesson USING ({sql.LESSON_KEY_COLUMNS}) GROUP BY {sql.LESSON_KEY_COLUMNS}),
    payloads AS (
        SELECT *, {_madrid_date_sql("fetched_at")} AS run_date FROM ({sql.VALIDATED_PAYLOADS})
        QUALIFY row_number() OVER (
            PARTITION BY run_date ORDER BY fetched_at DESC, payload_id DESC) = 1),
    judged AS (
        SELECT run_date, coalesce(fetches, 0) AS fetches, coalesce(rejected, 0) AS rejected,
               (SELECT count(*) FROM arrivals WHERE since = run_date) AS inserted, payload_id,
               CASE WHEN 5 * rejected > fetches THEN 'bad_input' WHEN status = 'ok' THEN 'ok'
                    ELSE 'no_rates' END AS status, u, r, k
        FROM nights LEFT JOIN tallies USING (run_date) LEFT JOIN payloads USING (run_date)),
    days AS (
        SELECT run_date, lesson_date, u, r, k, {sql.CURRENCY_SUMS}
        FROM (FROM arrivals UNION ALL BY NAME FROM lesson) JOIN students USING (student_id)
        JOIN judged ON greatest(lesson_date, since) <= run_date AND status = 'ok' GROUP BY ALL),
    reports AS (
        SELECT run_date AS report_date, {sql.to_money("sum(total_eur)")} AS total_eur,
               {sql.to_money("sum(total_krw)")} AS total_krw
        FROM judged LEFT JOIN (SELECT run_date, {sql.CURRENT_TOTALS} FROM days) USING (run_date)
        WHERE status = 'ok' GROUP BY run_date)
    SELECT * EXCLUDE (u, r, k) FROM judged ASOF LEFT JOIN reports ON run_date >= report_date"""


def skip_index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads, skipping and reporting rows that violate a case-insensitive unique index."""
    store = CaseInsensitiveStore(
        create_scratch_store(spark, data_dir), scratch_path(spark, "offers")
    )
    load_batches(read_uploads(spark, data_dir), store, scratch_path(spark, "log"))
    return store.offers().selectExpr(
        *LESSON_COLUMNS,
        "bigint(batch_id) AS upload_id",
        "row_no",
        "outcome",
        "kept_type",
    )


SKIP_INDEX_CONFLICTS_SQL = f"""
    WITH offered AS (
        SELECT * FROM ({sql.ACCEPTED_UPLOADED_ROWS}) AS sent
        WHERE NOT EXISTS (SELECT 1 FROM lesson WHERE {sql.lesson_key_condition("lesson", "sent")})
        QUALIFY row_number() OVER (
            PARTITION BY {sql.LESSON_KEY_COLUMNS} ORDER BY arrived_at, batch_id, row_no) = 1)
    SELECT {sql.LESSON_KEY_COLUMNS}, student_name, batch_id AS upload_id, row_no,
           if(row_number() OVER turns = 1, 'inserted', 'conflict') AS outcome,
           first_value(lesson_type) OVER turns AS kept_type
    FROM (FROM offered UNION ALL BY NAME FROM lesson)
    WINDOW turns AS (
        PARTITION BY student_id, lesson_date, lower(lesson_type)
        ORDER BY arrived_at NULLS FIRST, batch_id, row_no, lesson_type)
    QUALIFY batch_id IS NOT NULL"""


def sync_lesson_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store synced with the current sheets and return the action applied to each row."""
    lessons = read_table(spark, data_dir, "lesson")
    return sync_store(
        read_fetches(spark, data_dir), lessons, scratch_path(spark, "sync")
    ).actions


SYNC_LESSON_STORE_SQL = f"""
    WITH sent AS ({sql.ACCEPTED_FETCHED_ROWS}),
    latest AS (
        SELECT sheet_id AS batch_id, max(fetched_at) AS arrived_at
        FROM ({SHEET_FETCH_VERDICTS_SQL}) WHERE accepted GROUP BY ALL),
    listed AS (
        SELECT {sql.LESSON_KEY_COLUMNS}, last(student_name ORDER BY arrived_at, batch_id, row_no) AS name
        FROM sent JOIN latest USING (batch_id, arrived_at) GROUP BY ALL),
    decided AS (
        SELECT {sql.LESSON_KEY_COLUMNS}, name, student_name AS old_name, CASE
            WHEN lesson.student_id IS NULL THEN 'inserted'
            WHEN name IS NULL AND EXISTS (FROM sent WHERE {sql.lesson_key_condition("lesson", "sent")})
                THEN 'deleted'
            WHEN name <> '' AND name IS DISTINCT FROM student_name THEN 'renamed'
            ELSE 'kept' END AS action
        FROM lesson FULL JOIN listed USING ({sql.LESSON_KEY_COLUMNS}))
    SELECT {sql.LESSON_KEY_COLUMNS}, if(action IN ('inserted', 'renamed'), name, old_name) AS student_name,
           old_name, action
    FROM decided"""
