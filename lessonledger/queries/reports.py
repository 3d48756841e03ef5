"""Queries for priced lessons and revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lessonledger.analytics.report_audit import (
    compare_formulas,
    unpivot_currencies,
    reconcile_reports,
)
from lessonledger.operators import pricing
from lessonledger.operators.periods import DAILY, MONTHLY
from lessonledger.plans.nightly import run_nightly_sheet_job, run_nightly_workbook_job
from lessonledger.plans.reporting import (
    publish_currency_table,
    publish_reports,
    publish_weekly_from_daily,
)
from lessonledger.queries import sql
from lessonledger.queries.common import (
    AS_OF,
    REPORT_COLUMNS,
    read_amounts,
    read_rates,
    create_scratch_context,
)
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.tables import read_table, read_tables

_REPORT_INPUTS = ("lesson", "students", "fx_payloads")
_SPOT_CHECK_DAY = date(2024, 10, 2)


def join_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lesson to its student's current fee and currency."""
    return pricing.join_students(*read_tables(spark, data_dir, "lesson", "students"))


JOIN_STUDENTS_SQL = f"""
    SELECT {sql.LESSON_KEY_COLUMNS}, lesson.student_name AS student_name_x,
           students.student_name AS student_name_y, fee, currency
    FROM lesson JOIN students USING (student_id)"""


def filter_on_date(
    spark: SparkSession, data_dir: str, day: date = _SPOT_CHECK_DAY
) -> DataFrame:
    """Return the priced lessons on ``day`` for a manual revenue spot check."""
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    filtered_lessons = lessons.filter(col("lesson_date") == day)
    return pricing.join_students(filtered_lessons, students).drop("student_name_y")


FILTER_ON_DATE_SQL = f"""
    SELECT * EXCLUDE (student_name_y) FROM ({JOIN_STUDENTS_SQL})
    WHERE lesson_date = DATE '{_SPOT_CHECK_DAY}'"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five priced lessons in a deterministic order."""
    return pricing.preview_priced_lessons(
        *read_tables(spark, data_dir, "lesson", "students")
    )


PREVIEW_ROWS_SQL = f"""
    {JOIN_STUDENTS_SQL}
    ORDER BY lesson_date, student_id, lesson_type NULLS FIRST, student_name_x NULLS FIRST,
             student_name_y NULLS FIRST, fee NULLS FIRST, currency NULLS FIRST
    LIMIT 5"""


def sum_by_day_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lesson counts and unconverted fees by day for every currency in the data."""
    return read_amounts(spark, data_dir)


SUM_BY_DAY_CURRENCY_SQL = sql.DAILY_AMOUNTS


def pivot_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily amounts pivoted by currency and return the table in long format."""
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    table = publish_currency_table(lessons, students, scratch_path(spark, "reports"))
    return unpivot_currencies(table).drop("report")


PIVOT_CURRENCY_SQL = f"""
    WITH amounts AS ({sql.DAILY_AMOUNTS}),
    days AS (
        SELECT DISTINCT lesson_date,
               (SELECT list(DISTINCT currency ORDER BY currency) FROM amounts) AS codes
        FROM amounts),
    cells AS (
        SELECT lesson_date, unnest(codes) AS currency,
               CAST(generate_subscripts(codes, 1) AS INTEGER) AS column_no
        FROM days)
    SELECT cells.*, amount FROM cells LEFT JOIN amounts USING (lesson_date, currency)"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per day and currency, with totals in EUR and KRW at the latest rates."""
    inputs = read_tables(spark, data_dir, *_REPORT_INPUTS)
    report = publish_reports(*inputs, scratch_path(spark, "reports"), reports=[DAILY])
    return report.select(*REPORT_COLUMNS)


DAILY_REVENUE_SQL = sql.daily_report()


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily report, then aggregate the output file into Monday-to-Sunday weeks."""
    report_dir = scratch_path(spark, "reports")
    publish_reports(
        *read_tables(spark, data_dir, *_REPORT_INPUTS), report_dir, reports=[DAILY]
    )
    return publish_weekly_from_daily(spark, report_dir).select(*REPORT_COLUMNS)


WEEKLY_REVENUE_SQL = (
    f"SELECT * EXCLUDE (report) FROM ({sql.REPORTS}) WHERE report = 'weekly'"
)


def monthly_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish revenue per calendar month, including only dates on or before ``as_of``."""
    inputs = read_tables(spark, data_dir, *_REPORT_INPUTS)
    report = publish_reports(
        *inputs, scratch_path(spark, "reports"), as_of, reports=[MONTHLY]
    )
    return report.select(*REPORT_COLUMNS)


MONTHLY_REVENUE_SQL = (
    f"SELECT * EXCLUDE (report) FROM ({sql.REPORTS}) WHERE report = 'monthly'"
)


def revenue_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the daily, weekly and monthly reports from the same lessons and rates."""
    inputs = read_tables(spark, data_dir, *_REPORT_INPUTS)
    reports = publish_reports(*inputs, scratch_path(spark, "reports"), as_of)
    return reports.select("report", *REPORT_COLUMNS)


REVENUE_REPORTS_SQL = sql.REPORTS


def totals_v1(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return report totals under the legacy formulas and their shortfall against current totals."""
    return compare_formulas(
        read_amounts(spark, data_dir), read_rates(spark, data_dir), as_of
    )


TOTALS_V1_SQL = f"""
    SELECT report, lesson_date, old.total_eur AS total_eur_v1, old.total_krw AS total_krw_v1,
           {sql.to_money("new.total_eur - old.total_eur")} AS gap_eur,
           {sql.to_money("new.total_krw - old.total_krw")} AS gap_krw
    FROM ({sql.REPORTS}) AS new
    JOIN ({sql.all_reports(sql.daily_report(totals=sql.LEGACY_TOTALS))}) AS old
    USING (report, lesson_date)"""


def report_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish all three reports and check that the output files reconcile to the cent."""
    return reconcile_reports(revenue_reports(spark, data_dir, as_of), as_of)


REPORT_RECONCILIATION_SQL = f"""
    WITH cells AS (
        SELECT *, report = 'daily' AND lesson_date > {sql.TODAY} AS booked FROM ({sql.REPORTS})
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (eur, krw, rub, usd, total_eur, total_krw)))
    SELECT measure,
           {sql.to_money("sum(amount) FILTER (report = 'daily')")} AS daily_sum,
           {sql.to_money("sum(amount) FILTER (report = 'weekly')")} AS weekly_sum,
           {sql.to_money("sum(amount) FILTER (report = 'monthly')")} AS monthly_sum,
           {sql.to_money("sum(amount) FILTER (booked)")} AS future_sum,
           weekly_sum = daily_sum AND monthly_sum + future_sum = daily_sum AS balanced
    FROM cells GROUP BY measure"""


def nightly_sheet_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly sheet job: load the fetches, then publish reports with legacy totals."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    reports = run_nightly_sheet_job(
        sheet_rows, create_scratch_context(spark, data_dir), as_of
    )
    return reports.select("report", *REPORT_COLUMNS)


NIGHTLY_SHEET_REPORTS_SQL = sql.all_reports(
    sql.daily_report(sql.store_after_load(sql.ACCEPTED_FETCHED_ROWS), sql.LEGACY_TOTALS)
)


def nightly_workbook_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly workbook job: load the latest workbook per folder, then publish reports."""
    files = read_table(spark, data_dir, "drop_files")
    reports = run_nightly_workbook_job(
        files, create_scratch_context(spark, data_dir), as_of
    )
    return reports.select("report", *REPORT_COLUMNS)
