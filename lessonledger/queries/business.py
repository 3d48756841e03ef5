"""Business queries: revenue by student, lesson type and period, plus activity and retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lessonledger.analytics import attendance, billing, trends, tutors
from lessonledger.operators.revenue import compute_daily_revenue
from lessonledger.plans.reporting import publish_statements
from lessonledger.queries import sql
from lessonledger.queries.common import AS_OF, read_amounts, read_fetches, read_rates
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.tables import read_table, read_tables


def _last_closed_month_end(as_of: date) -> date:
    return as_of.replace(day=1) - timedelta(days=1)


_CLOSED = f"DATE '{_last_closed_month_end(AS_OF)}'"


def student_monthly_statements(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish monthly statements with each student's lesson count, lesson dates and amount due."""
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    return publish_statements(lessons, students, scratch_path(spark, "tables"), as_of)


STUDENT_MONTHLY_STATEMENTS_SQL = f"""
    SELECT student_id, last_day(lesson_date) AS month_end, currency, count(*) AS lessons,
           count(*) - count(fee) AS unpriced_lessons, {sql.to_money("sum(fee)")} AS amount,
           list(DISTINCT lesson_date ORDER BY lesson_date) AS lesson_days
    FROM ({sql.join_price_list()}) WHERE lesson_date <= {sql.TODAY} GROUP BY ALL"""


def revenue_by_lesson_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by currency, year and lesson type, with rollup subtotals."""
    return billing.aggregate_revenue_by_lesson_type(
        *read_tables(spark, data_dir, "lesson", "students")
    )


REVENUE_BY_LESSON_TYPE_SQL = f"""
    SELECT CASE grouping(lesson_year, lesson_type)
               WHEN 0 THEN 'type' WHEN 1 THEN 'year' ELSE 'currency' END AS level,
           currency, lesson_year, lesson_type, count(*) AS lessons,
           count(DISTINCT student_id) AS students, {sql.to_money("sum(fee)")} AS amount
    FROM (SELECT *, CAST(year(lesson_date) AS INTEGER) AS lesson_year FROM ({sql.join_price_list()}))
    GROUP BY currency, ROLLUP (lesson_year, lesson_type)"""


def top_students_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten students per month, ranked by revenue in KRW."""
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    return billing.rank_top_students(
        lessons, students, read_rates(spark, data_dir), as_of
    )


TOP_STUDENTS_BY_MONTH_SQL = f"""
    WITH sums AS (
        SELECT last_day(lesson_date) AS month_end, student_id, count(*) AS lessons,
               {sql.CURRENCY_SUMS}
        FROM ({sql.join_price_list()}) WHERE lesson_date <= {sql.TODAY} AND {sql.IS_REPORT_CURRENCY} GROUP BY ALL)
    SELECT month_end,
           CAST(row_number() OVER (PARTITION BY month_end ORDER BY total_krw DESC, student_id)
                AS INTEGER) AS place,
           student_id, lessons, total_krw
    FROM (SELECT *, {sql.CURRENT_TOTALS} FROM (SELECT *, {sql.LATEST_RATES} FROM sums))
    QUALIFY place <= 10"""


def booked_future_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute revenue booked for future weeks, which the monthly report excludes."""
    return billing.compute_booked_revenue(
        *read_tables(spark, data_dir, "lesson", "students"), as_of
    )


BOOKED_FUTURE_REVENUE_SQL = f"""
    SELECT *,
           {sql.to_money("sum(amount) OVER (PARTITION BY currency ORDER BY week_end)")}
               AS amount_to_date
    FROM (
        SELECT {sql.WEEK_END} AS week_end, currency, count(*) AS lessons,
               count(DISTINCT student_id) AS students, {sql.to_money("sum(fee)")} AS amount
        FROM ({sql.join_price_list()}) WHERE lesson_date > {sql.TODAY} GROUP BY ALL)"""


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lesson fee quantiles per month and currency."""
    return billing.estimate_fee_quantiles(
        *read_tables(spark, data_dir, "lesson", "students")
    )


def revenue_running_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute month-to-date, year-to-date and rolling 28-day revenue in KRW.

    The 28-day total from 52 weeks earlier is included for year-over-year comparison.
    """
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    daily_revenue = compute_daily_revenue(
        lessons, students, read_rates(spark, data_dir)
    )
    total_columns = (
        "month_to_date",
        "year_to_date",
        "last_28_days",
        "year_ago_28_days",
    )
    return (
        trends.compute_running_totals(daily_revenue, as_of)
        .filter(col("currency") == "KRW")
        .drop("currency")
        .withColumnsRenamed(
            {"amount": "total_krw"} | {name: f"{name}_krw" for name in total_columns}
        )
    )


REVENUE_RUNNING_TOTALS_SQL = f"""
    WITH daily AS ({sql.daily_report()}),
    sums AS (
        SELECT lesson_date, {sql.to_money("total_krw")} AS total_krw,
               {sql.to_money("sum(total_krw) OVER this_month")} AS month_to_date_krw,
               {sql.to_money("sum(total_krw) OVER this_year")} AS year_to_date_krw,
               {sql.to_money("sum(total_krw) OVER four_weeks")} AS last_28_days_krw
        FROM (SELECT {sql.date_series("min(lesson_date)", sql.TODAY)} AS lesson_date FROM daily)
        LEFT JOIN daily USING (lesson_date)
        WINDOW this_month AS (PARTITION BY last_day(lesson_date) ORDER BY lesson_date),
               this_year AS (PARTITION BY year(lesson_date) ORDER BY lesson_date),
               four_weeks AS (ORDER BY lesson_date ROWS 27 PRECEDING))
    SELECT now.*, past.last_28_days_krw AS year_ago_28_days_krw
    FROM sums AS now LEFT JOIN sums AS past ON past.lesson_date = now.lesson_date - 364"""


def unusual_revenue_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag days with anomalous revenue for their weekday, a sign of missing or duplicate loads."""
    return trends.detect_revenue_anomalies(read_amounts(spark, data_dir), as_of)


UNUSUAL_REVENUE_DAYS_SQL = f"""
    WITH amounts AS (SELECT * FROM ({sql.DAILY_AMOUNTS}) WHERE {sql.IS_REPORT_CURRENCY}),
    judged AS (
        SELECT currency, {sql.date_series("min(lesson_date) + 49", sql.TODAY)} AS day
        FROM amounts GROUP BY currency),
    compared AS (
        SELECT day AS lesson_date, looks.currency,
               {sql.to_money("max(amounts.amount) FILTER (back = 0)")} AS amount,
               {sql.to_money("quantile_disc(coalesce(amounts.amount, 0), 0.5) FILTER (back > 0)")}
                   AS usual_amount
        FROM (SELECT *, unnest([0, 7, 14, 21, 28, 35, 42, 49]) AS back FROM judged) AS looks
        LEFT JOIN amounts ON amounts.currency = looks.currency AND amounts.lesson_date = day - back
        GROUP BY 1, 2)
    SELECT *, if(amount < usual_amount, 'low', 'high') AS direction FROM compared
    WHERE usual_amount > 0 AND amount NOT BETWEEN usual_amount * 0.5 AND usual_amount * 1.5"""


def monthly_revenue_movements(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split each closed month's revenue change by new, returning, continuing and lost students."""
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    return trends.compute_revenue_bridge(
        lessons, students, _last_closed_month_end(as_of)
    )


MONTHLY_REVENUE_MOVEMENTS_SQL = f"""
    WITH active AS (
        SELECT student_id, currency, last_day(lesson_date) AS month_end,
               coalesce(sum(fee), 0) AS this,
               month_end = min(month_end) OVER (PARTITION BY student_id, currency) AS is_first
        FROM ({sql.join_price_list()}) WHERE lesson_date <= {_CLOSED} GROUP BY 1, 2, 3),
    carried AS (
        SELECT student_id, currency, last_day(month_end + 1) AS month_end, this AS prior
        FROM active),
    months AS (
        SELECT DISTINCT currency, last_day(day) AS month_end FROM (
            SELECT currency, {sql.date_series("min(month_end)", _CLOSED)} AS day
            FROM active GROUP BY currency))
    SELECT currency, month_end, {sql.to_money("sum(prior)")} AS opening,
           {sql.to_money("sum(this) FILTER (is_first)")} AS from_new,
           {sql.to_money("sum(this) FILTER (prior IS NULL AND NOT is_first)")} AS from_returning,
           {sql.to_money("sum(this - prior)")} AS from_continuing,
           {sql.to_money("sum(prior) FILTER (this IS NULL)")} AS lost,
           {sql.to_money("sum(this)")} AS closing
    FROM months LEFT JOIN (FROM active FULL JOIN carried USING (student_id, currency, month_end))
    USING (currency, month_end) GROUP BY ALL"""


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute student retention over closed months, with cohorts defined by first lesson month."""
    lessons = read_table(spark, data_dir, "lesson")
    return attendance.compute_cohort_retention(lessons, _last_closed_month_end(as_of))


COHORT_RETENTION_SQL = f"""
    WITH taught AS (
        SELECT student_id,
               last_day(min(lesson_date) OVER (PARTITION BY student_id)) AS cohort_month,
               date_diff('month', cohort_month, lesson_date) AS months_since
        FROM lesson WHERE lesson_date <= {_CLOSED}),
    months AS (
        SELECT cohort_month, count(DISTINCT student_id) AS cohort_size,
               unnest(generate_series(0, date_diff('month', cohort_month, {_CLOSED})))
                   AS months_since
        FROM taught GROUP BY cohort_month)
    SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size,
           count(DISTINCT student_id) AS active_students, count(student_id) AS lessons,
           active_students / cohort_size AS retention
    FROM months LEFT JOIN taught USING (cohort_month, months_since) GROUP BY 1, 2, 3"""


def inactive_students(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find students on the price list with no lessons in the last four weeks and none booked."""
    return attendance.find_inactive_students(
        *read_tables(spark, data_dir, "students", "lesson"), as_of
    )


INACTIVE_STUDENTS_SQL = f"""
    SELECT student_id, count(lesson_date) AS lessons, max(lesson_date) AS last_date,
           CAST({sql.TODAY} - last_date AS INTEGER) AS idle_days
    FROM (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL)
    LEFT JOIN lesson USING (student_id)
    GROUP BY student_id HAVING count(*) FILTER (lesson_date > {sql.TODAY} - 28) = 0"""


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active students per day, week and month."""
    return attendance.estimate_active_students(read_table(spark, data_dir, "lesson"))


def tutor_revenue(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute monthly revenue per tutor, attributing each lesson to its earliest source sheet."""
    stored_lessons, students = read_tables(spark, data_dir, "lesson", "students")
    return tutors.compute_tutor_revenue(
        read_fetches(spark, data_dir), stored_lessons, students, as_of
    )


TUTOR_REVENUE_SQL = f"""
    WITH origins AS (
        SELECT {sql.LESSON_KEY_COLUMNS}, first(batch_id ORDER BY arrived_at, batch_id) AS sheet_id,
               count(DISTINCT batch_id) AS sheets
        FROM ({sql.ACCEPTED_FETCHED_ROWS}) GROUP BY ALL)
    SELECT sheet_id, last_day(lesson_date) AS month_end, currency, count(*) AS lessons,
           count(*) FILTER (sheets > 1) AS shared_lessons, {sql.to_money("sum(fee)")} AS amount
    FROM ({sql.join_price_list(sql.store_after_load(sql.ACCEPTED_FETCHED_ROWS))})
    LEFT JOIN origins USING ({sql.LESSON_KEY_COLUMNS}) WHERE lesson_date <= {sql.TODAY} GROUP BY ALL"""
