"""Data quality audits for sheet and price list issues that the reports do not flag."""

from pyspark.sql import DataFrame, SparkSession

from lessonledger.analytics import load_audit, price_audit, sheet_history
from lessonledger.analytics.identity import resolve_student_identities
from lessonledger.queries import sql
from lessonledger.queries.common import read_amounts, read_fetches, read_rates
from lessonledger.queries.intake import SHEET_FETCH_VERDICTS_SQL
from lessonledger.sources.tables import read_table, read_tables


def sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lessons added, removed or renamed between consecutive fetches of each sheet."""
    return sheet_history.detect_sheet_changes(read_fetches(spark, data_dir))


SHEET_CHANGES_SQL = f"""
    WITH fetches AS (
        SELECT sheet_id, fetched_at,
               lag(fetched_at) OVER (PARTITION BY sheet_id ORDER BY fetched_at) AS previous_at
        FROM ({SHEET_FETCH_VERDICTS_SQL}) WHERE accepted QUALIFY previous_at IS NOT NULL),
    entries AS (
        SELECT batch_id, arrived_at, {sql.LESSON_KEY_COLUMNS}, arg_min(student_name, row_no) AS name
        FROM ({sql.ACCEPTED_FETCHED_ROWS}) GROUP BY ALL),
    old AS (
        SELECT sheet_id, fetched_at, {sql.LESSON_KEY_COLUMNS}, name AS old_name
        FROM fetches JOIN entries ON batch_id = sheet_id AND arrived_at = previous_at),
    new AS (
        SELECT sheet_id, fetched_at, {sql.LESSON_KEY_COLUMNS}, name AS new_name
        FROM fetches JOIN entries ON batch_id = sheet_id AND arrived_at = fetched_at)
    SELECT sheet_id, fetched_at, {sql.LESSON_KEY_COLUMNS},
           CASE WHEN old_name IS NULL THEN 'added'
                WHEN new_name IS NULL THEN 'removed'
                ELSE 'renamed' END AS change,
           old_name, new_name
    FROM old FULL JOIN new USING (sheet_id, fetched_at, {sql.LESSON_KEY_COLUMNS})
    WHERE old_name IS DISTINCT FROM new_name"""


def withdrawn_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lessons that tutors deleted from their sheets; deletes do not propagate to the store."""
    stored_lessons = read_table(spark, data_dir, "lesson")
    return sheet_history.find_withdrawn_lessons(
        read_fetches(spark, data_dir), stored_lessons
    )


WITHDRAWN_LESSONS_SQL = f"""
    WITH latest AS (
        SELECT sheet_id AS batch_id, max(fetched_at) AS latest_at
        FROM ({SHEET_FETCH_VERDICTS_SQL}) WHERE accepted GROUP BY ALL),
    gone AS (
        SELECT {sql.LESSON_KEY_COLUMNS}, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
        FROM ({sql.ACCEPTED_FETCHED_ROWS}) JOIN latest USING (batch_id)
        GROUP BY ALL HAVING bool_and(arrived_at < latest_at))
    SELECT *, (SELECT count(*) FROM lesson WHERE {sql.lesson_key_condition("lesson", "gone")}) AS stored_rows
    FROM gone"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet name corrections that are ignored because loads keep each lesson's first row."""
    stored_lessons = read_table(spark, data_dir, "lesson")
    return sheet_history.find_ignored_corrections(
        read_fetches(spark, data_dir), stored_lessons
    )


IGNORED_CORRECTIONS_SQL = f"""
    WITH latest AS (
        SELECT {sql.LESSON_KEY_COLUMNS}, student_name AS latest_name, batch_id, arrived_at
        FROM ({sql.ACCEPTED_FETCHED_ROWS})
        QUALIFY row_number() OVER (
            PARTITION BY {sql.LESSON_KEY_COLUMNS} ORDER BY arrived_at DESC, batch_id DESC, row_no DESC) = 1)
    SELECT {sql.LESSON_KEY_COLUMNS}, min(student_name) AS kept_name, latest_name,
           batch_id AS sheet_id, arrived_at AS fetched_at
    FROM latest JOIN ({sql.store_after_load(sql.ACCEPTED_FETCHED_ROWS)}) USING ({sql.LESSON_KEY_COLUMNS})
    WHERE latest_name <> '' GROUP BY ALL HAVING count(*) FILTER (student_name = latest_name) = 0"""


def blocked_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid lessons that are not loaded because another row on their sheet is invalid."""
    stored_lessons = read_table(spark, data_dir, "lesson")
    blocked = load_audit.find_blocked_lessons(
        read_fetches(spark, data_dir), stored_lessons
    )
    return blocked.withColumnsRenamed(
        {"arrived_at": "fetched_at", "batch_id": "sheet_id"}
    )


BLOCKED_LESSONS_SQL = f"""
    SELECT {sql.LESSON_KEY_COLUMNS}, min(fetched_at) OVER (PARTITION BY {sql.LESSON_KEY_COLUMNS}) AS waiting_since,
           fetched_at, sheet_id, first_bad_row
    FROM ({sql.FETCHED_ROWS})
    ANTI JOIN ({sql.store_after_load(sql.ACCEPTED_FETCHED_ROWS)}) USING ({sql.LESSON_KEY_COLUMNS})
    JOIN ({SHEET_FETCH_VERDICTS_SQL}) ON batch_id = sheet_id AND arrived_at = fetched_at
    WHERE student_id IS NOT NULL AND lesson_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {sql.LESSON_KEY_COLUMNS} ORDER BY fetched_at DESC, sheet_id DESC) = 1"""


def double_billed_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored lessons, ignoring case and whitespace in the lesson type."""
    return price_audit.find_double_billed_lessons(
        *read_tables(spark, data_dir, "lesson", "students")
    )


DOUBLE_BILLED_LESSONS_SQL = rf"""
    SELECT student_id, lesson_date, plain_type, copies, currency,
           if(currency IS NULL, NULL, {sql.to_money("sum(fee) * (copies - 1)")}) AS overcharge
    FROM (
        SELECT student_id, lesson_date,
               lower(regexp_replace(coalesce(lesson_type, ''), '[ \t\r\n]', '', 'g'))
                   AS plain_type,
               count(*) AS copies
        FROM lesson GROUP BY ALL HAVING copies > 1)
    LEFT JOIN (FROM students WHERE currency IS NOT NULL) USING (student_id)
    GROUP BY 1, 2, 3, 4, 5"""


def currency_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for currency codes that have no exchange rate, with the revenue affected."""
    amounts = read_amounts(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return price_audit.suggest_currency_code_fixes(amounts, rates)


CURRENCY_CODE_REPAIRS_SQL = f"""
    WITH quotes AS ({sql.select_valid_rates(sql.LATEST_PAYLOAD)}),
    odd AS (
        SELECT currency, count(*) AS lessons, {sql.to_money("sum(fee)")} AS amount,
               upper(trim(currency, ' ')) AS tidy
        FROM ({sql.join_price_list()}) ANTI JOIN quotes USING (currency) GROUP BY currency)
    SELECT odd.currency, quotes.currency AS likely_currency, lessons, amount,
           {sql.round_to_cents("amount / rate")} AS amount_eur
    FROM odd LEFT JOIN quotes ON quotes.currency = CASE tidy
        WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '₩' THEN 'KRW' WHEN '₽' THEN 'RUB'
        WHEN '£' THEN 'GBP' WHEN 'RUR' THEN 'RUB' ELSE tidy END"""


def orphan_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student IDs whose lessons generate no revenue because they have no price list entry."""
    return price_audit.find_orphan_lessons(
        *read_tables(spark, data_dir, "lesson", "students")
    )


ORPHAN_LESSONS_SQL = """
    SELECT student_id, count(*) AS lessons, min(lesson_date) AS first_date,
           max(lesson_date) AS last_date,
           first(student_name ORDER BY uses DESC, student_name)
               FILTER (student_name <> '') AS likely_name
    FROM (
        SELECT *, count(*) OVER (PARTITION BY student_id, student_name) AS uses
        FROM lesson ANTI JOIN students USING (student_id))
    GROUP BY student_id"""


def duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate students in the price list and count the resulting extra lesson charges."""
    return price_audit.find_duplicate_students(
        *read_tables(spark, data_dir, "students", "lesson")
    )


DUPLICATE_STUDENTS_SQL = """
    SELECT *, lessons * (listings - 1) AS surplus_lessons FROM (
        SELECT student_id, count(*) AS listings, count(DISTINCT (fee, currency)) AS prices,
               (SELECT count(*) FROM lesson WHERE student_id = students.student_id) AS lessons
        FROM students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1)"""


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lessons included in and excluded from revenue totals, by month and reason."""
    return price_audit.compute_revenue_leakage(
        *read_tables(spark, data_dir, "lesson", "students")
    )


REVENUE_LEAKAGE_SQL = f"""
    SELECT *, lessons / sum(lessons) OVER (PARTITION BY month_end) AS share FROM (
        SELECT last_day(lesson_date) AS month_end,
               CASE WHEN students.student_id IS NULL THEN 'no_student'
                    WHEN currency IS NULL THEN 'no_currency'
                    WHEN NOT {sql.IS_REPORT_CURRENCY} THEN 'other_currency'
                    WHEN fee IS NULL THEN 'no_fee'
                    ELSE 'counted' END AS outcome,
               count(*) AS lessons, count(DISTINCT lesson.student_id) AS students
        FROM lesson LEFT JOIN students ON lesson.student_id = students.student_id GROUP BY ALL)"""


def student_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student names on lessons that do not match the price list.

    Each is classified as a spelling variant or a different name, which may indicate a wrong ID.
    """
    return price_audit.find_name_mismatches(
        *read_tables(spark, data_dir, "lesson", "students")
    )


STUDENT_NAME_MISMATCHES_SQL = f"""
    WITH written AS (
        SELECT student_id, student_name, {sql.NORMALIZED_NAME} AS plain, count(*) AS lessons
        FROM lesson WHERE plain <> '' GROUP BY ALL),
    listed AS (SELECT *, {sql.NORMALIZED_NAME} AS plain FROM students WHERE plain <> '')
    SELECT student_id, written.student_name,
           if(bool_or(written.plain = listed.plain), 'spelling', 'different') AS kind, lessons
    FROM written JOIN listed USING (student_id)
    GROUP BY ALL HAVING bool_and(written.student_name <> listed.student_name)"""


def student_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student IDs that may be the same person, linking them transitively by shared names."""
    return resolve_student_identities(
        *read_tables(spark, data_dir, "students", "lesson")
    )


STUDENT_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE names AS (
        SELECT DISTINCT student_id, {sql.NORMALIZED_NAME} AS name FROM (
            SELECT student_id, student_name FROM students
            UNION SELECT student_id, student_name FROM lesson)
        WHERE student_id IS NOT NULL),
    links AS (
        SELECT student_id AS a, min(student_id) OVER (PARTITION BY name) AS b
        FROM names WHERE name <> ''),
    reached (student_id, origin) AS (
        SELECT student_id, student_id FROM names
        UNION
        SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links)
        ON a = student_id WHERE origin < b)
    SELECT student_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM reached GROUP BY student_id"""
