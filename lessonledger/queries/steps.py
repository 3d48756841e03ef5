"""Individual load and reporting steps, for tracing how a reported value is derived."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from lessonledger.analytics.report_audit import unpivot_currencies
from lessonledger.functions import dates, money
from lessonledger.operators import rates, revenue, validation
from lessonledger.operators.dedupe import deduplicate_new_rows
from lessonledger.operators.joins import lookup_join
from lessonledger.operators.periods import DAILY, fill_gaps, up_to
from lessonledger.operators.pricing import aggregate_billing, join_students
from lessonledger.plans.loading import load_batches
from lessonledger.plans.reporting import publish_reports
from lessonledger.queries import sql
from lessonledger.queries.common import (
    AS_OF,
    read_amounts,
    read_rates,
    read_uploads,
    create_scratch_store,
)
from lessonledger.queries.intake import VALIDATION_SUMMARY_SQL
from lessonledger.queries.reports import JOIN_STUDENTS_SQL
from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sizing import partitions_for_tables
from lessonledger.sources.reports import read_reports
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.sheets import extract_fetched_rows, drop_header
from lessonledger.sources.tables import read_table, read_tables


def project_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the first four cells of each fetched row, including headers, to the lesson columns."""
    return extract_fetched_rows(read_table(spark, data_dir, "sheet_rows"))


PROJECT_POSITIONAL_SQL = sql.FETCHED_TEXT


def skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lesson rows from all fetches, dropping each fetch's header row."""
    return drop_header(project_positional(spark, data_dir))


SKIP_HEADER_SQL = f"{sql.FETCHED_TEXT} WHERE row_no <> 0"


def parse_dotted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched date, raw and parsed; a null means its fetch would be rejected."""
    raw_date = col("lesson_date")
    return skip_header(spark, data_dir).select(
        "sheet_id",
        "fetched_at",
        "row_no",
        raw_date.alias("raw_date"),
        dates.dotted_date(raw_date).alias("lesson_date"),
    )


PARSE_DOTTED_DATE_SQL = f"""
    SELECT sheet_id, fetched_at, row_no, lesson_date AS raw_date,
           {sql.read_dotted("lesson_date")} AS lesson_date
    FROM ({SKIP_HEADER_SQL})"""


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploads with a missing or unreadable date, and how many each has."""
    return _get_uploads_with_errors(spark, data_dir, "bad_dates")


CHECK_DATES_SQL = (
    f"SELECT upload_id, bad_dates FROM ({VALIDATION_SUMMARY_SQL}) WHERE bad_dates > 0"
)


def check_student_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads with missing or invalid student IDs and the error count for each."""
    return _get_uploads_with_errors(spark, data_dir, "bad_ids")


CHECK_STUDENT_ID_SQL = f"""
    SELECT upload_id, bad_ids FROM ({VALIDATION_SUMMARY_SQL}) WHERE bad_ids > 0"""


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in accepted uploads, failing the job on any invalid date."""
    accepted = (
        read_uploads(spark, data_dir)
        .accepted()
        .select(col("batch_id").alias("upload_id"))
    )
    raw_rows = read_table(spark, data_dir, "upload_rows").select(
        "upload_id", "row_no", "lesson_date"
    )
    accepted_rows = lookup_join(
        raw_rows, accepted, ["upload_id"], "row_no", "left_semi"
    )
    return accepted_rows.withColumn(
        "lesson_date", dates.strict_date(col("lesson_date"))
    )


PARSE_DATE_STRICT_SQL = f"""
    SELECT batch_id AS upload_id, row_no, lesson_date FROM ({sql.ACCEPTED_UPLOADED_ROWS})"""


def project_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four lesson columns from accepted upload rows, as passed to the store."""
    return read_uploads(spark, data_dir).accepted_rows().select(*LESSON_COLUMNS)


PROJECT_NAMED_SQL = (
    f"SELECT {sql.LESSON_KEY_COLUMNS}, student_name FROM ({sql.ACCEPTED_UPLOADED_ROWS})"
)


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored lessons with dates formatted as ``yyyy-MM-dd`` strings for export."""
    lessons = read_table(spark, data_dir, "lesson")
    return lessons.withColumn("lesson_date", dates.iso_date(col("lesson_date")))


FORMAT_ISO_DATE_SQL = """
    SELECT * REPLACE (strftime(lesson_date, '%Y-%m-%d') AS lesson_date) FROM lesson"""


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid new lessons, including those in uploads rejected because of another row."""
    store = create_scratch_store(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    num_partitions = partitions_for_tables(uploads.rows)
    valid_rows = uploads.dealt_over(num_partitions).salvaged_rows()
    new_rows = deduplicate_new_rows(
        valid_rows,
        store.known_keys(),
        validation.ARRIVAL_ORDER,
        partitions=num_partitions,
    )
    return store.append(new_rows)


INSERT_IGNORE_SQL = sql.appended(
    f"""FROM ({sql.UPLOADED_ROWS}) JOIN uploads USING (upload_id)
    WHERE len({sql.MISSING_COLUMNS}) = 0 AND student_id IS NOT NULL AND lesson_date IS NOT NULL""",
    order="created_at, upload_id, row_no",
)


def atomic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV export atomically and return the load log."""
    batches = validation.export_batches(read_table(spark, data_dir, "sheet_exports"))
    result = load_batches(
        batches, create_scratch_store(spark, data_dir), scratch_path(spark, "log")
    )
    return result.verdicts.select(
        col("batch_id").alias("path"),
        *validation.ROW_COUNT_COLUMNS,
        "first_bad_row",
        "verdict",
    )


ATOMIC_LOAD_SQL = f"""
    SELECT path, count(row_no) AS data_rows, data_rows - count(lesson_date) AS bad_dates,
           data_rows - count(student_id) AS bad_ids,
           min(row_no) FILTER (student_id IS NULL OR lesson_date IS NULL) AS first_bad_row,
           CASE WHEN bad_dates > 0 THEN 'bad_date' WHEN bad_ids > 0 THEN 'bad_id' ELSE 'ok' END
               AS verdict
    FROM sheet_exports LEFT JOIN ({sql.EXPORTED_ROWS}) ON batch_id = path GROUP BY path"""


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced lessons with the tutor-entered student name, dropping the price list name."""
    return join_students(*read_tables(spark, data_dir, "lesson", "students")).drop(
        "student_name_y"
    )


DROP_COLUMN_SQL = f"SELECT * EXCLUDE (student_name_y) FROM ({JOIN_STUDENTS_SQL})"


def fx_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates from the latest payload, in units per 1 EUR."""
    snapshot = rates.newest_snapshot(read_table(spark, data_dir, "fx_payloads"))
    entries = explode(rates.filter_valid_rates(col("rates"))).alias("currency", "rate")
    return snapshot.select("payload_id", "fetched_at", entries)


FX_SNAPSHOT_SCAN_SQL = (
    f"SELECT * EXCLUDE (k) FROM ({sql.select_valid_rates(sql.LATEST_PAYLOAD)})"
)


def inverse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD-to-EUR and RUB-to-EUR conversion factors for each usable payload."""
    snapshots = rates.filter_usable_payloads(read_table(spark, data_dir, "fx_payloads"))
    factors = rates.conversion_factors(snapshots)
    return factors.select("payload_id", "fetched_at", "usd_to_eur", "rub_to_eur")


INVERSE_RATE_SQL = f"""
    SELECT payload_id, fetched_at, 1 / u AS usd_to_eur, 1 / r AS rub_to_eur
    FROM ({sql.VALIDATED_PAYLOADS}) WHERE status = 'ok'"""

_TO_EUR = "(1 / CASE currency WHEN 'EUR' THEN 1 WHEN 'KRW' THEN k WHEN 'RUB' THEN r ELSE u END)"
_TO_KRW = f"if(currency = 'KRW', 1, {_TO_EUR} * k)"


def attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest EUR and KRW conversion factors to daily amounts in the report currencies."""
    latest_rates = read_rates(spark, data_dir)
    return _filter_report_currencies(read_amounts(spark, data_dir)).withColumns(
        {
            "to_eur": _lookup_conversion_factor(latest_rates, "EUR"),
            "to_krw": _lookup_conversion_factor(latest_rates, "KRW"),
        }
    )


ATTACH_RATES_SQL = f"""
    SELECT lesson_date, currency, lessons, amount, {_TO_EUR} AS to_eur, {_TO_KRW} AS to_krw
    FROM (SELECT *, {sql.LATEST_RATES} FROM ({sql.DAILY_AMOUNTS})) WHERE {sql.IS_REPORT_CURRENCY}"""


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fees in the report currencies to EUR and KRW, rounded to cents like report totals."""
    latest_rates = read_rates(spark, data_dir)
    fee = col("fee").cast("double")
    return _filter_report_currencies(read_table(spark, data_dir, "students")).select(
        "student_id",
        "fee",
        "currency",
        money.round_money(fee * _lookup_conversion_factor(latest_rates, "EUR")).alias(
            "fee_eur"
        ),
        money.round_money(fee * _lookup_conversion_factor(latest_rates, "KRW")).alias(
            "fee_krw"
        ),
    )


ROUND_MONEY_SQL = f"""
    SELECT student_id, fee, currency, {sql.round_to_cents(f"fee::DOUBLE * {_TO_EUR}")} AS fee_eur,
           {sql.round_to_cents(f"fee::DOUBLE * {_TO_KRW}")} AS fee_krw
    FROM (SELECT *, {sql.LATEST_RATES} FROM students) WHERE {sql.IS_REPORT_CURRENCY}"""


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sums used in the totals, with 0 for currencies with no lessons that day."""
    return revenue.pivot_currencies(read_amounts(spark, data_dir)).fillna(0)


FILL_ZERO_SQL = f"""
    SELECT lesson_date, {sql.to_money("COLUMNS('^(eur|krw|rub|usd)$')")} FROM ({sql.daily_report()})"""


def total_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily EUR total and its per-currency components."""
    return _compute_daily_revenue(spark, data_dir).select(
        "lesson_date", "usd", "rub", "eur", "total_eur"
    )


TOTAL_EUR_SQL = (
    f"SELECT lesson_date, usd, rub, eur, total_eur FROM ({sql.daily_report()})"
)


def total_krw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KRW total and its per-currency components."""
    return _compute_daily_revenue(spark, data_dir).select(
        "lesson_date", "krw", "usd", "rub", "eur", "total_krw"
    )


TOTAL_KRW_SQL = (
    f"SELECT lesson_date, krw, usd, rub, eur, total_krw FROM ({sql.daily_report()})"
)


def filter_as_of(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the daily revenue used by the monthly report, excluding bookings after ``as_of``."""
    return up_to(_compute_daily_revenue(spark, data_dir), as_of)


FILTER_AS_OF_SQL = (
    f"SELECT * FROM ({sql.daily_report()}) WHERE lesson_date <= {sql.TODAY}"
)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue sorted by date, without publishing it."""
    return _compute_daily_revenue(spark, data_dir).orderBy("lesson_date")


ORDER_REPORT_SQL = f"{sql.daily_report()} ORDER BY lesson_date"


def fill_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous weekly series per currency, zero-filling weeks with no lessons."""
    week_end = dates.week_end(col("lesson_date")).alias("week_end")
    weekly_amounts = aggregate_billing(read_amounts(spark, data_dir), week_end)
    return fill_gaps(weekly_amounts, ["currency"], "week_end", dates.week_end)


FILL_PERIOD_GAPS_SQL = f"""
    WITH amounts AS ({sql.DAILY_AMOUNTS}),
    days AS (
        SELECT currency, {sql.date_series("min(lesson_date)", "max(lesson_date)")} AS lesson_date
        FROM amounts GROUP BY currency)
    SELECT currency, {sql.WEEK_END} AS week_end, coalesce(sum(lessons), 0)::BIGINT AS lessons,
           {sql.to_money("sum(amount)")} AS amount
    FROM days LEFT JOIN amounts USING (currency, lesson_date) GROUP BY 1, 2"""


def csv_sink(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the three report files and return all non-zero currency amounts in long format."""
    inputs = read_tables(spark, data_dir, "lesson", "students", "fx_payloads")
    reports = publish_reports(*inputs, scratch_path(spark, "reports"), as_of)
    return unpivot_currencies(reports).filter(col("amount") != 0).drop("column_no")


CSV_SINK_SQL = f"""
    SELECT report, period_end AS lesson_date, currency, {sql.to_money("sum(fee)")} AS amount FROM (
        SELECT currency, fee, lesson_date > {sql.TODAY} AS booked,
               unnest(['daily', 'weekly', 'monthly']) AS report,
               unnest([lesson_date, {sql.WEEK_END}, last_day(lesson_date)]) AS period_end
        FROM ({sql.join_price_list()}))
    WHERE NOT (booked AND report = 'monthly') GROUP BY ALL HAVING amount <> 0"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back a daily report, inferring columns from its header, and unpivot non-null amounts."""
    inputs = read_tables(spark, data_dir, "lesson", "students", "fx_payloads")
    report_dir = scratch_path(spark, "reports")
    publish_reports(*inputs, report_dir, reports=[DAILY])
    amounts = unpivot_currencies(read_reports(spark, report_dir, [DAILY]))
    return amounts.dropna(subset="amount").select("lesson_date", "currency", "amount")


CSV_SCAN_SQL = f"SELECT lesson_date, currency, amount FROM ({sql.DAILY_AMOUNTS})"


def _get_uploads_with_errors(
    spark: SparkSession, data_dir: str, faults: str
) -> DataFrame:
    results = read_uploads(spark, data_dir).verdicts
    return results.filter(col(faults) > 0).select(
        col("batch_id").alias("upload_id"), faults
    )


def _compute_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lessons, students = read_tables(spark, data_dir, "lesson", "students")
    return revenue.compute_daily_revenue(lessons, students, read_rates(spark, data_dir))


def _filter_report_currencies(df: DataFrame) -> DataFrame:
    return df.filter(col("currency").isin(*rates.REPORT_CURRENCIES))


def _lookup_conversion_factor(
    latest_rates: dict[str, float], target_currency: str
) -> Column:
    codes = list(rates.REPORT_CURRENCIES)
    factors = [
        rates.get_conversion_factor(latest_rates, code, target_currency)
        for code in codes
    ]
    return map_from_arrays(lit(codes), lit(factors))[col("currency")]
