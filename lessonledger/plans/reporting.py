"""Publish reports and tables. Each job returns its output, read back from the written files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lessonledger.analytics.billing import build_monthly_statements
from lessonledger.operators.periods import DAILY, REPORTS, WEEKLY, roll_up
from lessonledger.operators.pricing import compute_daily_amounts
from lessonledger.operators.rates import (
    REPORT_CURRENCIES,
    Rates,
    newest_rates,
    build_rate_history,
)
from lessonledger.operators.revenue import (
    CURRENT_TOTAL_FORMULAS,
    Formulas,
    find_currencies,
    pivot_currencies,
    with_totals,
)
from lessonledger.sources.reports import (
    get_measure_columns,
    read_reports,
    write_reports,
)
from lessonledger.sources.scratch import materialize

CURRENCY_TABLE = "currencies"


def publish_reports(
    lessons: DataFrame,
    students: DataFrame,
    payloads: DataFrame,
    report_dir: str,
    as_of: date | None = None,
    formulas: Formulas = CURRENT_TOTAL_FORMULAS,
    reports: Sequence[str] = REPORTS,
) -> DataFrame:
    """Overwrite the daily, weekly and monthly reports, converting all history at the latest rates.

    Rates are validated first, so an unusable payload leaves the existing reports intact. Lessons
    are scanned once and all reports derive from that result. Every currency in the data gets a
    column. The monthly report includes dates up to ``as_of`` (default: today).
    """
    rates = get_required_rates(payloads, formulas)
    amounts = materialize(compute_daily_amounts(lessons, students), "daily-amounts")
    return publish_amounts(amounts, rates, report_dir, as_of, formulas, reports)


def get_required_rates(payloads: DataFrame, formulas: Formulas) -> dict[str, float]:
    """Return the latest rates, which must cover every currency in ``formulas``."""
    return newest_rates(payloads, also=set(formulas).union(*formulas.values()))


def publish_amounts(
    amounts: DataFrame,
    rates: Rates,
    report_dir: str,
    as_of: date | None = None,
    formulas: Formulas = CURRENT_TOTAL_FORMULAS,
    reports: Sequence[str] = REPORTS,
) -> DataFrame:
    """Publish reports from materialized daily amounts and ``rates``; see :func:`publish_reports`."""
    currencies = sorted(
        set(REPORT_CURRENCIES).union(find_currencies(amounts), *formulas.values())
    )
    daily = with_totals(pivot_currencies(amounts, currencies), rates, formulas)
    return _write_and_read_reports(roll_up(daily, reports, as_of), report_dir, reports)


def publish_weekly_from_daily(spark: SparkSession, report_dir: str) -> DataFrame:
    """Overwrite the weekly report with a rollup of the daily report, without scanning lessons."""
    daily = read_reports(spark, report_dir, [DAILY]).drop("report")
    return _write_and_read_reports(roll_up(daily, [WEEKLY]), report_dir, [WEEKLY])


def publish_currency_table(
    lessons: DataFrame, students: DataFrame, report_dir: str
) -> DataFrame:
    """Overwrite the table of unconverted daily fees, with one column per currency in the data."""
    amounts = materialize(compute_daily_amounts(lessons, students), "daily-amounts")
    pivoted_df = pivot_currencies(amounts, find_currencies(amounts))
    return _write_and_read_reports(
        pivoted_df.withColumn("report", lit(CURRENCY_TABLE)),
        report_dir,
        [CURRENCY_TABLE],
    )


def publish_statements(
    lessons: DataFrame, students: DataFrame, table_dir: str, as_of: date | None = None
) -> DataFrame:
    """Overwrite the ``statements`` table with each student's monthly statements up to ``as_of``."""
    return _replace_table(
        build_monthly_statements(lessons, students, as_of), table_dir, "statements"
    )


def publish_rate_history(payloads: DataFrame, table_dir: str) -> DataFrame:
    """Replace the table ``rate-history`` by the rates of all usable payloads."""
    return _replace_table(build_rate_history(payloads), table_dir, "rate-history")


def _replace_table(df: DataFrame, table_dir: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{table_dir}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{table_dir}/{name}")


def _write_and_read_reports(
    reports: DataFrame, report_dir: str, names: Sequence[str]
) -> DataFrame:
    write_reports(reports, report_dir, names)
    return read_reports(
        reports.sparkSession, report_dir, names, get_measure_columns(reports)
    )
