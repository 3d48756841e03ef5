"""Reconciliation and audit checks for generated reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
)

from lessonledger.functions.dates import date_or_today
from lessonledger.functions.money import MONEY_TYPE, currency_code, sum_money
from lessonledger.functions.text import string_array_literal
from lessonledger.operators.periods import DAILY, REPORTS, roll_up
from lessonledger.operators.rates import Rates
from lessonledger.operators.revenue import (
    LEGACY_TOTAL_FORMULAS,
    pivot_currencies,
    total,
)
from lessonledger.sources.reports import get_currency_columns, get_measure_columns


def reconcile_reports(reports: DataFrame, as_of: date | None = None) -> DataFrame:
    """Check that the daily sum equals both the weekly sum and the monthly sum plus future bookings.

    Returns one row per measure column, even when the reports are empty.
    """
    report = col("report")
    conditions = {name: report == name for name in REPORTS}
    conditions["future"] = (report == DAILY) & (
        col("lesson_date") > date_or_today(as_of)
    )

    def build_measure_sums(measure: str) -> Column:
        sums = [
            sum_money(when(condition, col(measure))).alias(f"{label}_sum")
            for label, condition in conditions.items()
        ]
        return struct(lit(measure).alias("measure"), *sums)

    daily_sum = col("daily_sum")
    is_balanced = (col("weekly_sum") == daily_sum) & (
        col("monthly_sum") + col("future_sum") == daily_sum
    )
    return (
        reports.agg(
            array(*map(build_measure_sums, get_measure_columns(reports))).alias("sums")
        )
        .select(inline("sums"))
        .withColumn("balanced", is_balanced)
    )


def compare_formulas(
    amounts: DataFrame, rates: Rates, as_of: date | None = None
) -> DataFrame:
    """Return legacy-formula totals for all three reports and their difference from current totals."""
    legacy_eur, legacy_krw = (
        total(rates, target, LEGACY_TOTAL_FORMULAS) for target in ("EUR", "KRW")
    )
    daily = pivot_currencies(amounts).select(
        "lesson_date",
        legacy_eur.alias("total_eur_v1"),
        legacy_krw.alias("total_krw_v1"),
        (total(rates, "EUR") - legacy_eur).cast(MONEY_TYPE).alias("gap_eur"),
        (total(rates, "KRW") - legacy_krw).cast(MONEY_TYPE).alias("gap_krw"),
    )
    return roll_up(daily, as_of=as_of)


def unpivot_currencies(report: DataFrame) -> DataFrame:
    """Unpivot a report's currency columns, keeping nulls and each column's 1-based position."""
    columns = get_currency_columns(report)
    codes = string_array_literal(map(currency_code, columns))
    amount_by_code = map_from_arrays(
        codes, array(*columns).cast(f"array<{MONEY_TYPE}>")
    )
    return report.select(
        "report",
        "lesson_date",
        posexplode(amount_by_code).alias("place", "currency", "amount"),
    ).select(
        "report",
        "lesson_date",
        "currency",
        (col("place") + 1).alias("column_no"),
        "amount",
    )
