"""Build the daily revenue table, with one column per currency and totals in EUR and KRW."""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    map_from_entries,
    struct,
    transform,
    when,
)

from lessonledger.functions.money import currency_column, zero_if_null, round_money
from lessonledger.functions.text import string_array_literal
from lessonledger.operators.pricing import compute_daily_amounts
from lessonledger.operators.rates import REPORT_CURRENCIES, Rates, get_conversion_factor

Formulas = Mapping[str, Sequence[str]]

# Maps each total's target currency to its source currencies, in summation order.
# Business rule: the EUR total excludes KRW fees. The legacy formulas also exclude EUR fees.
CURRENT_TOTAL_FORMULAS: Formulas = {
    "EUR": ("USD", "RUB", "EUR"),
    "KRW": ("KRW", "USD", "RUB", "EUR"),
}
LEGACY_TOTAL_FORMULAS: Formulas = {"EUR": ("USD", "RUB"), "KRW": ("KRW", "USD", "RUB")}


def find_currencies(amounts: DataFrame) -> list[str]:
    """The currency codes that occur, by code point; at most ``spark.sql.pivotMaxValues``."""
    max_values = int(amounts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    codes = [
        row.currency
        for row in amounts.select("currency").distinct().take(max_values + 1)
    ]
    if len(codes) > max_values:
        raise ValueError(
            f"more than {max_values} currency codes; see spark.sql.pivotMaxValues"
        )
    return sorted(codes)


def pivot_currencies(
    amounts: DataFrame,
    currencies: Sequence[str] = REPORT_CURRENCIES,
    by: Sequence[str] = ("lesson_date",),
) -> DataFrame:
    """Pivot ``amount`` into one column per currency, with nulls for missing values.

    Expects one row per ``by`` key and currency. Groups with only unlisted currencies are retained.
    """
    codes = string_array_literal(currencies)
    entry = when(array_contains(codes, col("currency")), struct("currency", "amount"))
    columns = [
        f"cells[{i}] AS `{currency_column(code)}`" for i, code in enumerate(currencies)
    ]
    return (
        amounts.groupBy(*by)
        .agg(map_from_entries(collect_list(entry)).alias("by_code"))
        .select(*by, transform(codes, lambda code: col("by_code")[code]).alias("cells"))
        .selectExpr(*by, *columns)
    )


def total(
    rates: Rates, target: str, formulas: Formulas = CURRENT_TOTAL_FORMULAS
) -> Column:
    """Convert a row's currency columns to ``target``, sum them in formula order and round once."""
    terms = (
        zero_if_null(currency_column(source)).cast("double")
        * get_conversion_factor(rates, source, target)
        for source in formulas[target]
    )
    return round_money(functools.reduce(operator.add, terms))


def with_totals(
    pivoted_df: DataFrame, rates: Rates, formulas: Formulas = CURRENT_TOTAL_FORMULAS
) -> DataFrame:
    """Add one total per formula, such as ``total_eur``, preserving nulls in currency columns."""
    return pivoted_df.withColumns(
        {
            f"total_{target.lower()}": total(rates, target, formulas)
            for target in formulas
        }
    )


def compute_daily_revenue(
    lessons: DataFrame,
    students: DataFrame,
    rates: Rates,
    formulas: Formulas = CURRENT_TOTAL_FORMULAS,
) -> DataFrame:
    """Compute daily revenue in the four report currencies, with totals at the given rates."""
    return with_totals(
        pivot_currencies(compute_daily_amounts(lessons, students)), rates, formulas
    )
