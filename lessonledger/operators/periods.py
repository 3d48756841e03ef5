"""Weekly and monthly rollups of daily data. Each period is labelled with its end date.

The inputs are already aggregated, so each window partition has at most one row per calendar day.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from lessonledger.functions.dates import date_or_today, month_end, week_end
from lessonledger.functions.money import MONEY_TYPE
from lessonledger.functions.text import string_array_literal

DAILY, WEEKLY, MONTHLY = REPORTS = ("daily", "weekly", "monthly")


def period_end(day: Column) -> Column:
    """Return the end date of the period containing ``day``, based on the row's ``report``."""
    report = col("report")
    return (
        when(report == WEEKLY, week_end(day))
        .when(report == MONTHLY, month_end(day))
        .otherwise(day)
    )


def up_to(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keep rows dated on or before ``as_of`` (default: today). Later rows are only bookings."""
    return df.filter(col("lesson_date") <= date_or_today(as_of))


def fill_gaps(
    series: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    period_end_fn: Callable[[Column], Column],
    end_date: date | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing period in a time series.

    ``series`` has one row per ``group_cols`` and period, with the period's end in ``date_col``.
    ``period_end_fn`` maps a day to its period's end, or to null to leave the gap unfilled. Each
    series stops at its last row, or extends through ``end_date`` if given.
    """
    row_date = col(date_col)
    next_date = lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    last_date = (
        row_date
        if end_date is None
        else greatest(row_date, period_end_fn(lit(end_date)))
    )
    period_ends = F.filter(
        sequence(row_date, col("_until")),
        lambda day: day.isin(row_date, period_end_fn(day)),
    )
    measures = [
        f"if(_end = {date_col}, `{name}`, 0) AS `{name}`"
        for name in series.columns
        if name not in (*group_cols, date_col)
    ]
    return (
        series.withColumn("_until", coalesce(date_sub(next_date, 1), last_date))
        .withColumn("_end", explode(period_ends))
        .selectExpr(*group_cols, f"_end AS {date_col}", *measures)
    )


def fill_missing_days(amounts: DataFrame, end_date: date) -> DataFrame:
    """Zero-fill each currency's daily ``amount`` from its first day through ``end_date``."""
    series = up_to(amounts, end_date).select("currency", "lesson_date", "amount")
    return fill_gaps(series, ["currency"], "lesson_date", lambda day: day, end_date)


def roll_up(
    daily: DataFrame, reports: Sequence[str] = REPORTS, as_of: date | None = None
) -> DataFrame:
    """Build the requested reports from a daily table in one pass, labelled by ``report``.

    Daily rows are unchanged. Weekly and monthly rows sum every amount column, using totals as
    already rounded and treating nulls as 0, and empty periods are zero-filled. Only the monthly
    report excludes days after ``as_of``.
    """
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(f"choose reports from {REPORTS}, not {tuple(reports)}")
    if set(reports) == {DAILY}:
        return daily.select(lit(DAILY).alias("report"), "*")

    day = col("lesson_date")
    report = col("report")
    default_expr = f"if(report = '{DAILY}', NULL, 0)"
    sums = [
        expr(
            f"CAST(coalesce(sum(`{name}`), {default_expr}) AS {MONEY_TYPE}) AS `{name}`"
        )
        for name in daily.columns
        if name != "lesson_date"
    ]
    periods = (
        daily.withColumn(
            "report", explode(string_array_literal(dict.fromkeys(reports)))
        )
        .filter((report != MONTHLY) | (day <= date_or_today(as_of)))
        .groupBy("report", period_end(day).alias("lesson_date"))
        .agg(*sums)
    )
    return fill_gaps(
        periods,
        ["report"],
        "lesson_date",
        lambda gap_date: when(report != DAILY, period_end(gap_date)),
    )
