"""A short-term forecast of daily revenue per currency.

A day's forecast is its week's expected revenue times its weekday's share of weekly revenue. The
weekly level follows a damped linear trend. Level, trend and weekday seasonality are estimated from
all past weeks as weighted medians with exponential decay. This makes the forecast robust to
outliers such as holidays or missed loads, while it still adapts quickly to lasting changes.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_diff,
    explode,
    greatest,
    lag,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from lessonledger.functions.money import zero_if_null
from lessonledger.operators.periods import fill_missing_days
from lessonledger.operators.rates import REPORT_CURRENCIES

# Lag, in weeks, between the weekly totals compared to estimate the trend.
_TREND_WEEKS = 4
_TREND_DAMPING = 0.5
_WEIGHT_SCALE = 10**12


def forecast_revenue(
    amounts: DataFrame,
    trained_through: date,
    days: int = 28,
    currencies: Sequence[str] = REPORT_CURRENCIES,
    level_half_life: float = 2,
    pattern_half_life: float = 8,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` revenue for the days after ``trained_through``.

    Half-lives are in weeks. ``level_half_life`` sets the weight decay for the level, and
    ``pattern_half_life`` for the trend and weekday seasonality, which change more slowly.
    """
    # Week 0 ends on the last training day.
    week = ceil(date_diff("lesson_date", lit(trained_through)) / 7)
    observed = when(week <= 0, col("amount").cast("double"))
    currency_window = Window.partitionBy("currency")
    weekday_window = Window.partitionBy("currency", weekday("lesson_date"))

    def weighted_median(value: Column, half_life: float) -> Column:
        weight = ceil(_WEIGHT_SCALE * F.pow(0.5, F.abs(week) / half_life))
        return percentile(value, 0.5, weight)

    total, slope = col("week_total"), col("slope")
    growth = (
        total - lag(total, _TREND_WEEKS).over(weekday_window.orderBy(week))
    ) / _TREND_WEEKS
    median_growth = weighted_median(col("growth"), pattern_half_life).over(
        currency_window
    )
    median_share = weighted_median(try_divide(observed, total), pattern_half_life).over(
        weekday_window
    )
    share = try_divide(
        "share", F.sum(when(week == 0, col("share"))).over(currency_window)
    )
    level = (
        weighted_median(total - slope * week, level_half_life).over(currency_window)
        + slope * week
    )
    return (
        _build_daily_series(amounts, currencies, trained_through, days)
        .withColumn(
            "week_total", F.sum(observed).over(Window.partitionBy("currency", week))
        )
        .withColumn("growth", growth)
        .withColumn("slope", _TREND_DAMPING * zero_if_null(median_growth))
        .withColumn("share", greatest(median_share, lit(0)))
        .select(
            "currency",
            "lesson_date",
            F.round(greatest(level, lit(0)) * zero_if_null(share), 2).alias("forecast"),
            col("amount").alias("actual"),
        )
        .filter(col("lesson_date") > trained_through)
    )


def _build_daily_series(
    amounts: DataFrame, currencies: Sequence[str], trained_through: date, days: int
) -> DataFrame:
    """Build a zero-filled daily series per currency, from its first day through the horizon.

    A currency with no data still gets rows for the forecast horizon.
    """
    horizon_start = amounts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(currencies))).alias("currency"),
        lit(trained_through + timedelta(days=1)).alias("lesson_date"),
    )
    series = (
        amounts.filter(col("currency").isin(*currencies))
        .unionByName(horizon_start, allowMissingColumns=True)
        .repartition("currency")
        .groupBy("currency", "lesson_date")
        .agg(zero_if_null(F.max("amount")).alias("amount"))
    )
    return fill_missing_days(series, trained_through + timedelta(days=days))
