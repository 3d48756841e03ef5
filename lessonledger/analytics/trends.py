"""Revenue trends. All window functions run over aggregates with at most one row per day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lag,
    months_between,
    size,
    sort_array,
    weekday,
    when,
    year,
)

from lessonledger.functions.dates import month_end
from lessonledger.functions.money import MONEY_TYPE, sum_money, zero_if_null
from lessonledger.operators.periods import fill_missing_days, fill_gaps, up_to
from lessonledger.operators.pricing import bill_students
from lessonledger.operators.rates import REPORT_CURRENCIES

_TRAILING_DAYS = 28

# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
_YOY_LAG_DAYS = 364

_BASELINE_WEEKS = 7


def compute_running_totals(daily: DataFrame, as_of: date) -> DataFrame:
    """Compute running revenue totals by ``currency`` for every day through ``as_of``.

    Each row has the daily ``amount``, the month-to-date, year-to-date and trailing 28-day sums,
    and the sum for the same 28 days a year earlier.
    """
    day = col("lesson_date")
    totals = daily.select(
        day, col("total_eur").alias("EUR"), col("total_krw").alias("KRW")
    )
    currency_window = Window.partitionBy("currency").orderBy(day)
    windows = {
        "month_to_date": Window.partitionBy("currency", month_end(day)).orderBy(day),
        "year_to_date": Window.partitionBy("currency", year(day)).orderBy(day),
        "last_28_days": currency_window.rowsBetween(
            1 - _TRAILING_DAYS, Window.currentRow
        ),
    }
    return (
        fill_missing_days(
            totals.unpivot(day, ["EUR", "KRW"], "currency", "amount"), as_of
        )
        .withColumns(
            {
                name: F.sum("amount").over(w).cast(MONEY_TYPE)
                for name, w in windows.items()
            }
        )
        .withColumn(
            "year_ago_28_days", lag("last_28_days", _YOY_LAG_DAYS).over(currency_window)
        )
    )


def detect_revenue_anomalies(amounts: DataFrame, as_of: date) -> DataFrame:
    """Return days with revenue below 0.5x or above 1.5x the baseline for their weekday.

    The baseline is the median of the previous seven weeks, robust to one missed or duplicate load.
    """
    amount = col("amount")
    baseline = col("usual_amount")
    baseline_window = (
        Window.partitionBy("currency", weekday("lesson_date"))
        .orderBy("lesson_date")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    direction = when(amount * 2 < baseline, "low").when(
        amount * 2 > baseline * 3, "high"
    )
    return (
        fill_missing_days(
            amounts.filter(col("currency").isin(*REPORT_CURRENCIES)), as_of
        )
        .withColumn("before", sort_array(collect_list(amount).over(baseline_window)))
        .filter(size("before") == _BASELINE_WEEKS)
        .withColumn("usual_amount", get("before", _BASELINE_WEEKS // 2))
        .select(
            "lesson_date", "currency", amount, baseline, direction.alias("direction")
        )
        .filter((baseline > 0) & col("direction").isNotNull())
    )


def compute_revenue_bridge(
    lessons: DataFrame, students: DataFrame, end_date: date
) -> DataFrame:
    """Compute the month-over-month revenue bridge per currency.

    ``closing = opening + from_new + from_returning + from_continuing - lost``.
    """
    amount = col("amount")
    month = month_end(col("lesson_date")).alias("month_end")
    student_window = Window.partitionBy("student_id", "currency").orderBy("month_end")
    month_gap = col("months_since_last")
    monthly = (
        bill_students(up_to(lessons, end_date), students, month)
        .withColumns(
            {
                "months_since_last": months_between(
                    "month_end", lag("month_end").over(student_window)
                ),
                "last_amount": lag("amount").over(student_window),
            }
        )
        .groupBy("currency", "month_end")
        .agg(
            sum_money(when(month_gap.isNull(), amount)).alias("from_new"),
            sum_money(when(month_gap > 1, amount)).alias("from_returning"),
            sum_money(when(month_gap == 1, amount - col("last_amount"))).alias(
                "from_continuing"
            ),
            sum_money(when(month_gap == 1, col("last_amount"))).alias("retained"),
            sum_money(amount).alias("closing"),
        )
    )
    opening = zero_if_null(
        lag("closing").over(Window.partitionBy("currency").orderBy("month_end"))
    )
    return fill_gaps(monthly, ["currency"], "month_end", month_end, end_date).select(
        "currency",
        "month_end",
        opening.alias("opening"),
        "from_new",
        "from_returning",
        "from_continuing",
        (opening - col("retained")).cast(MONEY_TYPE).alias("lost"),
        "closing",
    )
