"""Revenue broken down by student, lesson type and price."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    getbit,
    grouping,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from lessonledger.functions.dates import date_or_today, month_end, week_end
from lessonledger.functions.money import MONEY_TYPE, currency_column, sum_money
from lessonledger.operators.joins import lookup_join
from lessonledger.operators.periods import up_to
from lessonledger.operators.pricing import (
    aggregate_billing,
    bill_students,
    build_price_list,
)
from lessonledger.operators.quantiles import approx_weighted_quantiles
from lessonledger.operators.rates import REPORT_CURRENCIES, Rates
from lessonledger.operators.revenue import total


def build_monthly_statements(
    lessons: DataFrame, students: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the billed lesson count, lesson days and amount due per student, month and currency."""
    month = month_end(col("lesson_date")).alias("month_end")
    # A bitmask with one bit per day of the month keeps the aggregation buffer fixed-width.
    day_bitmask = bit_or(expr("shiftleft(1L, day(lesson_date))")).alias("taught")
    lesson_days = F.filter(
        sequence(trunc("month_end", "month"), "month_end"),
        lambda day: getbit("taught", F.day(day)) == 1,
    )
    return (
        bill_students(up_to(lessons, as_of), students, month, day_bitmask)
        .withColumn("lesson_days", lesson_days)
        .drop("taught")
    )


def aggregate_revenue_by_lesson_type(
    lessons: DataFrame, students: DataFrame
) -> DataFrame:
    """Aggregate revenue by currency, year and lesson type, with year and currency subtotals."""
    projected = lessons.select(
        "student_id", year("lesson_date").alias("lesson_year"), "lesson_type"
    )
    # A school account can have any number of lesson types, so pre-aggregating would not fix skew.
    billed = lookup_join(
        projected, build_price_list(students), ["student_id"], "lesson_type"
    )
    group_cols = ["currency", "lesson_year", "lesson_type"]
    level = (
        when(grouping("lesson_year") == 1, "currency")
        .when(grouping("lesson_type") == 1, "year")
        .otherwise("type")
    )
    return (
        aggregate_billing(billed, "student_id", "lesson_year", "lesson_type")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("lessons").alias("lessons"),
            count_distinct("student_id").alias("students"),
            sum_money("amount").alias("amount"),
        )
        .select("level", *group_cols, "lessons", "students", "amount")
    )


def rank_top_students(
    lessons: DataFrame,
    students: DataFrame,
    rates: Rates,
    as_of: date | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return each month's ``top_n`` students by KRW revenue, breaking ties by ascending id.

    Spark applies the limit within each task first, so a month's full set of students is never
    shuffled to a single partition.
    """
    currency = col("currency")
    month = month_end(col("lesson_date")).alias("month_end")
    eligible_students = students.filter(currency.isin(*REPORT_CURRENCIES))
    currency_sums = [
        F.sum(when(currency == code, col("amount"))).alias(currency_column(code))
        for code in REPORT_CURRENCIES
    ]
    rank_window = Window.partitionBy("month_end").orderBy(
        desc("total_krw"), "student_id"
    )
    return (
        bill_students(up_to(lessons, as_of), eligible_students, month)
        .groupBy("student_id", "month_end")
        .agg(F.sum("lessons").alias("lessons"), *currency_sums)
        .withColumn("total_krw", total(rates, "KRW"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("month_end", "place", "student_id", "lessons", "total_krw")
    )


def compute_booked_revenue(
    lessons: DataFrame, students: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute booked revenue after ``as_of`` per week and currency, with a running total."""
    day = col("lesson_date")
    bookings = lessons.filter(day > date_or_today(as_of))
    cumulative_window = Window.partitionBy("currency").orderBy("week_end")
    return (
        bill_students(bookings, students, week_end(day).alias("week_end"))
        .groupBy("week_end", "currency")
        .agg(
            F.sum("lessons").alias("lessons"),
            count("*").alias("students"),
            sum_money("amount").alias("amount"),
        )
        .withColumn(
            "amount_to_date", F.sum("amount").over(cumulative_window).cast(MONEY_TYPE)
        )
    )


def estimate_fee_quantiles(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of billed fees per month and currency.

    Both sides of the join are pre-aggregated, so duplicate listings add weight instead of rows.
    """
    month = month_end(col("lesson_date")).alias("month_end")
    lesson_counts = lessons.groupBy("student_id", month).agg(count("*").alias("taken"))
    fees = students.groupBy("student_id", "currency", "fee").agg(
        count("*").alias("listings")
    )
    billed = lesson_counts.join(fees.dropna(), "student_id").withColumn(
        "lessons", col("taken") * col("listings")
    )
    quantiles = {"fee_p10": 0.1, "fee_p50": 0.5, "fee_p90": 0.9}
    return approx_weighted_quantiles(
        billed, ["month_end", "currency"], "fee", "lessons", quantiles
    )
