"""Lesson pricing based on the students' current fees.

A lesson is billed once per price list row matching its student id, regardless of its date or type.
Unmatched lessons and price list rows with a null currency generate no revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from lessonledger.functions.money import MONEY_TYPE, sum_money
from lessonledger.operators.joins import lookup_join
from lessonledger.schemas import LESSON_COLUMNS

PRICED_COLUMNS = (
    "student_id",
    "lesson_date",
    "lesson_type",
    "student_name_x",
    "student_name_y",
    "fee",
    "currency",
)


def join_students(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Inner join lessons to the price list on ``student_id``, leaving all values unchanged.

    ``student_name_x`` comes from the lesson and ``student_name_y`` from the price list.
    """
    lessons_df, students_df = _disambiguate_name_columns(lessons, students)
    return lookup_join(lessons_df, students_df, ["student_id"], "lesson_date").select(
        *PRICED_COLUMNS
    )


def preview_priced_lessons(
    lessons: DataFrame, students: DataFrame, num_rows: int = 5
) -> DataFrame:
    """Return the first rows of :func:`join_students`, ordered by date and then all other columns.

    These can only come from the earliest lessons of the listed students who started first, so at
    most ``num_rows`` lessons are joined.
    """
    start_dates = lessons.groupBy("student_id").agg(
        F.min("lesson_date").alias("first_date")
    )
    # Spark would push a semi join below the aggregation, making one task sort an entire account.
    first_students = (
        start_dates.join(get_listed_student_ids(students), "student_id")
        .orderBy("first_date", "student_id")
        .limit(num_rows)
    )
    first_lessons = (
        lessons.join(broadcast(first_students), "student_id", "left_semi")
        .orderBy("lesson_date", *LESSON_COLUMNS)
        .limit(num_rows)
    )
    lessons_df, students_df = _disambiguate_name_columns(first_lessons, students)
    priced = students_df.join(broadcast(lessons_df), "student_id").select(
        *PRICED_COLUMNS
    )
    return priced.orderBy("lesson_date", *PRICED_COLUMNS).limit(num_rows)


def _disambiguate_name_columns(
    lessons: DataFrame, students: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        lessons.withColumnRenamed("student_name", "student_name_x"),
        students.withColumnRenamed("student_name", "student_name_y"),
    )


def get_listed_student_ids(students: DataFrame) -> DataFrame:
    """Return the distinct non-null student ids in the price list."""
    return students.select("student_id").dropna().distinct()


def build_price_list(students: DataFrame) -> DataFrame:
    """Aggregate listings into the counts and amount billed per lesson, by student and currency."""
    return (
        students.dropna(subset=["student_id", "currency"])
        .groupBy("student_id", "currency")
        .agg(
            count("*").alias("lessons"),
            count_if(col("fee").isNull()).alias("unpriced_lessons"),
            sum_money("fee").alias("amount"),
        )
    )


def bill_students(
    lessons: DataFrame, students: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Return billed ``lessons``, ``unpriced_lessons`` and ``amount`` by student, period, currency.

    Lessons are counted before the join, reducing even the busiest account to one row per period.
    ``extra_aggs`` are additional aggregates over a student's lessons in a period.
    """
    attendance = lessons.groupBy("student_id", period).agg(
        count("*").alias("taken"), *extra_aggs
    )
    lesson_count = col("taken")
    return (
        attendance.join(build_price_list(students), "student_id")
        .withColumns(
            {
                "lessons": lesson_count * col("lessons"),
                "unpriced_lessons": lesson_count * col("unpriced_lessons"),
                "amount": (lesson_count * col("amount")).cast(MONEY_TYPE),
            }
        )
        .drop("taken")
    )


def aggregate_billing(billed: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the billed ``lessons`` and ``amount`` by the given keys and currency."""
    return billed.groupBy(*keys, "currency").agg(
        F.sum("lessons").alias("lessons"), sum_money("amount").alias("amount")
    )


def compute_period_amounts(
    lessons: DataFrame, students: DataFrame, period_col: str, *group_cols: str
) -> DataFrame:
    """Return billed ``lessons`` and ``amount`` by currency, ``period_col`` and any ``group_cols``.

    A student rarely has two lessons in a short period, so pre-aggregating would save little.
    Lessons are shuffled at most once, for the join; after that, only partial sums are shuffled.
    """
    billed = lookup_join(
        lessons, build_price_list(students), ["student_id"], period_col
    )
    return aggregate_billing(billed, period_col, *group_cols)


def compute_daily_amounts(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Return lesson counts and fees per day and currency, without currency conversion.

    This is the reports' only scan of the lessons. The result size grows with the number of days
    and currencies, not with the number of lessons.
    """
    return compute_period_amounts(lessons, students, "lesson_date")
