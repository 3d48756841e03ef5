"""Student attendance, inactivity and retention metrics, independent of pricing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
)

from lessonledger.functions.dates import date_or_today, month_end
from lessonledger.operators.periods import REPORTS, fill_gaps, period_end, up_to
from lessonledger.operators.pricing import get_listed_student_ids

# 2**14 buckets give a standard error under one percent.
_HLL_LG_CONFIG_K = 14


def compute_attendance_spans(lessons: DataFrame) -> DataFrame:
    """Return each student's ``lessons`` count, ``first_date`` and ``last_date``."""
    return lessons.groupBy("student_id").agg(
        count("*").alias("lessons"),
        F.min("lesson_date").alias("first_date"),
        F.max("lesson_date").alias("last_date"),
    )


def find_inactive_students(
    students: DataFrame,
    lessons: DataFrame,
    as_of: date | None = None,
    idle_days: int = 28,
) -> DataFrame:
    """Return listed students with no lessons, or idle for at least ``idle_days`` with no bookings."""
    days_since_last = date_diff(date_or_today(as_of), "last_date")
    return (
        get_listed_student_ids(students)
        .join(compute_attendance_spans(lessons), "student_id", "left")
        .filter(days_since_last.isNull() | (days_since_last >= idle_days))
        .fillna({"lessons": 0})
        .select(
            "student_id", "lessons", "last_date", days_since_last.alias("idle_days")
        )
    )


def compute_cohort_retention(lessons: DataFrame, end_date: date) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month of a student's first lesson."""
    cohorts = (
        up_to(lessons, end_date)
        .groupBy("student_id", month_end(col("lesson_date")).alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("student_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_students"), F.sum("count").alias("lessons"))
    )
    size = first("active_students").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return fill_gaps(cohorts, ["cohort_month"], "month", month_end, end_date).select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_students",
        "lessons",
        (col("active_students") / size).alias("retention"),
    )


def estimate_active_students(lessons: DataFrame) -> DataFrame:
    """Return lesson counts and approximate distinct student counts per day, week and month.

    Lessons are scanned once to build daily HyperLogLog sketches, then merged for longer periods.
    """
    return (
        lessons.groupBy("lesson_date")
        .agg(
            count("*").alias("lessons"),
            hll_sketch_agg("student_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("report", explode(lit(list(REPORTS))))
        .groupBy("report", period_end(col("lesson_date")).alias("period_end"))
        .agg(
            F.sum("lessons").alias("lessons"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_students"),
        )
    )
