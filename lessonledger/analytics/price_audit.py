"""Mismatches between the manually maintained price list and lessons, and their revenue impact.

Lessons are pre-aggregated per student before any join to limit skew from large accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    struct,
    translate,
    trim,
    upper,
    when,
)

from lessonledger.functions.dates import month_end
from lessonledger.functions.money import MONEY_TYPE, zero_if_null, round_money
from lessonledger.functions.text import plain_name
from lessonledger.operators.joins import lookup_join, spread_join
from lessonledger.operators.pricing import (
    aggregate_billing,
    get_listed_student_ids,
    build_price_list,
)
from lessonledger.operators.rates import REPORT_CURRENCIES, lookup_rate
from lessonledger.sources.scratch import materialize

# Currency symbols and obsolete codes that users enter instead of the current ISO code.
_CURRENCY_ALIASES = {
    "$": "USD",
    "€": "EUR",
    "₩": "KRW",
    "₽": "RUB",
    "£": "GBP",
    "RUR": "RUB",
}


def find_orphan_lessons(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Return student ids with lessons but no price list entry, and their most frequent name."""
    name = col("student_name")
    per_name = lessons.groupBy("student_id", "student_name").agg(
        count("*").alias("lessons"),
        F.min("lesson_date").alias("first_date"),
        F.max("lesson_date").alias("last_date"),
    )
    most_frequent = F.min(when(name != "", struct(-col("lessons"), name)))
    per_student = per_name.groupBy("student_id").agg(
        F.sum("lessons").alias("lessons"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        most_frequent["student_name"].alias("likely_name"),
    )
    # Spark would push an anti join below the aggregation, making one task sort an entire account.
    listed = get_listed_student_ids(students).withColumn("listed", lit(True))
    return (
        per_student.join(listed, "student_id", "left")
        .filter(isnull("listed"))
        .drop("listed")
    )


def find_duplicate_students(students: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return student ids with duplicate listings and the resulting number of extra charges."""
    duplicates = (
        students.dropna(subset="student_id")
        .groupBy("student_id")
        .agg(
            count("*").alias("listings"),
            count_distinct(struct("fee", "currency")).alias("prices"),
        )
        .filter(col("listings") > 1)
    )
    lesson_count = zero_if_null("count")
    return duplicates.join(
        lessons.groupBy("student_id").count(), "student_id", "left"
    ).select(
        *duplicates.columns,
        lesson_count.alias("lessons"),
        (lesson_count * (col("listings") - 1)).alias("surplus_lessons"),
    )


def find_double_billed_lessons(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Return lessons with duplicate stored rows and the resulting ``overcharge`` per currency.

    Lesson types are compared ignoring case and whitespace, whereas a load treats such variants as
    distinct. Lessons with no listing or no currency have a null ``currency`` and ``overcharge``.
    """
    lesson_type = coalesce("lesson_type", lit(""))
    normalized_type = lower(translate(lesson_type, " \t\r\n", "")).alias("plain_type")
    duplicates = (
        lessons.groupBy("student_id", "lesson_date", normalized_type)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    billed = lookup_join(
        duplicates, build_price_list(students), ["student_id"], "lesson_date", "left"
    )
    overcharge = (col("amount") * (col("copies") - 1)).cast(MONEY_TYPE)
    return billed.select(
        *duplicates.columns, "currency", overcharge.alias("overcharge")
    )


def suggest_currency_code_fixes(
    amounts: DataFrame, rates: dict[str, float]
) -> DataFrame:
    """Return billed currency codes that have no rate, with a suggested code and the EUR amount."""
    normalized = upper(trim("currency"))
    suggested = coalesce(
        *[when(normalized == alias, code) for alias, code in _CURRENCY_ALIASES.items()],
        normalized,
    )
    rate = lookup_rate(rates, suggested)
    return (
        aggregate_billing(amounts)
        .filter(lookup_rate(rates, col("currency")).isNull())
        .select(
            "currency",
            when(rate.isNotNull(), suggested).alias("likely_currency"),
            "lessons",
            "amount",
            round_money(col("amount") / rate).alias("amount_eur"),
        )
    )


def compute_revenue_leakage(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Count each month's lessons by outcome: ``counted`` in the totals, or the exclusion reason."""
    outcome = (
        when(col("currency").isNull(), "no_currency")
        .when(~col("currency").isin(*REPORT_CURRENCIES), "other_currency")
        .when(col("fee").isNull(), "no_fee")
        .otherwise("counted")
    )
    listings = students.groupBy("student_id", outcome.alias("outcome")).agg(
        count("*").alias("listings")
    )
    attendance = lessons.groupBy(
        "student_id", month_end(col("lesson_date")).alias("month_end")
    )
    return (
        attendance.count()
        .join(listings, "student_id", "left")
        .fillna({"outcome": "no_student", "listings": 1})
        .groupBy("month_end", "outcome")
        .agg(
            F.sum(col("count") * col("listings")).alias("lessons"),
            count("*").alias("students"),
        )
        .withColumn(
            "share",
            col("lessons") / F.sum("lessons").over(Window.partitionBy("month_end")),
        )
    )


def find_name_mismatches(lessons: DataFrame, students: DataFrame) -> DataFrame:
    """Classify names on lessons that don't match the price list as ``spelling`` or ``different``."""
    lesson_names = lessons.select(
        "student_id", "student_name", lit(False).alias("is_listed")
    )
    listed_names = students.select(
        "student_id", "student_name", lit(True).alias("is_listed")
    )
    names = (
        lesson_names.unionByName(listed_names)
        .dropna()
        .groupBy("student_id", "student_name")
        .agg(
            count_if(~col("is_listed")).alias("lessons"),
            bool_or("is_listed").alias("is_listed"),
        )
        .withColumn("plain", plain_name(col("student_name")))
    )
    names = materialize(names, "names").dropna(subset="plain")
    listed_normalized = (
        names.filter("is_listed").select("student_id", "plain").distinct()
    )
    unlisted = names.filter(~col("is_listed"))
    named_ids = get_listed_student_ids(listed_normalized)
    mismatches = spread_join(
        unlisted, named_ids, ["student_id"], "student_name", "left_semi"
    )
    return (
        mismatches.join(
            listed_normalized.withColumn("kind", lit("spelling")),
            ["student_id", "plain"],
            "left",
        )
        .fillna({"kind": "different"})
        .select("student_id", "student_name", "kind", "lessons")
    )
