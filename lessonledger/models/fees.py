"""Student fee estimation, used to value unpriced lessons.

Fees depend on the currency, the student's most frequent lesson type, and their start date, since
prices are agreed at the start. These effects are multiplicative, so a ridge regression is fitted
to the log of the fee relative to its currency's geometric mean.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    struct,
    unix_date,
    when,
)

from lessonledger.operators.rates import REPORT_CURRENCIES
from lessonledger.sources.scratch import materialize

# Lesson types are free text; feature hashing keeps the model size fixed.
_TYPE_HASH_BUCKETS = 256
_REGULARISATION = 0.005


def estimate_fees(students: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return an ``estimated_fee`` per student with lessons and one listing, in a report currency.

    Estimates are clamped to the currency's range of positive fees, and are null if it has none.
    """
    profiles = materialize(
        _filter_single_listings(students).join(
            _build_lesson_profiles(lessons), "student_id"
        ),
        "fees",
    )
    is_priced = col("fee") > 0
    output_cols = ["student_id", "currency", "fee", "lessons"]
    fee_stats = (
        profiles.filter(is_priced)
        .groupBy("currency")
        .agg(
            F.round(avg(log("fee")), 6).alias("typical_log"),
            F.min("fee").cast("double").alias("lowest"),
            F.max("fee").cast("double").alias("highest"),
        )
        .take(len(REPORT_CURRENCIES))
    )
    if not fee_stats:
        return profiles.select(
            *output_cols, lit(None).cast("double").alias("estimated_fee")
        )

    def get_fee_stat(stat_name: str) -> Column:
        currency = col("currency")
        return coalesce(
            *[when(currency == row.currency, row[stat_name]) for row in fee_stats]
        )

    mean_log_fee = get_fee_stat("typical_log")
    features_df = _with_features(profiles)
    model = LinearRegression(solver="normal", regParam=_REGULARISATION).fit(
        features_df.filter(is_priced).withColumn("label", log("fee") - mean_log_fee)
    )
    estimate = F.round(exp(mean_log_fee + col("prediction")), 2)
    clamped = least(greatest(estimate, get_fee_stat("lowest")), get_fee_stat("highest"))
    return model.transform(features_df).select(
        *output_cols, clamped.alias("estimated_fee")
    )


def _filter_single_listings(students: DataFrame) -> DataFrame:
    return (
        students.groupBy("student_id")
        .agg(
            count("*").alias("listings"),
            F.max("currency").alias("currency"),
            F.max("fee").alias("fee"),
        )
        .filter((col("listings") == 1) & col("currency").isin(*REPORT_CURRENCIES))
        .drop("listings")
    )


def _build_lesson_profiles(lessons: DataFrame) -> DataFrame:
    """Return each student's lesson count, first lesson day and most frequent lesson type.

    Ties go to the most recent type, so an initial trial lesson does not become the main type.
    """
    type_stats = lessons.groupBy("student_id", "lesson_type").agg(
        count("*").alias("lessons"),
        F.min("lesson_date").alias("first_date"),
        F.max("lesson_date").alias("last_date"),
    )
    sort_key = when(
        col("lesson_type") != "", struct("lessons", "last_date", "lesson_type")
    )
    return type_stats.groupBy("student_id").agg(
        F.sum("lessons").alias("lessons"),
        unix_date(F.min("first_date")).alias("first_day"),
        max_by("lesson_type", sort_key).alias("main_type"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=["main_type"], outputCol="types", numFeatures=_TYPE_HASH_BUCKETS
    )
    assembler = VectorAssembler(inputCols=["first_day", "types"], outputCol="features")
    return assembler.transform(hasher.transform(profiles))
