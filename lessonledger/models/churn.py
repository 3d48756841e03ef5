"""Churn prediction for active students.

A student is active on a date if they had a lesson in the four weeks up to it, and has churned if
they have none in weeks five to eight after it. The model is trained on students who were active
eight weeks before the cutoff, the latest cohort whose labels are known by then.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from lessonledger.sources.scratch import materialize

_ACTIVE_DAYS = 28
_OUTCOME_DAYS = 56
_LOOKBACK_DAYS = (7, 14, 28, 56, 112)
_REGULARISATION = 0.005

# Partial sums merge in nondeterministic order; rounding the coefficients keeps scores reproducible.
_COEFFICIENT_DECIMALS = 5


def predict_churn(lessons: DataFrame, cutoff: date) -> DataFrame:
    """Return a churn ``score`` and the true ``stopped`` label per student active at ``cutoff``.

    Lessons after the cutoff determine only ``stopped``; they never leak into training or scoring.
    """
    days_ago = date_diff(lit(cutoff), "lesson_date")
    activity = materialize(
        lessons.groupBy("student_id").agg(
            _aggregate_activity_features(days_ago - _OUTCOME_DAYS).alias("earlier"),
            _aggregate_activity_features(days_ago).alias("now"),
        ),
        "attendance",
    )
    training_df, scoring_df = (
        activity.select("student_id", f"{snapshot}.*").filter(col("recent_lessons") > 0)
        for snapshot in ("earlier", "now")
    )
    return scoring_df.select(
        "student_id",
        "recent_lessons",
        _fit_churn_model(training_df).alias("score"),
        "stopped",
    )


def _aggregate_activity_features(days_ago: Column) -> Column:
    """Aggregate a student's lessons into features and a label as of the day ``days_ago`` is 0."""
    lesson_age = when(days_ago >= 0, days_ago)
    features = array(
        *[log1p(count_if(lesson_age < days)) for days in _LOOKBACK_DAYS],
        log1p(count(lesson_age)),
        F.min(lesson_age) / 7,
        log1p(F.max(lesson_age)),
    )
    outcome_lesson_count = count_if(
        (-days_ago).between(_ACTIVE_DAYS + 1, _OUTCOME_DAYS)
    )
    return struct(
        count_if(lesson_age < _ACTIVE_DAYS).alias("recent_lessons"),
        features.alias("signals"),
        (outcome_lesson_count == 0).alias("stopped"),
    )


def _fit_churn_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over ``signals``.

    Falls back to the Laplace-smoothed churn rate if the training data has only one class.
    """
    num_students, num_churned = training_df.agg(count("*"), count_if("stopped")).first()
    if num_churned in (0, num_students):
        return lit((num_churned + 1) / (num_students + 2))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION
    ).fit(
        training_df.select(
            array_to_vector("signals").alias("features"),
            col("stopped").cast("double").alias("label"),
        )
    )
    terms = (
        col("signals")[index] * round(float(weight), _COEFFICIENT_DECIMALS)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, round(model.intercept, _COEFFICIENT_DECIMALS))))
