"""Test approximate aggregates against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from lessonledger.models.churn import predict_churn
from lessonledger.models.fees import estimate_fees
from lessonledger.models.forecast import forecast_revenue
from lessonledger.models.segments import segment_students
from lessonledger.operators.quantiles import approx_weighted_quantiles
from lessonledger.queries import business, predictions, sql
from lessonledger.queries.common import AS_OF, read_amounts
from lessonledger.sources.tables import read_table, read_tables
from tests.support.duck import assert_matches_sql, run_sql
from tests.support.frames import row_multiset, day, create_df, rows, to_tuples


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_students_are_within_five_percent(spark, any_dir):
    periods = {
        "daily": "lesson_date",
        "weekly": sql.WEEK_END,
        "monthly": "last_day(lesson_date)",
    }
    statement = " UNION ALL ".join(
        f"SELECT '{name}', {period_end}, count(*), count(DISTINCT student_id) FROM lesson GROUP BY 2"
        for name, period_end in periods.items()
    )
    exact_rows = sorted(to_tuples(run_sql(any_dir, statement)))
    approx_rows = sorted(rows(business.approx_active_students(spark, any_dir)))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_fee_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    statement = f"""
        SELECT last_day(lesson_date), currency, list(fee ORDER BY fee)
        FROM ({sql.join_price_list()}) WHERE fee IS NOT NULL GROUP BY ALL"""
    exact_rows = sorted(to_tuples(run_sql(any_dir, statement)))
    approx_rows = sorted(rows(business.approx_fee_quantiles(spark, any_dir)))
    assert [row[:3] for row in approx_rows] == [
        (month, code, len(fees)) for month, code, fees in exact_rows
    ]
    for (_, _, n, *estimates), (_, _, fees) in zip(approx_rows, exact_rows):
        assert estimates == sorted(estimates)
        for q, fee in zip((0.1, 0.5, 0.9), estimates):
            lower_rank = bisect_left(fees, fee)
            upper_rank = bisect_right(fees, fee)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (q + 0.01) * n + 1
                and upper_rank >= (q - 0.01) * n - 1
            )


def test_weighted_quantiles_stay_within_error_bound_when_values_are_merged(spark):
    weights = [10_000 if value == 1234 else 1 + value % 7 for value in range(5000)]
    values_df = create_df(
        spark, "g int, v int, w int", [(0, *pair) for pair in enumerate(weights)]
    )
    quantiles = {f"q{n}": n / 20 for n in range(21)}
    ((_, total_weight, *estimates),) = rows(
        approx_weighted_quantiles(values_df, ["g"], "v", "w", quantiles, 25)
    )
    assert total_weight == sum(weights)
    for q, value in zip(quantiles.values(), estimates):
        assert sum(weights[:value]) < (q + 1 / 25) * total_weight
        assert sum(weights[: value + 1]) >= q * total_weight


@pytest.mark.parametrize(
    "through", [day("2024-03-03"), day("2024-10-02"), day("2024-11-03")]
)
def test_forecast_outperforms_recent_mean_baseline(spark, sample_dir, through):
    amounts_df = read_amounts(spark, sample_dir)
    recent_df = amounts_df.where(
        col("lesson_date").between(through - timedelta(27), through)
    )
    daily_means = dict(
        rows(recent_df.groupBy("currency").agg(F.sum("amount").cast("double") / 28))
    )
    forecast_pdf = (
        forecast_revenue(amounts_df, through).toPandas().astype({"actual": float})
    )
    assert len(forecast_pdf) == 4 * 28
    for code, currency_pdf in forecast_pdf.groupby("currency"):
        absolute_error = (currency_pdf.forecast - currency_pdf.actual).abs().sum()
        assert (
            absolute_error
            <= 0.75 * (currency_pdf.actual - daily_means[code]).abs().sum()
        )


def test_forecast_has_no_data_leakage(spark, any_dir):
    cutoff = day("2024-11-03")
    forecast_df = predictions.revenue_forecast(spark, any_dir)
    history_df = read_amounts(spark, any_dir).where(col("lesson_date") <= cutoff)
    assert row_multiset(
        forecast_revenue(history_df, cutoff).drop("actual")
    ) == row_multiset(forecast_df.drop("actual"))
    assert forecast_df.where("forecast BETWEEN 0 AND 1e18").count() == 4 * 28
    statement = f"""
        SELECT currency, lesson_date, amount AS actual FROM ({sql.DAILY_AMOUNTS})
        WHERE {sql.IS_REPORT_CURRENCY} AND amount <> 0
          AND lesson_date BETWEEN '2024-11-04' AND '2024-12-01'"""
    assert_matches_sql(
        forecast_df.where("actual <> 0").drop("forecast"), any_dir, statement
    )


def test_forecast_reproduces_weekly_pattern_despite_missing_week(spark):
    mondays = [day("2024-09-09") + timedelta(weeks=n) for n in range(8) if n != 6]
    history = [(monday, "EUR", Decimal(70)) for monday in mondays]
    amounts_df = create_df(
        spark, "lesson_date date, currency string, amount decimal(28,2)", history
    )
    forecast_df = forecast_revenue(amounts_df, day("2024-11-03"), days=7).where(
        "forecast <> 0"
    )
    assert rows(forecast_df) == [("EUR", day("2024-11-04"), 70.0, 0)]


def test_forecast_uses_full_history(spark):
    def get_forecast_dates(extra_weeks):
        mondays = [
            day("2024-10-28") - timedelta(weeks=n) for n in range(8 + extra_weeks)
        ]
        history = [
            (monday + timedelta(n >= 7), "EUR", Decimal(70))
            for n, monday in enumerate(mondays)
        ]
        amounts_df = create_df(
            spark, "lesson_date date, currency string, amount decimal(28,2)", history
        )
        forecast_df = forecast_revenue(amounts_df, day("2024-11-03"), days=7).where(
            "forecast > 0"
        )
        return rows(forecast_df.select("lesson_date"))

    # Lessons moved from Tuesday to Monday seven weeks ago; a year of Tuesday data outweighs the shift.
    assert get_forecast_dates(0) == [(day("2024-11-04"),)]
    assert get_forecast_dates(52) == [(day("2024-11-05"),)]


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.68), ("large_sample_dir", 0.73)]
)
def test_churn_scores_meet_auc_and_calibration_thresholds(
    request, spark, tables, least
):
    scores_pdf = predictions.student_churn_scores(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    churned_scores, retained_scores = (
        scores_pdf.score[scores_pdf.stopped == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2 >= least
    assert abs(scores_pdf.score.mean() - scores_pdf.stopped.mean()) < 0.05


def test_churn_scores_are_independent_of_future_lessons_and_partitioning(
    spark, any_dir
):
    cutoff = day("2024-10-06")
    scores_df = predictions.student_churn_scores(spark, any_dir)
    history_df = read_table(spark, any_dir, "lesson").where(
        col("lesson_date") <= cutoff
    )
    history_scores_df = predict_churn(history_df.repartition(5), cutoff)
    assert row_multiset(history_scores_df.drop("stopped")) == row_multiset(
        scores_df.drop("stopped")
    )
    statement = """
        SELECT student_id,
               count(*) FILTER (lesson_date BETWEEN '2024-09-09' AND '2024-10-06')
                   AS recent_lessons,
               count(*) FILTER (lesson_date BETWEEN '2024-11-04' AND '2024-12-01') = 0 AS stopped
        FROM lesson GROUP BY student_id HAVING recent_lessons > 0"""
    assert_matches_sql(
        scores_df.where("score BETWEEN 0 AND 1").drop("score"), any_dir, statement
    )


def test_churn_model_trains_on_only_two_students(spark):
    dates_by_student = {
        1: ["2024-08-01", "2024-10-01"],
        2: ["2024-08-01"],
        3: ["2024-10-02"],
    }
    lessons = [
        (student_id, day(date_str), None, None)
        for student_id in dates_by_student
        for date_str in dates_by_student[student_id]
    ]
    scores_df = predict_churn(create_df(spark, "lesson", lessons), day("2024-10-06"))
    assert sorted(rows(scores_df)) == [(1, 1, 0.5, True), (3, 1, 0.5, True)]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_have_low_within_cluster_variance(request, spark, tables):
    segments_pdf = predictions.student_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.column_stack(
        [np.log(segments_pdf.lessons), segments_pdf.idle_days, segments_pdf.span_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_segments_cover_all_students_and_match_for_identical_features(spark, any_dir):
    segments_df = predictions.student_segments(spark, any_dir)
    statement = f"""
        SELECT student_id, count(*) AS lessons, {sql.TODAY} - max(lesson_date) AS idle_days,
               max(lesson_date) - min(lesson_date) AS span_days
        FROM lesson WHERE lesson_date <= {sql.TODAY} GROUP BY student_id"""
    assert_matches_sql(
        segments_df.where("segment BETWEEN 0 AND 4").drop("segment"), any_dir, statement
    )
    assert len(row_multiset(segments_df.drop("student_id"))) == len(
        row_multiset(segments_df.drop("student_id", "segment"))
    )


@pytest.mark.parametrize("distinct", [1, 2])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, distinct):
    lessons = [(n, AS_OF - timedelta(n % distinct), None, None) for n in range(6)]
    segments_df = segment_students(create_df(spark, "lesson", lessons), AS_OF)
    assert set(row_multiset(segments_df.select("segment"))) == {
        (n,) for n in range(distinct)
    }


def test_fee_estimates_outperform_median_baseline_on_holdout(spark, sample_dir):
    students_df, lessons_df = read_tables(spark, sample_dir, "students", "lesson")
    is_holdout = pmod(xxhash64("student_id"), lit(3)) == 0
    estimates_df = estimate_fees(
        students_df.withColumn("fee", when(~is_holdout, col("fee"))), lessons_df
    )
    actual_fees_df = students_df.where(is_holdout & (col("fee") > 0)).select(
        "student_id", "fee"
    )
    holdout_pdf = (
        estimates_df.drop("fee")
        .join(actual_fees_df, "student_id")
        .toPandas()
        .astype({"fee": float})
    )

    def compute_mape(estimates):
        return ((estimates - holdout_pdf.fee).abs() / holdout_pdf.fee).mean()

    medians = holdout_pdf.groupby("currency").fee.transform("median")
    assert len(holdout_pdf) > 300
    assert compute_mape(holdout_pdf.estimated_fee) <= 0.7 * compute_mape(medians)


def test_fee_estimates_cover_students_with_unique_ids_and_are_deterministic(
    spark, any_dir
):
    estimates_df = predictions.missing_fee_estimates(spark, any_dir)
    statement = f"""
        SELECT student_id, currency, fee, count(*) AS lessons
        FROM (FROM students QUALIFY count(*) OVER (PARTITION BY student_id) = 1)
        JOIN lesson USING (student_id) WHERE {sql.IS_REPORT_CURRENCY} GROUP BY ALL"""
    assert_matches_sql(
        estimates_df.where("estimated_fee > 0").drop("estimated_fee"),
        any_dir,
        statement,
    )
    students_df, lessons_df = read_tables(spark, any_dir, "students", "lesson")
    assert row_multiset(
        estimate_fees(students_df.repartition(3), lessons_df.repartition(5))
    ) == row_multiset(estimates_df)


def test_fee_estimate_is_null_for_currency_without_positive_fees(spark):
    fees = [(Decimal(20), "EUR"), (None, "EUR"), (Decimal(0), "USD"), (None, "USD")]
    students_df = create_df(
        spark, "students", [(n, None, *fee) for n, fee in enumerate(fees)]
    )
    lessons_df = create_df(spark, "lesson", [(n, AS_OF, None, None) for n in range(4)])
    estimates_df = estimate_fees(students_df, lessons_df).select(
        "student_id", "estimated_fee"
    )
    assert dict(rows(estimates_df)) == {0: 20.0, 1: 20.0, 2: None, 3: None}
