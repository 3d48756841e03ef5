"""Machine learning queries. The forecast and churn models are backtested against actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lessonledger.models import segments
from lessonledger.models.churn import predict_churn
from lessonledger.models.fees import estimate_fees
from lessonledger.models.forecast import forecast_revenue
from lessonledger.queries.common import AS_OF, read_amounts
from lessonledger.sources.tables import read_table, read_tables


def revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast daily revenue for the last four weeks from earlier data, alongside the actuals."""
    return forecast_revenue(
        read_amounts(spark, data_dir), as_of - timedelta(weeks=4, days=1)
    )


def student_churn_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict churn probability per active student as of eight weeks ago, with actual outcomes."""
    lessons = read_table(spark, data_dir, "lesson")
    return predict_churn(lessons, as_of - timedelta(weeks=8, days=1))


def student_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster students into five segments by lesson volume, tenure and recency."""
    return segments.segment_students(read_table(spark, data_dir, "lesson"), as_of)


def missing_fee_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's fee to value the unpriced lessons that the reports count as free."""
    return estimate_fees(*read_tables(spark, data_dir, "students", "lesson"))
