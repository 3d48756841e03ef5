"""Weekly revenue per currency, updated incrementally from a stream of lessons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lessonledger.functions.dates import week_end
from lessonledger.functions.money import MONEY_TYPE
from lessonledger.operators.pricing import aggregate_billing, compute_period_amounts
from lessonledger.streaming.sinks import LiveTable, start_stream


def weekly_amounts_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of billed lessons and fees per week and currency."""
    schema = f"week_end date, currency string, lessons bigint, amount {MONEY_TYPE}"
    return LiveTable(spark, path, schema, dated_by="week_end", grain="year")


def track_weekly_amounts(
    lessons: DataFrame,
    students: DataFrame,
    table: LiveTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of lessons into the weekly totals in ``table``.

    Pricing runs as a batch join on each micro-batch, because a stream-static join could not
    handle the skew from a large account.
    """

    def merge_amounts(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return aggregate_billing(current_df.unionByName(changes_df), "week_end")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        amounts_df = compute_period_amounts(batch_df, students, "week_end")
        table.upsert(amounts_df, merge_amounts, f"{checkpoint_dir}/journal", batch_id)

    lesson_weeks_df = lessons.select(
        "student_id", week_end(col("lesson_date")).alias("week_end")
    )
    return start_stream(lesson_weeks_df, process_batch, checkpoint_dir, every)
