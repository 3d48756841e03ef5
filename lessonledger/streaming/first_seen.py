"""Deduplicate full nightly sheet snapshots into one record per lesson."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit
from pyspark.sql.streaming import StreamingQuery

from lessonledger.functions.dates import utc_date
from lessonledger.operators.validation import parse_positional_rows, filter_valid_rows
from lessonledger.schemas import LESSON_KEY
from lessonledger.sources.sheets import extract_fetched_rows
from lessonledger.streaming.sinks import LiveTable, start_stream


def first_seen_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of each lesson's first and last seen times, send count and days late."""
    schema = (
        "student_id bigint, lesson_date date, lesson_type string, first_seen timestamp, "
        "last_seen timestamp, times_sent bigint, days_late int"
    )
    return LiveTable(spark, path, schema, dated_by="lesson_date")


def track_first_seen(
    sheet_rows: DataFrame,
    table: LiveTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of sheet rows into the table, dropping only rows with an invalid ID or date.

    Lesson state must never expire, so it is kept in the table rather than an executor state store.
    """

    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        days_late = date_diff(utc_date(col("first_seen")), "lesson_date")
        occurrences = current.drop("days_late").unionByName(changes)
        return _aggregate_first_seen(occurrences).withColumn("days_late", days_late)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _aggregate_first_seen(batch_df),
            merge,
            f"{checkpoint_dir}/journal",
            batch_id,
        )

    occurrences = filter_valid_rows(
        parse_positional_rows(extract_fetched_rows(sheet_rows))
    ).select(
        *LESSON_KEY,
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
        lit(1).alias("times_sent"),
    )
    return start_stream(occurrences, upsert_batch, checkpoint_dir, every)


def _aggregate_first_seen(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*LESSON_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_sent").alias("times_sent"),
    )
