"""Error counts per tutor folder and day, from separate streams of uploads and upload rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lessonledger.functions.dates import utc_date
from lessonledger.functions.paths import extract_top_folder
from lessonledger.operators.validation import (
    ROW_COUNT_COLUMNS,
    parse_upload_rows,
    build_row_count_aggs,
)
from lessonledger.streaming.sinks import LiveTable, upsert_by, start_stream

_COUNTS_SCHEMA = "folder string, upload_date date, data_rows bigint, bad_dates bigint, bad_ids bigint"


def upload_counts_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of row, invalid date and invalid ID counts per folder and upload date."""
    return LiveTable(spark, path, _COUNTS_SCHEMA, dated_by="upload_date")


def monitor_uploads(
    uploads: DataFrame,
    upload_rows: DataFrame,
    table: LiveTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count rows by their upload's folder and date, whether the upload or its rows arrive first.

    With unbounded lateness, a stream-stream join would keep every row in state indefinitely and
    put all rows of a large upload in one partition. Instead, both streams are unioned into one
    aggregation, whose state is a few counters per upload.
    """
    upload_metadata_df = uploads.select(
        "upload_id",
        extract_top_folder(col("path")).alias("folder"),
        utc_date(col("created_at")).alias("upload_date"),
    )
    counts_df = (
        parse_upload_rows(upload_rows)
        .unionByName(upload_metadata_df, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            F.max("folder").alias("folder"),
            F.max("upload_date").alias("upload_date"),
            *build_row_count_aggs(),
        )
        .filter(col("upload_date").isNotNull() & (col("data_rows") > 0))
    )
    per_upload_table = LiveTable(
        table.spark,
        f"{checkpoint_dir}/matched",
        f"upload_id bigint, {_COUNTS_SCHEMA}",
        table.dated_by,
        table.grain,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal_dir = f"{checkpoint_dir}/journal"
        if periods := per_upload_table.upsert(
            batch_df, upsert_by(["upload_id"]), journal_dir, batch_id
        ):
            sums = [F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]
            table.replace_periods(
                per_upload_table.read(periods)
                .groupBy("folder", "upload_date")
                .agg(*sums)
            )

    return start_stream(counts_df, process_batch, checkpoint_dir, every)
