"""Helpers for running streaming queries and upserting their output into plain Parquet tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lessonledger.operators.dedupe import keep_first_per_key
from lessonledger.sources.filesystem import path_exists
from lessonledger.sources.scratch import cached
from lessonledger.sources.tables import read_or_empty

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    The query resumes from its checkpoint. By default it stops after processing all available data,
    which suits scheduled jobs. With a trigger interval like ``every="5 minutes"`` it keeps running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def upsert_by(key_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that inserts new rows and replaces rows with a matching key."""

    def merge(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = changes_df.withColumn("is_old", lit(False)).unionByName(
            current_df.withColumn("is_old", lit(True))
        )
        return keep_first_per_key(combined_df, ["is_old"], key_columns).drop("is_old")

    return merge


@dataclass(frozen=True)
class LiveTable:
    """A Parquet table with one row per key, where updates rewrite only the affected partitions.

    It is partitioned by the date column ``dated_by`` truncated to ``grain`` (``month`` or
    ``year``). A key's date must not change. Without ``dated_by`` the table has a single partition.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: str | None = None
    grain: str = "month"

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty before the first write."""
        df = read_or_empty(self.spark, self.path, f"{self.schema}, period string")
        if periods is not None:
            df = df.filter(col("period").isin(*periods))
        return df.drop("period")

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``; the date range bounds their number."""
        return [row.period for row in df.select(self._period()).distinct().collect()]

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` with its rows.

        Range partitioning combines small periods into one task and splits large ones across
        several, which produces few, evenly sized files.
        """
        (
            df.select("*", self._period())
            .repartitionByRange("period", xxhash64(*df.columns))
            .write.partitionBy("period")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path)
        )

    def upsert(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        journal_dir: str,
        batch_id: int,
    ) -> list[str]:
        """Apply a micro-batch exactly once and return the affected partitions.

        The merged partitions are first staged in ``journal_dir``, which must be kept with the
        stream's checkpoint. A batch replayed after a crash only copies the staged data again, so
        it neither double-counts nor reads a partially overwritten table.
        """
        entry_path = f"{journal_dir}/batch_id={batch_id}"
        with cached(changes_df):
            periods = self.periods_of(changes_df)
            if not periods:
                return periods
            if not all(
                path_exists(self.spark, path)
                for path in (entry_path, f"{journal_dir}/_SUCCESS")
            ):
                if batch_id == 0 and path_exists(self.spark, self.path):
                    raise ValueError(
                        f"a new checkpoint would count {self.path} a second time"
                    )
                _write_journal(
                    merge_fn(self.read(periods), changes_df), journal_dir, batch_id
                )
        self.replace_periods(self.spark.read.schema(self.schema).parquet(entry_path))
        return periods

    def _period(self) -> Column:
        period = trunc(self.dated_by, self.grain) if self.dated_by else lit("all")
        return period.cast("string").alias("period")


def _write_journal(merged_df: DataFrame, journal_dir: str, batch_id: int) -> None:
    """Overwrite the previous batch's journal entry.

    Recovery relies on the ``_SUCCESS`` marker, so it is enabled regardless of the cluster config.
    """
    (
        merged_df.withColumn("batch_id", lit(batch_id))
        .write.partitionBy("batch_id")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(journal_dir)
    )
