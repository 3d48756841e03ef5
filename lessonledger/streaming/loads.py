"""Load files incrementally as they arrive.

The checkpoint tracks processed file versions, and the store tracks existing lessons. These streams
are therefore stateless and idempotent: a modified file is revalidated, and a replayed file adds
no rows, even under a different name.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lessonledger.operators.validation import Batches, export_batches
from lessonledger.plans.loading import LoadResult, RejectedBatchError, load_batches
from lessonledger.plans.nightly import Books
from lessonledger.sources.folders import LISTING_SCHEMA
from lessonledger.sources.logs import generate_run_id
from lessonledger.sources.store import LessonStore
from lessonledger.sources.tables import read_or_empty, stream_parquet
from lessonledger.streaming.sinks import start_stream

FILES_PER_BATCH = 10_000


def stream_file_versions(
    listing: DataFrame, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Record the new file versions in a file system listing, and stream all recorded versions.

    Spark's file source tracks only paths. Here a changed modification time or size counts as a new
    version. Versions are stored under ``checkpoint_dir``, in one Parquet file per micro-batch.
    """
    spark = listing.sparkSession
    versions_dir = f"{checkpoint_dir}/versions"
    known_versions = read_or_empty(spark, versions_dir, LISTING_SCHEMA)
    new_versions = listing.join(
        known_versions, ["path", "created_at", "size_bytes"], "left_anti"
    )
    if not new_versions.isEmpty():
        writer = new_versions.orderBy("created_at", "path").write
        writer.option("maxRecordsPerFile", files_per_batch).parquet(
            f"{versions_dir}/listing={generate_run_id()}"
        )
    return stream_parquet(
        spark, f"{versions_dir}/listing=*", LISTING_SCHEMA, files_per_batch=1
    )


def watch_files(
    files: DataFrame,
    to_batches: Callable[[DataFrame], Batches],
    store: LessonStore,
    log_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    on_load: Callable[[LoadResult], None] | None = None,
) -> StreamingQuery:
    """Load a stream of whole files or uploads, logging each version's validation result once."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        result = load_batches(to_batches(batch_df), store, log_dir, log_once=True)
        if on_load:
            on_load(result)

    return start_stream(files, process_batch, checkpoint_dir, trigger_interval)


def refresh_from_exports(
    exports: DataFrame,
    context: Books,
    checkpoint_dir: str,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV exports that arrived since the last run, then overwrite the three reports.

    If a ``strict`` run rejects a file, it fails without updating the reports. It still loads the
    valid files, because a stream that failed on an invalid file would never advance past it.
    """
    results: list[LoadResult] = []
    watch_files(
        exports,
        export_batches,
        context.store,
        context.log_dir,
        checkpoint_dir,
        on_load=results.append,
    ).awaitTermination()
    if strict and (
        rejected_count := sum(result.rejected_batches for result in results)
    ):
        raise RejectedBatchError(
            f"rejected {rejected_count} files; see {context.log_dir}"
        )
    return context.publish(as_of)
