"""Load incoming lessons into a store."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lessonledger.functions.money import zero_if_null
from lessonledger.operators.dedupe import (
    deduplicate_lessons,
    deduplicate_new_rows,
    keep_first_per_key,
)
from lessonledger.operators.validation import (
    ARRIVAL_ORDER,
    BATCH_KEY,
    Batches,
    is_accepted,
    workbook_batches,
)
from lessonledger.schemas import LESSON_COLUMNS, LESSON_KEY
from lessonledger.sizing import partitions_for_rows, small_splits
from lessonledger.sources.folders import filter_latest_workbooks
from lessonledger.sources.logs import log_new_entries, write_log
from lessonledger.sources.scratch import cached, materialize
from lessonledger.sources.sheets import drop_header
from lessonledger.sources.store import LessonStore
from lessonledger.sources.tables import write_table
from lessonledger.sources.workbooks import parse_workbooks

logger = logging.getLogger(__name__)


class RejectedBatchError(ValueError):
    """Raised when a strict load encounters an invalid batch. No lessons are stored."""


@dataclass(frozen=True)
class LoadResult:
    """Batch counts, appended lessons and logged validation results from a load."""

    batches: int
    rejected_batches: int
    appended: DataFrame
    verdicts: DataFrame


def load_batches(
    batches: Batches,
    store: LessonStore,
    log_dir: str,
    key: Sequence[str] = LESSON_KEY,
    strict: bool = False,
    log_once: bool = False,
) -> LoadResult:
    """Validate batches and append new lessons from the accepted ones to the store.

    Validation results are written to a new table under ``log_dir`` before any lessons are stored.
    With ``log_once``, batches already in the log are not logged again. Rejected batches are
    skipped, or abort the load if ``strict`` is set. Lessons are deduplicated against the store
    itself, so reruns are idempotent, even after an interrupted load.
    """
    spark = batches.rows.sparkSession
    get_known_keys = inheritable_thread_target(spark)(store.known_keys)
    with small_splits(spark), cached(batches.rows), ThreadPoolExecutor(1) as pool:
        # Build any missing key index concurrently with validation, unless validation may abort.
        keys_future = None if strict else pool.submit(get_known_keys, key)
        if log_once:
            validation_results = materialize(batches.verdicts.distinct(), "verdicts")
            log_new_entries(validation_results, log_dir, BATCH_KEY)
        else:
            validation_results = write_log(batches.verdicts, log_dir)
        batch_count, row_count, rejected_count, first_date, last_date = (
            validation_results.agg(
                count("*"),
                F.sum("data_rows"),
                count_if(~is_accepted()),
                F.min(when(is_accepted(), col("first_date"))),
                F.max(when(is_accepted(), col("last_date"))),
            ).first()
        )
        if rejected_count:
            message = (
                f"rejected {rejected_count} of {batch_count} batches; see {log_dir}"
            )
            if strict:
                raise RejectedBatchError(message)
            logger.warning(message)
        known_keys = keys_future.result() if keys_future else store.known_keys(key)
        if first_date is None:
            return LoadResult(
                batch_count, rejected_count, store.read().limit(0), validation_results
            )

        if "lesson_date" in key:
            in_range = col("lesson_date").between(str(first_date), str(last_date))
            known_keys = [keys_df.filter(in_range) for keys_df in known_keys]
        num_partitions = partitions_for_rows(
            validation_results.sparkSession, batch_count + row_count
        )
        accepted_rows = (
            batches.judged_as(validation_results)
            .dealt_over(num_partitions)
            .accepted_rows()
        )
        appended = store.append(
            deduplicate_new_rows(
                accepted_rows, known_keys, ARRIVAL_ORDER, key, num_partitions
            )
        )
    logger.info("loaded %d batches", batch_count - rejected_count)
    return LoadResult(batch_count, rejected_count, appended, validation_results)


def load_newest_workbooks(
    files: DataFrame, store: LessonStore, log_dir: str, strict: bool = False
) -> LoadResult:
    """Load the latest workbook from each drop folder, skipping folders that have none.

    An invalid workbook has no fallback, since an older one would reintroduce stale lessons.
    """
    return load_batches(
        workbook_batches(filter_latest_workbooks(files)), store, log_dir, strict=strict
    )


def load_and_count(batches: Batches, store: LessonStore, log_dir: str) -> DataFrame:
    """Load batches and return daily row counts read from the store before and after the load."""
    counts_before = materialize(store.rows_per_day(), "rows-per-day")
    load_batches(batches, store, log_dir)
    rows_before = zero_if_null("count")
    return (
        store.rows_per_day()
        .withColumnRenamed("count", "rows_after")
        .join(counts_before, "lesson_date", "left")
        .select(
            "lesson_date",
            rows_before.alias("rows_before"),
            (col("rows_after") - rows_before).alias("inserted"),
            "rows_after",
        )
    )


def scan_workbooks(files: DataFrame, log_dir: str) -> DataFrame:
    """Return unvalidated data rows from all workbooks, logging files that cannot be opened."""
    parsed_rows = materialize(parse_workbooks(files), "workbook-rows")
    errors = parsed_rows.select("path", "created_at", "error").dropna(subset="error")
    if error_count := write_log(errors, log_dir).count():
        logger.warning("could not open %d workbooks; see %s", error_count, log_dir)
    return drop_header(parsed_rows).select("path", "row_no", *LESSON_COLUMNS)


def rebuild_store(sheets: Batches, uploads: Batches, path: str) -> DataFrame:
    """Write a new store from all accepted fetches and uploads, recording each lesson's source.

    Deduplication keeps the earliest row per lesson, preferring sheets over uploads on ties.
    """
    sheet_rows = sheets.accepted_rows().withColumn("source", lit("sheet"))
    upload_rows = uploads.accepted_rows().withColumn("source", lit("upload"))
    rows = sheet_rows.unionByName(upload_rows).select(
        *LESSON_COLUMNS,
        "source",
        col("batch_id").alias("source_id"),
        "arrived_at",
        "row_no",
    )
    return write_table(
        keep_first_per_key(rows, ["arrived_at", "source", "source_id", "row_no"]), path
    )


def dedupe_store(lessons: DataFrame, path: str) -> DataFrame:
    """Write deduplicated lessons to a new store, leaving the original unchanged."""
    return write_table(deduplicate_lessons(lessons), path)
