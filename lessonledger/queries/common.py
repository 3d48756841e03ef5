"""Shared query helpers: the default reporting date, input readers and scratch job outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lessonledger.operators.pricing import compute_daily_amounts
from lessonledger.operators.rates import newest_rates
from lessonledger.operators.validation import (
    Batches,
    validate_sheet_batches,
    validate_upload_batches,
)
from lessonledger.plans.nightly import Books
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.store import ParquetStore
from lessonledger.sources.tables import read_table, read_tables, table_path

# Default reporting date for queries.
AS_OF = date(2024, 12, 2)

# Columns present in every report, regardless of which other currencies appear in the data.
REPORT_COLUMNS = ("lesson_date", "eur", "krw", "rub", "usd", "total_eur", "total_krw")


def create_scratch_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Create a scratch store seeded from the ``lesson`` table in ``data_dir``."""
    return ParquetStore(
        spark, scratch_path(spark, "store"), table_path(data_dir, "lesson")
    )


def create_scratch_context(spark: SparkSession, data_dir: str) -> Books:
    """Create a pipeline context with a scratch store, report directory and log directory.

    The price list and exchange rates are read from ``data_dir``.
    """
    return Books(
        create_scratch_store(spark, data_dir),
        *read_tables(spark, data_dir, "students", "fx_payloads"),
        report_dir=scratch_path(spark, "reports"),
        log_dir=scratch_path(spark, "log"),
    )


def read_rates(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Read the latest exchange rates from ``data_dir``."""
    return newest_rates(read_table(spark, data_dir, "fx_payloads"))


def read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lessons and fees from ``data_dir`` and aggregate them by day and currency."""
    return compute_daily_amounts(*read_tables(spark, data_dir, "lesson", "students"))


def read_fetches(spark: SparkSession, data_dir: str) -> Batches:
    """Read and validate the sheet fetches in ``data_dir``."""
    return validate_sheet_batches(read_table(spark, data_dir, "sheet_rows"))


def read_uploads(spark: SparkSession, data_dir: str) -> Batches:
    """Read and validate the uploads in ``data_dir``."""
    return validate_upload_batches(
        *read_tables(spark, data_dir, "uploads", "upload_rows")
    )
