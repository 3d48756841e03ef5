"""Audit logs of what a job accepted and rejected, stored as tables to scale to any size."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from lessonledger.sources.tables import read_or_empty, write_table


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def write_log(entries: DataFrame, log_dir: str) -> DataFrame:
    """Write entries to a new ``run=...`` partition and return it; ``log_dir`` holds all runs."""
    return write_table(entries, f"{log_dir}/run={generate_run_id()}")


def log_new_entries(entries: DataFrame, log_dir: str, key: Sequence[str]) -> DataFrame:
    """Append the entries whose key is not already in the log, and return the full log."""
    spark = entries.sparkSession
    schema = ", ".join(f"{name} {dtype}" for name, dtype in entries.dtypes)
    write_log(
        entries.join(read_or_empty(spark, log_dir, schema), list(key), "left_anti"),
        log_dir,
    )
    return read_or_empty(spark, log_dir, schema).select(*entries.columns)
