"""Maintain the latest valid rate per currency from payloads that may arrive out of order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from lessonledger.operators.rates import validate_payloads, build_rate_history
from lessonledger.sources.logs import write_log
from lessonledger.streaming.sinks import LiveTable, start_stream

logger = logging.getLogger(__name__)


def latest_rates_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of each currency's latest rate and its source payload."""
    schema = "currency string, rate double, payload_id bigint, fetched_at timestamp"
    return LiveTable(spark, path, schema)


def track_latest_rates(
    payloads: DataFrame,
    table: LiveTable,
    log_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert rates from a stream of payloads. Invalid payloads are logged and skipped.

    A currency missing from newer payloads keeps its previous rate.
    """

    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        return _get_latest_per_currency(current.unionByName(changes))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_payloads = (
            validate_payloads(batch_df).filter(col("status") != "ok").drop("rates")
        )
        if skipped_count := write_log(invalid_payloads, log_dir).count():
            logger.warning(
                "passed over %d unusable payloads; see %s", skipped_count, log_dir
            )
        table.upsert(
            _get_latest_per_currency(build_rate_history(batch_df)),
            merge,
            f"{checkpoint_dir}/journal",
            batch_id,
        )

    return start_stream(payloads, upsert_batch, checkpoint_dir, every)


def _get_latest_per_currency(rates: DataFrame) -> DataFrame:
    return (
        rates.groupBy("currency")
        .agg(F.max(struct("fetched_at", "payload_id", "rate")).alias("newest"))
        .select("currency", "newest.rate", "newest.payload_id", "newest.fetched_at")
    )
