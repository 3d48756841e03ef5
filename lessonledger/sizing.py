"""Partition and input split sizing. These helpers affect performance only, not results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lessonledger.sources.filesystem import get_file_size

# A task needs 100 to 200 bytes per row for sorting or hashing.
_ROWS_PER_TASK = 500_000

# Lessons compress to 5 to 12 bytes each, so Spark's default 128 MB split can exceed 20M rows.
_BYTES_PER_SPLIT = 16 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and limits the number of rows per task."""
    return max(math.ceil(rows / _ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def partitions_for_tables(*tables: DataFrame) -> int:
    """Apply :func:`partitions_for_rows` to the total row count. Runs counts; pass plain scans."""
    return partitions_for_rows(
        tables[0].sparkSession, sum(table.count() for table in tables)
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size within a ``with`` block.

    A task that shuffles into more than 200 partitions buffers its entire input, so small shuffle
    partitions alone do not bound its memory. A split size already within the cap is unchanged.
    """
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(original_split_size) <= _BYTES_PER_SPLIT:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _BYTES_PER_SPLIT)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


def repartition_for_decoding(df: DataFrame, *by: str) -> DataFrame:
    """Repartition files or file chunks if the scan would leave some cores idle.

    Decoding costs far more per byte than scanning, which Spark's split sizing ignores. Tables with
    at least one file per core are unchanged to avoid shuffling large inputs. For a few large files,
    the partition count scales with their total size to keep the input per task bounded.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    num_splits = math.ceil(
        sum(get_file_size(spark, file) for file in files) / _BYTES_PER_SPLIT
    )
    return df.repartition(max(num_splits, num_cores), *by)
