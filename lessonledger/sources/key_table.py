"""Store join keys in a bucketed Parquet table that Spark can join without a shuffle or sort.

Spark reads bucketing metadata only from the catalog, so the files are temporarily registered as an
external table. Dropping that table leaves the files, and the DataFrames read from it, intact.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lessonledger.sizing import get_shuffle_partitions, small_splits
from lessonledger.sources.filesystem import qualified_path

# Each join task builds a hash table for one bucket, at about 100 bytes per key.
_KEYS_PER_BUCKET = 1_000_000


def write_key_table(keys: DataFrame, path: str) -> int:
    """Write the distinct rows, bucketed by all columns, and return the number of buckets."""
    spark = keys.sparkSession
    num_buckets = max(
        math.ceil(keys.count() / _KEYS_PER_BUCKET), get_shuffle_partitions(spark)
    )
    # Nearly all keys are unique, so deduplicating before the shuffle would hash whole input splits.
    distinct_keys = keys.repartition(num_buckets, *keys.columns).distinct()
    writer = distinct_keys.write.bucketBy(num_buckets, *keys.columns)
    with small_splits(spark), _temp_catalog_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualified_path(spark, path)
        )
    return num_buckets


def read_key_table(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a bucketed table written by :func:`write_key_table`."""
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    location = qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(schema.names)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).hint("shuffle_hash")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"lessonledger_keys_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
