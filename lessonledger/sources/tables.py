"""Parquet table I/O, with explicit schemas for batch and streaming reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.streaming import DataStreamReader

from lessonledger.schemas import TABLE_SCHEMAS
from lessonledger.sources.filesystem import path_exists


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a stream. The path does not have to exist yet."""
    # Use a glob, because a literal streaming source path must be an existing folder.
    folder, slash, name = path.rstrip("/").rpartition("/")
    return (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{folder}{slash}{{{name}}}")
    )


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that includes files over a week old, unlike Spark's default."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
