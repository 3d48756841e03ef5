"""Read the tutors' folders as a DataFrame of files, with ``path`` and ``created_at`` columns.

A table of landed files also has ``content``. A file system listing has ``size_bytes`` and ``root``
instead, so that jobs can filter files before opening them; :func:`with_content` then reads the
selected files. The functions in this module accept either schema.

Folders are listed and read on the executors through Arrow's file systems. Spark's built-in file
source would skip empty files and names that start with a dot or an underscore, so an older file
could be mistaken for the latest.
"""

import fnmatch
import sys
from collections.abc import Iterator
from http import HTTPStatus
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from lessonledger.functions.paths import (
    extract_file_name,
    extract_top_folder,
    is_workbook,
)
from lessonledger.sizing import get_shuffle_partitions
from lessonledger.sources.filesystem import qualified_path
from lessonledger.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, created_at timestamp, size_bytes bigint, root string"

_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("modified_nanos", pa.int64()),
        ("size_bytes", pa.int64()),
    ]
)


def read_folders(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Return a snapshot listing of the files under ``root`` whose name matches ``pattern``.

    Paths are relative to the root. ``created_at`` is the modification time, the only timestamp
    available on every file system. One task lists the root; its subfolders are listed in parallel.
    """
    root = qualified_path(spark, root)

    def expand(entries: DataFrame, recursive: bool) -> DataFrame:
        return entries.mapInArrow(
            lambda batches: _expand_folders(batches, root, recursive),
            from_arrow_schema(_ENTRY_SCHEMA),
        )

    root_df = spark.createDataFrame(
        pa.Table.from_pylist([{"path": "", "is_folder": True}], _ENTRY_SCHEMA)
    )
    entries = expand(
        expand(root_df, False).repartition(get_shuffle_partitions(spark), "path"), True
    )
    matches_pattern = extract_file_name(col("path")).rlike(
        rf"\A{fnmatch.translate(pattern)}"
    )
    files = entries.where(matches_pattern & ~col("is_folder")).select(
        "path",
        timestamp_micros(expr("modified_nanos div 1000")).alias("created_at"),
        "size_bytes",
        lit(root).alias("root"),
    )
    return materialize(files, "listing")


def with_content(files: DataFrame) -> DataFrame:
    """Add the ``content`` column if missing. Files deleted since the listing get empty content."""
    if "content" in files.columns:
        return files
    schema = StructType([*files.schema, StructField("content", BinaryType())])
    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return repartitioned.mapInArrow(_read_file_contents, schema)


def files_to_payloads(files: DataFrame) -> DataFrame:
    """Convert files that each hold one rate service response to the ``fx_payloads`` schema."""
    return with_content(files).select(
        xxhash64("path").alias("payload_id"),
        col("created_at").alias("fetched_at"),
        lit(HTTPStatus.OK.value).alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def list_workbooks(files: DataFrame) -> DataFrame:
    """List all workbooks, including corrupt ones, with their timestamps and sizes."""
    path = col("path")
    size = (
        col("size_bytes") if "size_bytes" in files.columns else octet_length("content")
    )
    return files.where(is_workbook(path)).select(
        "path",
        extract_top_folder(path).alias("folder"),
        extract_file_name(path).alias("file_name"),
        "created_at",
        size.cast("bigint").alias("size_bytes"),
    )


def get_latest_per_folder(files: DataFrame) -> DataFrame:
    """Return each folder's latest workbook (null if it has none) and workbook count.

    Ties are broken by descending path. File content is not read.
    """
    path = col("path")
    return (
        files.where(path.contains("/"))
        .groupBy(extract_top_folder(path).alias("folder"))
        .agg(
            F.max(when(is_workbook(path), struct("created_at", "path"))).alias(
                "newest"
            ),
            count_if(is_workbook(path)).alias("workbooks"),
        )
        .select("folder", "newest.path", "newest.created_at", "workbooks")
    )


def filter_latest_workbooks(files: DataFrame) -> DataFrame:
    """Keep only the latest workbook in each folder."""
    # Without the hint, Spark broadcasts all paths or sorts file content in a sort-merge join.
    latest = get_latest_per_folder(files).hint("shuffle_hash")
    return files.join(latest, ["path", "created_at"], "left_semi")


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    file_system, base = fs.FileSystem.from_uri(quote(root, safe=":/@"))
    return file_system, base.rstrip("/") + "/"


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield file entries unchanged and replace each folder entry with its listing."""
    file_system, base = _resolve_file_system(root)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for folder in batch["path"].filter(is_folder).to_pylist():
            listing = file_system.get_file_info(
                fs.FileSelector(base + folder, recursive=recursive)
            )
            entries = [
                (entry.path[len(base) :], not entry.is_file, entry.mtime_ns, entry.size)
                for entry in listing
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per file, so that a task holds only one file in memory at a time."""
    file_systems = {}
    for batch in batches:
        for row_index, file in enumerate(batch.select(["root", "path"]).to_pylist()):
            if file["root"] not in file_systems:
                file_systems[file["root"]] = _resolve_file_system(file["root"])
            file_system, base = file_systems[file["root"]]
            try:
                with file_system.open_input_file(base + file["path"]) as stream:
                    content = stream.read()
            except FileNotFoundError:
                content = b""
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content])
            )
