"""File system utilities for operations other than reading and writing tables.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import json
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a library-managed folder, or ``[]`` if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def get_path_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for detecting changes to a file or to the set of files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()}-{summary.getLength()}-{modified_at}"


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file written by this run to its final path, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, src)
    if path_exists(spark, dst) or not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, dst)[1]
    ):
        raise OSError(f"could not rename {src} to {dst}")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent``. Only the new folder is deleted on process exit."""
    path = f"{parent.rstrip('/')}/lessonledger-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not make {path}")
    file_system.deleteOnExit(hadoop_path)
    return path


def write_commit(spark: SparkSession, folder: str, metadata: dict) -> None:
    """Atomically write the next numbered JSON commit file to a folder.

    Write the tables it references first, as this file is what commits them.
    """
    temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(json.dumps(metadata).encode())
    commit_number = max(_list_commit_numbers(spark, folder), default=0) + 1
    rename(spark, temp_path, f"{folder}/{commit_number}.json")


def read_latest_commit(spark: SparkSession, folder: str) -> dict:
    """Return the metadata of the folder's latest commit, or an empty dict if there is none."""
    commit_numbers = _list_commit_numbers(spark, folder)
    if not commit_numbers:
        return {}
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{max(commit_numbers)}.json"
    )
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def _list_commit_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = list_names(spark, folder)
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
