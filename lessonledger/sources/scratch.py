"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lessonledger.sources.filesystem import create_temp_folder
from lessonledger.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMP_FOLDERS_BY_ROOT: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in the shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    What is written there lasts as long as this process.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return f"{_get_or_create_temp_folder(spark, root)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark size statistics.
    """
    return write_table(frame, scratch_path(frame.sparkSession, prefix))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _get_or_create_temp_folder(spark: SparkSession, root: str) -> str:
    if root not in _TEMP_FOLDERS_BY_ROOT:
        _TEMP_FOLDERS_BY_ROOT[root] = create_temp_folder(spark, root)
    return _TEMP_FOLDERS_BY_ROOT[root]
