"""Helpers for submitted file paths (``folder/name``), relative to the tutors' root folder."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

# Match files directly inside a folder with a lowercase extension, excluding Excel lock files.
_WORKBOOK_PATH_PATTERN = r"\A[^/]*/(?!~\$)[^/]*\.xlsx\z"


def extract_top_folder(path: Column) -> Column:
    """Return the segment before the first slash, or the whole path if it has no slash."""
    return substring_index(path, "/", 1)


def extract_file_name(path: Column) -> Column:
    """Return the segment after the last slash."""
    return substring_index(path, "/", -1)


def is_workbook(path: Column) -> Column:
    """Return whether the path points to a workbook that should be loaded."""
    return path.rlike(_WORKBOOK_PATH_PATTERN)
