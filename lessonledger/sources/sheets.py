"""Parse lesson sheets from fetched cell grids or CSV exports.

Both are read by position: the first four fields of a row are the lesson columns, extra fields are
ignored, and missing fields become empty strings. Row 0 is always treated as the header.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
)

from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sizing import repartition_for_decoding
from lessonledger.sources.folders import with_content

HEADER_ROW = 0

# Records are prefixed with an empty field, because the parser strips a leading byte order mark.
_CSV_SCHEMA = ", ".join(f"{name} string" for name in ("padding", *LESSON_COLUMNS))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_BYTE_ORDER_MARK = r"\x{FEFF}"

# A record ends at an unquoted line ending; an opening quote only counts at the start of a field.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# Most lines contain no quotes and take a single-step fast path.
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]*+'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A{_BYTE_ORDER_MARK})?+({_UNQUOTED_LINE_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

_RECORDS_PER_CHUNK = 2000


def extract_fetched_rows(sheet_rows: DataFrame) -> DataFrame:
    """Extract the lesson columns as strings from fetched sheet rows, including the header."""
    fields = [
        coalesce(get("cells", position), lit("")).alias(name)
        for position, name in enumerate(LESSON_COLUMNS)
    ]
    return sheet_rows.select("sheet_id", "fetched_at", "row_no", *fields)


def parse_csv_exports(files: DataFrame) -> DataFrame:
    """Parse CSV files into numbered rows, including the header, with lesson columns as strings.

    A byte order mark and empty lines are ignored; all other text is preserved. Files are first
    split into records and then parsed by ``from_csv``, because Spark's multi-line file reader
    provides no row numbers, rewrites CRLF inside quotes and merges records on mixed line endings.
    """
    fields = [
        coalesce(col("fields")[name], lit("")).alias(name) for name in LESSON_COLUMNS
    ]
    return (
        _split_csv_records(with_content(files))
        .withColumn(
            "fields", from_csv(concat(lit(","), "record"), _CSV_SCHEMA, _CSV_OPTIONS)
        )
        .select("path", "created_at", "row_no", *fields)
    )


def drop_header(rows: DataFrame) -> DataFrame:
    """Drop the header rows of sheets, exports or workbooks."""
    return rows.filter(col("row_no") != HEADER_ROW)


def _split_csv_records(files: DataFrame) -> DataFrame:
    """Split files into records, repartitioned in chunks so a large file is parsed in parallel."""
    matches = regexp_extract_all(col("content").cast("string"), lit(_RECORD_PATTERN), 1)
    chunk_offsets = sequence(lit(0), size("records"), lit(_RECORDS_PER_CHUNK))
    chunk = F.slice("records", col("start") + 1, _RECORDS_PER_CHUNK)
    chunks = (
        files.select("path", "created_at", array_remove(matches, "").alias("records"))
        .withColumn("start", explode(chunk_offsets))
        .select("path", "created_at", col("start").cast("bigint"), chunk.alias("chunk"))
    )
    return (
        repartition_for_decoding(chunks, "path", "start")
        .select(
            "path", "created_at", "start", posexplode("chunk").alias("offset", "record")
        )
        .withColumn("row_no", col("start") + col("offset"))
    )
