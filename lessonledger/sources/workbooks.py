"""Parse lesson rows from ``.xlsx`` workbooks on the executors.

A workbook is a zip archive and is not splittable, so the unit of parallelism is the file. The
format limits a worksheet to 1,048,576 rows, which a task buffers in compact Arrow batches until it
knows that the file is not corrupt.
"""

import io
import itertools
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lessonledger.functions.dates import iso_date
from lessonledger.functions.paths import is_workbook
from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sizing import repartition_for_decoding
from lessonledger.sources.folders import with_content
from lessonledger.sources.sheets import HEADER_ROW

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SHEET_ROWS = 1_048_576
_ROWS_PER_BATCH = 4096

# Epochs of Excel's two date systems. The 1900 system includes the nonexistent 1900-02-29 as serial
# number 60. Its serial number 2,958,465 is 9999-12-31.
_EPOCH_1900 = "1899-12-30"
_EPOCH_1904 = "1904-01-01"
_PHANTOM_LEAP_DAY = 60
_LAST_DAY_NUMBER = 2_958_465

_CELL_TYPE = pa.struct([("text", pa.string()), ("is_number", pa.bool_())])
_DECODED_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("created_micros", pa.int64()),
        ("row_no", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("error", pa.string()),
        ("date1904", pa.bool_()),
        *[(name, _CELL_TYPE) for name in LESSON_COLUMNS],
    ]
)
_DECODED_ROW_TYPE = pa.struct(_DECODED_SCHEMA)

# Errors that zip and XML parsing raise for truncated, corrupt, encrypted or non-xlsx files.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Cell = tuple[str, bool]


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse the first worksheet of each workbook in ``files``, with the lesson columns as strings.

    Each workbook produces a row 0 containing its ``header``, or the ``error`` if it could not be
    read. Data rows run from 1 to the last non-empty row, including any blank rows in between.
    Columns are matched by exact header name; missing columns and empty cells are null.
    """
    workbooks = with_content(
        repartition_for_decoding(files.where(is_workbook(col("path"))), "path")
    ).select("path", unix_micros("created_at").alias("created_micros"), "content")
    decoded = workbooks.mapInArrow(
        _decode_workbooks, from_arrow_schema(_DECODED_SCHEMA)
    )
    return decoded.select(
        "path",
        timestamp_micros("created_micros").alias("created_at"),
        "row_no",
        "header",
        "error",
        _cell_text(col("student_id")).alias("student_id"),
        _date_text(col("lesson_date"), col("date1904")).alias("lesson_date"),
        _cell_text(col("lesson_type")).alias("lesson_type"),
        _cell_text(col("student_name")).alias("student_name"),
    )


def _cell_text(cell: Column) -> Column:
    """Return a cell's text, normalizing integer-valued numeric cells to plain digits."""
    number = when(cell["is_number"], cell["text"].try_cast("decimal(38,12)"))
    digits = when(number == floor(number), floor(number).cast("string"))
    return coalesce(digits, cell["text"])


def _date_text(cell: Column, date1904: Column) -> Column:
    """Format an Excel serial date as ``yyyy-MM-dd``, dropping the time. Text is left unchanged."""
    serial = when(cell["is_number"], cell["text"].try_cast("double"))
    days = when((serial >= 0) & (serial < _LAST_DAY_NUMBER + 1), serial.try_cast("int"))
    parsed_date = when(date1904, date_add(lit(_EPOCH_1904), days)).otherwise(
        date_add(lit(_EPOCH_1900), days + (days < _PHANTOM_LEAP_DAY).cast("int"))
    )
    return coalesce(iso_date(parsed_date), cell["text"])


def _decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, created_micros, content in zip(*batch.columns):
            metadata = {"path": path.as_py(), "created_micros": created_micros.as_py()}
            try:
                decoded = _to_record_batches(
                    metadata, _iter_lesson_rows(content.as_py())
                )
            except _CORRUPT_WORKBOOK_ERRORS as exc:
                error = f"{type(exc).__name__}: {exc}"
                decoded = _to_record_batches(
                    metadata, [{"row_no": HEADER_ROW, "error": error}]
                )
            yield from decoded


def _to_record_batches(metadata: dict, rows: Iterable[dict]) -> list[pa.RecordBatch]:
    return [
        pa.RecordBatch.from_struct_array(
            pa.array([metadata | row for row in chunk], _DECODED_ROW_TYPE)
        )
        for chunk in itertools.batched(rows, _ROWS_PER_BATCH)
    ]


def _iter_lesson_rows(content: bytes) -> Iterator[dict]:
    """Yield a workbook's data rows as they are read, followed by its header row."""
    header, column_numbers, prev_row_no = [], {}, -1
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings, date1904 = _open_first_tab(archive)
        for row_no, cells in _iter_non_empty_rows(archive, sheet_path, shared_strings):
            if row_no <= prev_row_no:
                raise ValueError(f"row {row_no + 1} is out of order")
            if row_no == HEADER_ROW:
                header = [text for text, _ in cells.values()]
                column_numbers = {
                    text: col_no
                    for col_no, (text, _) in sorted(cells.items(), reverse=True)
                }
            else:
                yield from (
                    {"row_no": i}
                    for i in range(max(prev_row_no, HEADER_ROW) + 1, row_no)
                )
                lesson = {
                    name: cells.get(column_numbers.get(name)) for name in LESSON_COLUMNS
                }
                yield {"row_no": row_no, "date1904": date1904, **lesson}
            prev_row_no = row_no
    yield {"row_no": HEADER_ROW, "header": header}


def _open_first_tab(archive: zipfile.ZipFile) -> tuple[str, list[str], bool]:
    """Return the first worksheet's path, the shared strings, and the 1904 date system flag."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    parts_by_id, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _join_text_runs(item) for item in _iter_elements(archive, part, "si")
            ]
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.findall("{*}workbookPr")
    )
    return parts_by_id[rel_id], shared_strings, date1904


def _iter_non_empty_rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each non-empty row's zero-based index and its cells, keyed by column number."""
    sheet_row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        sheet_row_no = int(row.get("r", sheet_row_no + 1))
        if not 1 <= sheet_row_no <= _MAX_SHEET_ROWS:
            raise ValueError(f"row {sheet_row_no} lies outside the sheet")
        cells, col_no = {}, 0
        for cell in row:
            col_no = _column_number(cell.get("r", "")) or col_no + 1
            cell_type = cell.get("t", "n")
            if text := _read_cell_value(cell, cell_type, shared_strings):
                cells[col_no] = (text, cell_type == "n")
        if cells:
            yield sheet_row_no - 1, cells


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream an XML part's elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_cell_value(
    cell: ElementTree.Element, cell_type: str, shared_strings: list[str]
) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _join_text_runs(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return None


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text or rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _column_number(cell_ref: str) -> int:
    """Return a cell reference's column number: 1 for ``A7``, 28 for ``AB7``, 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
