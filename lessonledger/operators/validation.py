"""Validate incoming lessons. Each batch is accepted or rejected as a whole.

Lessons come from four sources: fetched sheets, CSV exports, decoded uploads and workbook files.
Each is normalized to :class:`Batches` so that all sources share the same downstream logic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    inline,
    lit,
    size,
    struct,
    when,
)

from lessonledger.functions.dates import coerce_date, dotted_date
from lessonledger.functions.text import is_blank, parse_student_id
from lessonledger.operators.joins import JoinType, lookup_join
from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sources.sheets import (
    HEADER_ROW,
    parse_csv_exports,
    extract_fetched_rows,
)
from lessonledger.sources.workbooks import parse_workbooks

BATCH_KEY = ("arrived_at", "batch_id")
ARRIVAL_ORDER = (*BATCH_KEY, "row_no")
ROW_COUNT_COLUMNS = ("data_rows", "bad_dates", "bad_ids")


def is_accepted() -> Column:
    """Return a predicate on ``Batches.verdicts`` matching batches that passed validation."""
    return col("verdict") == "ok"


@dataclass(frozen=True)
class Batches:
    """Batches of incoming lessons, each identified by ``arrived_at`` and ``batch_id``.

    ``rows`` contains the ``key`` columns, ``row_no``, ``is_data`` (false for a header) and the
    lesson columns, with unparseable ids and dates set to null.

    ``verdicts`` contains one validation result per batch: ``data_rows``, ``bad_dates``,
    ``bad_ids``, ``first_bad_row``, ``first_date``, ``last_date``, ``verdict`` and ``reason``
    (null when the verdict is ``ok``).

    ``partitions``, if set, is the partition count for joining rows to their validation results.
    """

    rows: DataFrame
    verdicts: DataFrame
    key: tuple[str, ...] = BATCH_KEY
    partitions: int | None = None

    def dealt_over(self, num_partitions: int) -> "Batches":
        """Return a copy whose joins use ``num_partitions`` partitions.

        This avoids holding all validation results in one task or sorting the rows.
        """
        return replace(self, partitions=num_partitions)

    def judged_as(self, validation_results: DataFrame) -> "Batches":
        """Return a copy that uses materialized validation results to avoid recomputing them."""
        return replace(self, verdicts=validation_results)

    def accepted(self) -> DataFrame:
        """Return ``arrived_at`` and ``batch_id`` for each accepted batch."""
        return self.verdicts.filter(is_accepted()).select(*BATCH_KEY)

    def rows_of(self, batches: DataFrame) -> DataFrame:
        """Inner-join the data rows to ``batches``, including any extra columns it has."""
        return self._join(batches, "inner")

    def accepted_rows(self) -> DataFrame:
        """Return the lessons from accepted batches, including the ``ARRIVAL_ORDER`` columns."""
        if self.key != BATCH_KEY:
            return self.rows_of(self.accepted())
        # No validation columns are needed, so anti-join the much smaller set of rejected batches.
        return self._join(
            self.verdicts.filter(~is_accepted()).select(*BATCH_KEY), "left_anti"
        )

    def salvaged_rows(self) -> DataFrame:
        """Return valid lessons from all batches with a complete header, even rejected ones."""
        usable = self.verdicts.filter(col("verdict").isin("ok", "bad_date", "bad_id"))
        return self.rows_of(usable.select(*BATCH_KEY)).dropna(
            subset=["student_id", "lesson_date"]
        )

    def _join(self, batches: DataFrame, how: JoinType) -> DataFrame:
        data_rows = self.rows.filter("is_data").drop("is_data")
        return lookup_join(
            data_rows, batches, self.key, "row_no", how, partitions=self.partitions
        )


def validate_sheet_batches(sheet_rows: DataFrame) -> Batches:
    """Validate each fetch of an online sheet as one batch. Dates must be dot-separated."""
    renames = {"fetched_at": "arrived_at", "sheet_id": "batch_id"}
    rows = parse_positional_rows(
        extract_fetched_rows(sheet_rows).withColumnsRenamed(renames)
    )
    return Batches(
        rows,
        _with_validation_result(
            rows.groupBy(*BATCH_KEY).agg(*_build_batch_stats_aggs()),
            _build_row_checks(),
        ),
    )


def export_batches(files: DataFrame) -> Batches:
    """Validate each CSV file as one batch, including empty files. Dates must be dot-separated."""
    renames = {"created_at": "arrived_at", "path": "batch_id"}
    rows = parse_positional_rows(parse_csv_exports(files).withColumnsRenamed(renames))
    batches = files.withColumnsRenamed(renames).select(*BATCH_KEY).distinct()
    batch_stats = batches.join(
        rows.groupBy(*BATCH_KEY).agg(*_build_batch_stats_aggs()),
        list(BATCH_KEY),
        "left",
    )
    return Batches(
        rows,
        _with_validation_result(
            batch_stats.fillna(0, ROW_COUNT_COLUMNS), _build_row_checks()
        ),
    )


def validate_upload_batches(uploads: DataFrame, upload_rows: DataFrame) -> Batches:
    """Validate each upload as one batch. Rows with no matching upload are never accepted."""
    rows = parse_upload_rows(upload_rows).withColumnRenamed("upload_id", "batch_id")
    batches = uploads.select(
        col("created_at").alias("arrived_at"),
        col("upload_id").alias("batch_id"),
        "header",
    )
    batch_stats = batches.join(
        rows.groupBy("batch_id").agg(*_build_batch_stats_aggs()), "batch_id", "left"
    )
    validation_results = _with_validation_result(
        batch_stats.fillna(0, ROW_COUNT_COLUMNS),
        [_build_header_check(), *_build_row_checks()],
    )
    return Batches(rows, validation_results.drop("header"), key=("batch_id",))


def workbook_batches(files: DataFrame) -> Batches:
    """Validate each workbook in ``files`` as one batch, including those that cannot be opened."""
    renames = {"created_at": "arrived_at", "path": "batch_id"}
    rows = _parse_lessons(
        parse_workbooks(files).withColumnsRenamed(renames), coerce_date
    )
    rows = rows.withColumn("is_data", col("row_no") != HEADER_ROW)
    # Aggregating strings forces a sort-based aggregate, so pre-aggregate the rows first. Only
    # row 0 has a header or an error, which leaves at most two rows per workbook to sort.
    partial_stats = rows.groupBy(*BATCH_KEY, "header", "error").agg(
        *_build_batch_stats_aggs()
    )
    batch_stats = partial_stats.groupBy(*BATCH_KEY).agg(
        *(F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS),
        *(F.min(name).alias(name) for name in ("first_bad_row", "first_date")),
        *(F.max(name).alias(name) for name in ("last_date", "header", "error")),
    )
    readable_check = _ValidationCheck(
        "unreadable", col("error").isNotNull(), col("error")
    )
    validation_results = _with_validation_result(
        batch_stats, [readable_check, _build_header_check(), *_build_row_checks()]
    )
    return Batches(rows, validation_results.drop("header", "error"))


def parse_upload_rows(upload_rows: DataFrame) -> DataFrame:
    """Parse ids and dates in uploaded rows. Unparseable values become null."""
    return _parse_lessons(upload_rows, coerce_date).withColumn("is_data", lit(True))


def parse_positional_rows(raw_rows: DataFrame) -> DataFrame:
    """Parse ids and dot-separated dates in sheet or export rows. Unparseable values become null."""
    rows = _parse_lessons(raw_rows, dotted_date)
    return rows.withColumn("is_data", col("row_no") != HEADER_ROW)


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return data rows with a valid id and date, whether or not their batch is accepted."""
    return (
        rows.filter("is_data")
        .dropna(subset=["student_id", "lesson_date"])
        .drop("is_data")
    )


def find_missing_columns(header: Column) -> Column:
    """Return the lesson columns that have no exact match in ``header``."""
    return array_except(lit(list(LESSON_COLUMNS)), header)


def find_incomplete_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads with an incomplete header, listing all missing lesson columns."""
    missing_columns = find_missing_columns(col("header")).alias("missing_columns")
    return uploads.select("upload_id", "path", missing_columns).filter(
        size("missing_columns") > 0
    )


def find_invalid_cells(upload_rows: DataFrame) -> DataFrame:
    """Return each ``missing`` or ``unreadable`` uploaded id or date, with its raw value."""

    def validate_cell(name: str, parser: Callable[[Column], Column]) -> Column:
        cell = col(name)
        problem = when(is_blank(cell), "missing").when(
            parser(cell).isNull(), "unreadable"
        )
        return struct(
            lit(name).alias("column_name"),
            cell.alias("raw_value"),
            problem.alias("problem"),
        )

    cell_results = array(
        validate_cell("student_id", parse_student_id),
        validate_cell("lesson_date", coerce_date),
    )
    return upload_rows.select("upload_id", "row_no", inline(cell_results)).dropna(
        subset="problem"
    )


def build_row_count_aggs() -> list[Column]:
    """Build the aggregate expressions that compute ``ROW_COUNT_COLUMNS`` from parsed rows."""
    is_data = col("is_data")
    return [
        count_if(is_data).alias("data_rows"),
        count_if(is_data & col("lesson_date").isNull()).alias("bad_dates"),
        count_if(is_data & col("student_id").isNull()).alias("bad_ids"),
    ]


@dataclass(frozen=True)
class _ValidationCheck:
    verdict: str
    fails: Column
    reason: Column


def _parse_lessons(
    raw_rows: DataFrame, date_parser: Callable[[Column], Column]
) -> DataFrame:
    return raw_rows.withColumns(
        {
            "student_id": parse_student_id(col("student_id")),
            "lesson_date": date_parser(col("lesson_date")),
        }
    )


def _build_batch_stats_aggs() -> list[Column]:
    is_data = col("is_data")
    lesson_date = col("lesson_date")
    is_invalid = is_data & (lesson_date.isNull() | col("student_id").isNull())
    return [
        *build_row_count_aggs(),
        F.min(when(is_invalid, col("row_no"))).alias("first_bad_row"),
        F.min(when(is_data, lesson_date)).alias("first_date"),
        F.max(when(is_data, lesson_date)).alias("last_date"),
    ]


def _build_header_check() -> _ValidationCheck:
    missing_columns = find_missing_columns(col("header"))
    reason = concat(lit("missing columns: "), array_join(missing_columns, ", "))
    return _ValidationCheck("missing_columns", size(missing_columns) > 0, reason)


def _build_row_checks() -> list[_ValidationCheck]:
    reason = format_string(
        "bad dates: %d, bad ids: %d, first bad row: %d",
        "bad_dates",
        "bad_ids",
        "first_bad_row",
    )
    return [
        _ValidationCheck("bad_date", col("bad_dates") > 0, reason),
        _ValidationCheck("bad_id", col("bad_ids") > 0, reason),
    ]


def _with_validation_result(
    batch_stats: DataFrame, checks: Sequence[_ValidationCheck]
) -> DataFrame:
    """Add ``verdict`` and ``reason`` columns based on each batch's first failing check, if any."""
    return batch_stats.withColumns(
        {
            "verdict": coalesce(*[when(c.fails, c.verdict) for c in checks], lit("ok")),
            "reason": coalesce(*[when(c.fails, c.reason) for c in checks]),
        }
    )
