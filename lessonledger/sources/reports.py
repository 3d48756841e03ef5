"""Report files: one CSV per report, as ``<report folder>/report=<name>/<name>_revenue.csv``.

A file has a header and ascends by date. Its columns are ``lesson_date``, one per currency under
the currency's exact code, and the totals.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from lessonledger.functions.dates import strict_date
from lessonledger.functions.money import MONEY_TYPE, currency_code, currency_column
from lessonledger.sources.filesystem import list_names, rename

_TOTAL_COLUMN_PATTERN = re.compile("total_[a-z]{3}")
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_measure_columns(reports: DataFrame) -> list[str]:
    """Return the amount columns of a report DataFrame."""
    return [name for name in reports.columns if name not in ("report", "lesson_date")]


def get_currency_columns(reports: DataFrame) -> list[str]:
    """Return the amount columns of a report DataFrame, excluding totals."""
    return [
        name
        for name in get_measure_columns(reports)
        if not _TOTAL_COLUMN_PATTERN.fullmatch(name)
    ]


def write_reports(
    reports: DataFrame, report_dir: str, report_names: Sequence[str]
) -> None:
    """Overwrite the named reports with the rows of ``reports``, partitioned by ``report``.

    A single job writes all reports, and existing files are kept until it succeeds. Nothing else in
    the folder is modified. A report has at most one row per calendar day, so it fits in one file.

    The header is written as the first data row, because Spark's header option would reject ``usd``
    and ``USD`` as duplicate columns.
    """
    spark = reports.sparkSession
    measures = get_measure_columns(reports)
    headers = [
        name if _TOTAL_COLUMN_PATTERN.fullmatch(name) else currency_code(name)
        for name in measures
    ]
    header_rows = spark.range(1, numPartitions=1).select(
        explode(lit(list(report_names))),
        lit(False),
        lit("lesson_date"),
        *map(lit, headers),
    )
    cast_exprs = [
        f"string(`{name}`) AS `{name}`" for name in ("lesson_date", *measures)
    ]
    data_rows = reports.selectExpr("report", "true AS is_data", *cast_exprs)
    (
        data_rows.union(header_rows)
        .repartition("report")
        .sortWithinPartitions("report", "is_data", "lesson_date")
        .drop("is_data")
        .write.partitionBy("report")
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS)
        .csv(report_dir)
    )
    for name in set(report_names):
        folder = f"{report_dir}/report={name}"
        (part_file,) = (
            file for file in list_names(spark, folder) if file.endswith(".csv")
        )
        rename(spark, f"{folder}/{part_file}", f"{folder}/{name}_revenue.csv")


def read_reports(
    spark: SparkSession,
    report_dir: str,
    report_names: Sequence[str],
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Read reports that share a layout using an explicit schema, with their name in ``report``.

    A malformed date or amount fails the job. ``measures`` are the amount columns in file order;
    by default they are taken from the header of the first report.
    """
    paths = [f"{report_dir}/report={name}" for name in report_names]
    if measures is None:
        measures = _read_measure_columns(spark, paths[0])
    schema = ", ".join(
        ["lesson_date string", *(f"`{name}` {MONEY_TYPE}" for name in measures)]
    )
    rows = (
        spark.read.schema(f"{schema}, report string")
        .options(
            basePath=report_dir,
            header=True,
            multiLine=True,
            mode="FAILFAST",
            **_CSV_OPTIONS,
        )
        .csv(paths)
    )
    return rows.select(
        "report", strict_date(col("lesson_date")).alias("lesson_date"), *measures
    )


def _read_measure_columns(spark: SparkSession, path: str) -> list[str]:
    _, *headers = spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path).first()
    codes = [header or "" for header in headers]
    totals = []
    while (
        codes and _TOTAL_COLUMN_PATTERN.fullmatch(codes[-1]) and codes[-1] not in totals
    ):
        totals.insert(0, codes.pop())
    return [*map(currency_column, codes), *totals]
