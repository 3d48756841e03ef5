"""End-to-end tests from sheet rows to report files, using a small hand-calculated dataset."""

import csv
from datetime import date, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lessonledger.analytics.report_audit import reconcile_reports
from lessonledger.operators.periods import REPORTS
from lessonledger.operators.rates import UnusableRatesError
from lessonledger.plans.reporting import publish_reports, publish_weekly_from_daily
from lessonledger.sources.reports import read_reports, write_reports
from tests.support import awkward
from tests.support.frames import (
    utc_timestamp,
    day,
    create_df,
    make_rate_response,
    rows,
    settings,
)

AS_OF = day("2024-12-02")
JOB_FAILURE = (PySparkException, Py4JJavaError)

STUDENTS = [
    (1, "Ana", Decimal(25), "USD"),
    (2, "Boris", Decimal(2000), "RUB"),
    (3, "민지", Decimal(30000), "KRW"),
    (4, "Dara", Decimal(20), "EUR"),
    (5, "Eli", Decimal(15), "GBP"),
    (6, "Finn", None, "USD"),
    (7, "Gus", Decimal(10), None),
    (8, "Hana", Decimal(40), "CHF"),
]
STUDENT_IDS_BY_DATE = {
    "2024-09-30": [1],
    "2024-10-02": [1, 2, 3, 4, 1],
    "2024-10-06": [4],
    "2024-10-07": [2, 5],
    "2024-10-08": [6],
    "2024-10-09": [7],
    "2024-10-10": [99],
    "2024-10-21": [3],
    "2024-12-02": [1],
    "2024-12-03": [4],
}
LESSONS = [
    (student_id, day(date_str), f"slot {slot}", "")
    for date_str, student_ids in STUDENT_IDS_BY_DATE.items()
    for slot, student_id in enumerate(student_ids)
]

HEADER = "lesson_date,EUR,GBP,KRW,RUB,USD,total_eur,total_krw"
EXPECTED_DAILY = [
    "2024-09-30,,,,,25,20,30000",
    "2024-10-02,20,,30000,2000,50,80,150000",
    "2024-10-06,20,,,,,20,30000",
    "2024-10-07,,15,,2000,,20,30000",
    "2024-10-08,,,,,0,0,0",
    "2024-10-21,,,30000,,,0,30000",
    "2024-12-02,,,,,25,20,30000",
    "2024-12-03,20,,,,,20,30000",
]
EXPECTED_WEEKLY = [
    "2024-10-06,40,0,30000,2000,75,120,210000",
    "2024-10-13,0,15,0,2000,0,20,30000",
    "2024-10-20,0,0,0,0,0,0,0",
    "2024-10-27,0,0,30000,0,0,0,30000",
    *[f"{day('2024-11-03') + timedelta(weeks=n)},0,0,0,0,0,0,0" for n in range(5)],
    "2024-12-08,20,0,0,0,25,40,60000",
]
EXPECTED_MONTHLY = [
    "2024-09-30,0,0,0,0,25,20,30000",
    "2024-10-31,40,15,60000,4000,50,120,240000",
    "2024-11-30,0,0,0,0,0,0,0",
    "2024-12-31,0,0,0,0,25,20,30000",
]


def make_payload_df(spark, body=None):
    return create_df(
        spark,
        "fx_payloads",
        [(1, utc_timestamp("2024-12-02"), 200, body or make_rate_response())],
    )


def publish(
    spark,
    output_dir,
    lessons=LESSONS,
    students=STUDENTS,
    body=None,
    as_of=AS_OF,
    **options,
):
    tables = create_df(spark, "lesson", lessons), create_df(spark, "students", students)
    return publish_reports(
        *tables, make_payload_df(spark, body), str(output_dir), as_of, **options
    )


def report_file(output_dir, name):
    (csv_path,) = (output_dir / f"report={name}").glob("*.csv")
    assert csv_path.name == f"{name}_revenue.csv"
    return csv_path


def read_report_lines(output_dir, name):
    return report_file(output_dir, name).read_text().replace(".00", "").splitlines()


def make_sheet_df(spark):
    sheet_rows = [
        (str(student_id), f"{lesson_date:%Y.%m.%d}", kind, "")
        for student_id, lesson_date, kind, _ in LESSONS
    ]
    return create_df(
        spark,
        "sheet_rows",
        awkward.make_fetch_rows(1, "2024-12-02", *sheet_rows, *sheet_rows),
    )


def test_published_reports_match_expected_values(spark, tmp_path):
    publish(spark, tmp_path)
    for name, expected in zip(
        REPORTS, (EXPECTED_DAILY, EXPECTED_WEEKLY, EXPECTED_MONTHLY)
    ):
        assert read_report_lines(tmp_path, name) == [HEADER, *expected]


@pytest.mark.parametrize(
    ("name", "expected"),
    list(zip(REPORTS, (EXPECTED_DAILY, EXPECTED_WEEKLY, EXPECTED_MONTHLY))),
)
def test_publishing_single_report_produces_same_output(spark, tmp_path, name, expected):
    publish(spark, tmp_path, reports=[name])
    assert read_report_lines(tmp_path, name) == [HEADER, *expected]


def test_rerun_overwrites_reports_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(spark, tmp_path)
    publish(spark, tmp_path, lessons=LESSONS[-1:])
    header = HEADER.replace("GBP,", "")
    assert read_report_lines(tmp_path, "daily") == [header, "2024-12-03,20,,,,20,30000"]
    assert read_report_lines(tmp_path, "monthly") == [header]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_publish_preserves_existing_reports(spark, tmp_path):
    reports_df = publish(spark, tmp_path)
    with pytest.raises(UnusableRatesError, match="over quota"):
        publish(
            spark,
            tmp_path,
            lessons=[],
            body='{"success": false, "error": "over quota"}',
        )
    with pytest.raises(JOB_FAILURE, match="disk full"):
        write_reports(
            reports_df.withColumn("eur", raise_error("disk full")),
            str(tmp_path),
            REPORTS,
        )
    assert read_report_lines(tmp_path, "daily") == [HEADER, *EXPECTED_DAILY]


def test_header_has_one_column_per_currency_in_code_point_order(spark, tmp_path):
    publish(spark, tmp_path, awkward.LESSON, awkward.STUDENTS)
    weekly_bytes = report_file(tmp_path, "weekly").read_bytes()
    with report_file(tmp_path, "daily").open(newline="") as file:
        header = next(csv.reader(file))
    nonstandard_codes = ['a,"b".`c`\r \nd\\', "total_eur", "usd"]
    codes = ["", "EUR", "EUR ", "GBP", "KRW", "RUB", "USD", *nonstandard_codes]
    assert header == ["lesson_date", *codes, "total_eur", "total_krw"]

    publish_weekly_from_daily(spark, str(tmp_path))
    assert report_file(tmp_path, "weekly").read_bytes() == weekly_bytes


@pytest.mark.parametrize("line", ["2024-02-30,1,1,1", ",1,1,1", "2024-02-01,one,1,1"])
def test_weekly_rollup_fails_on_malformed_daily_report(spark, tmp_path, line):
    # The malformed rows are synthetic test data.
    (tmp_path / "report=daily").mkdir()
    (tmp_path / "report=daily/a.csv").write_text(
        f"lesson_date,EUR,total_eur,total_krw\n{line}\n"
    )
    with pytest.raises(JOB_FAILURE, match="unreadable date|MALFORMED"):
        publish_weekly_from_daily(spark, str(tmp_path))
    assert not (tmp_path / "report=weekly").exists()


def test_monthly_cutoff_defaults_to_today(spark, tmp_path):
    today = date.today()
    lessons = [
        (4, today + timedelta(offset_days), "regular", "") for offset_days in (-2, 2)
    ]
    monthly_df = publish(spark, tmp_path, lessons, as_of=None, reports=["monthly"])
    assert rows(monthly_df.select("eur")) == [(20,)]


def test_totals_support_additional_source_and_target_currencies(spark, tmp_path):
    formulas = {"EUR": ("KRW", "GBP", "JPY"), "KRW": ("GBP",), "USD": ("EUR",)}
    with pytest.raises(UnusableRatesError, match="does not quote GBP, JPY"):
        publish(spark, tmp_path, formulas=formulas)

    publish(
        spark, tmp_path, body=make_rate_response(GBP=0.5, JPY=160), formulas=formulas
    )
    october_df = read_reports(spark, str(tmp_path), ["monthly"]).filter(
        "month(lesson_date) = 10"
    )
    assert rows(october_df.select("total_eur", "total_krw", "total_usd")) == [
        (70, 45000, 50)
    ]


def test_publish_raises_when_currency_count_exceeds_pivot_limit(spark, tmp_path):
    with settings(spark, {"spark.sql.pivotMaxValues": "4"}), pytest.raises(
        ValueError, match="4"
    ):
        publish(spark, tmp_path)


def test_reconciliation_detects_missing_week(spark, tmp_path):
    publish(spark, tmp_path)
    reports_df = read_reports(spark, str(tmp_path), REPORTS)
    assert reconcile_reports(reports_df, AS_OF).filter("balanced").count() == 7
    incomplete_df = reports_df.filter(
        "NOT (report = 'weekly' AND lesson_date = '2024-10-27')"
    )
    unbalanced_df = reconcile_reports(incomplete_df, AS_OF).filter("NOT balanced")
    assert rows(unbalanced_df.select("measure")) == [("krw",), ("total_krw",)]
