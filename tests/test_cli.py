from decimal import Decimal

import pytest

from lessonledger.cli import main
from lessonledger.queries import business, exchange, loads, reports, streams
from lessonledger.queries.common import REPORT_COLUMNS
from lessonledger.sources.reports import read_reports
from tests.support.duck import assert_matches_sql
from tests.support.frames import day, make_rate_response, rows
from tests.support.xlsx import HEADER, make_workbook


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(*args, history=True):
        history_args = ["--history", f"{awkward_dir}/lesson.parquet"] if history else []
        return main(
            [*args, "--data", awkward_dir, "--out", str(tmp_path), *history_args]
        )

    return run_command


def read_written_reports(spark, output_dir):
    reports_df = read_reports(
        spark, f"{output_dir}/reports", ["daily", "weekly", "monthly"]
    )
    return reports_df.select("report", *REPORT_COLUMNS)


@pytest.mark.parametrize(
    ("words", "statement"),
    [
        (["nightly", "sheets"], reports.NIGHTLY_SHEET_REPORTS_SQL),
        (["report"], reports.REVENUE_REPORTS_SQL),
    ],
    ids=["nightly", "report"],
)
def test_commands_publish_reports(spark, run, awkward_dir, tmp_path, words, statement):
    assert run(*words, "--as-of", "2024-12-02") == 0
    assert_matches_sql(read_written_reports(spark, tmp_path), awkward_dir, statement)


@pytest.mark.parametrize(
    "words", [["load", "exports"], ["watch", "exports"], ["refresh"]]
)
def test_commands_load_exports(spark, run, awkward_dir, tmp_path, words):
    assert run(*words) == 0
    stored_df = spark.read.parquet(f"{tmp_path}/store").drop("load")
    assert_matches_sql(stored_df, awkward_dir, loads.LOAD_CSV_EXPORTS_SQL)


def test_nightly_loads_workbooks_from_filesystem(spark, run, tmp_path):
    tutor_dir = tmp_path / "drop" / "tutor"
    tutor_dir.mkdir(parents=True)
    (tutor_dir / "june.xlsx").write_bytes(
        make_workbook([HEADER, [2, "6/1/2024", "trial", "Boris"]])
    )
    (tmp_path / "rates").mkdir()
    (tmp_path / "rates" / "today.json").write_text(make_rate_response(RUB=50))
    input_args = [
        "--folders",
        str(tutor_dir.parent),
        "--rate-files",
        f"{tmp_path}/rates",
    ]
    assert run("nightly", "workbooks", *input_args, history=False) == 0
    daily_df = read_reports(spark, f"{tmp_path}/reports", ["daily"])
    assert rows(daily_df.select("total_eur")) == [(Decimal("40.01"),)]
    stored_df = spark.read.parquet(f"{tmp_path}/store").drop("load")
    assert rows(stored_df) == [(2, day("2024-06-01"), "trial", "Boris")]


def test_strict_load_fails_on_invalid_input_and_logs_reason(run, tmp_path, caplog):
    assert run("load", "uploads", "--strict") == 1
    assert "rejected 4 of 8 batches" in caplog.text
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    ("words", "table", "statement"),
    [
        (["rates"], "rate-history", exchange.EXTRACT_RATES_SQL),
        (
            ["statements", "--as-of", "2024-12-02"],
            "statements",
            business.STUDENT_MONTHLY_STATEMENTS_SQL,
        ),
    ],
    ids=["rates", "statements"],
)
def test_rerun_overwrites_table(
    spark, run, awkward_dir, tmp_path, words, table, statement
):
    for _ in range(2):
        assert run(*words, history=table == "statements") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/tables/{table}"), awkward_dir, statement
    )


TRACKED_TABLE_SQL = {
    "rates": streams.STREAM_LATEST_RATES_SQL,
    "first-seen": streams.STREAM_SHEET_FIRST_SEEN_SQL,
    "weekly-amounts": streams.STREAM_WEEKLY_AMOUNTS_SQL,
    "upload-errors": streams.STREAM_UPLOAD_MONITOR_SQL,
}


@pytest.mark.parametrize("name", TRACKED_TABLE_SQL)
def test_tracked_tables_are_plain_parquet(spark, run, awkward_dir, tmp_path, name):
    assert run("track", name) == 0
    table_df = spark.read.parquet(f"{tmp_path}/tables/{name}").drop("period")
    assert_matches_sql(table_df, awkward_dir, TRACKED_TABLE_SQL[name])


def test_queries_can_be_listed_and_written(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "monthly_revenue " in capsys.readouterr().out
    options = [
        "--data",
        awkward_dir,
        "--as-of",
        "2023-09-30",
        "--to",
        f"{tmp_path}/result",
    ]
    assert main(["query", "monthly_revenue", *options]) == 0
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert rows(result_df.select("lesson_date", "rub")) == [(day("2023-09-30"), 8002)]
