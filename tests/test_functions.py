from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from lessonledger.functions import dates, money, paths, text
from tests.support.frames import utc_timestamp, day, create_df, rows, settings


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(input_df.repartition(2).select("value", column_fn(col("value")))))


def assert_column_results(spark, column_fn, cases, data_type="string"):
    assert evaluate_column_function(spark, column_fn, cases, data_type) == cases


def test_dotted_date_parsing_is_strict(spark):
    valid_cases = {"2024.10.02": day("2024-10-02"), "2024.1.5": day("2024-01-05")}
    invalid_inputs = [
        "2024.02.30",
        "2023.2.29",
        "24.10.02",
        "2024-10-02",
        "2024.10.02.",
        " 2024.1.5",
        "",
    ]
    invalid_edge_cases = [
        "2024.1.5\n",
        "2024.001.5",
        "0000.1.1",
        "２０２４.1.5",
        "2024.0.1",
        None,
    ]
    assert_column_results(
        spark,
        dates.dotted_date,
        valid_cases | dict.fromkeys(invalid_inputs + invalid_edge_cases),
    )


def test_coerce_date_detects_format_per_row(spark):
    valid_inputs = [
        "2024-10-02",
        " 2024-10-02 23:59:59 ",
        "2024-10-02T00:00:00",
        "2024.10.2",
        "10/02/2024",
    ]
    invalid_inputs = [
        "2024-10-2",
        "2024-10-02 24:00:00",
        "2024-10-02 09:15",
        "2024-10-02T09:15:00Z",
        "junk",
    ]
    invalid_edge_cases = [
        "2024/10.2",
        "13/1/2024",
        "2/30/2024",
        "10/2/24",
        "\t2024-10-02",
        "45567",
        "",
        None,
    ]
    cases = dict.fromkeys(
        [*valid_inputs, "2024/10/2"], day("2024-10-02")
    ) | dict.fromkeys(invalid_inputs + invalid_edge_cases)
    assert_column_results(spark, dates.coerce_date, cases)


@examples(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
        min_size=40,
    )
)
def test_coerce_date_matches_strptime(spark, date_parts):
    def parse_date_or_none(date_str, date_format):
        try:
            return datetime.strptime(date_str, date_format).date()
        except ValueError:
            return None

    formats_by_template = {
        "{0:04}.{1}.{2}": "%Y.%m.%d",
        "{1}/{2:02}/{0:04}": "%m/%d/%Y",
    }
    cases = {
        template.format(*ymd): parse_date_or_none(template.format(*ymd), date_format)
        for ymd in date_parts
        for template, date_format in formats_by_template.items()
    }
    assert_column_results(spark, dates.coerce_date, cases)


@pytest.mark.parametrize("value", ["2024-02-30", None])
def test_strict_date_raises_on_invalid_or_null_input(spark, value):
    with pytest.raises(PySparkException, match="unreadable date"):
        create_df(spark, "value string", [(value,)]).select(
            dates.strict_date(col("value"))
        ).collect()


def test_week_end_returns_sunday_on_or_after_date(spark):
    sunday = date(2024, 10, 6)
    next_sunday = date(2024, 10, 13)
    cases = {date(2024, 9, 30): sunday, sunday: sunday, date(2024, 10, 7): next_sunday}
    assert_column_results(spark, dates.week_end, cases, "date")


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        utc_timestamp("2024-10-01T23:59:59"): day("2024-10-01"),
        utc_timestamp("1969-12-31T12:00"): day("1969-12-31"),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_column_results(spark, dates.utc_date, cases, "timestamp")


def test_parse_student_id_accepts_up_to_18_ascii_digits(spark):
    valid_cases = {"7": 7, " 007 ": 7, "0": 0, "9" * 18: 10**18 - 1}
    invalid_inputs = [
        "1" * 19,
        "-1",
        "+1",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "#N/A",
        "",
        None,
    ]
    assert_column_results(
        spark, text.parse_student_id, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_plain_name_normalizes_case_whitespace_and_unicode(spark):
    cases = {
        " Jose\u0301\t\r\nRUIZ ": "josé ruiz",
        "БОРИС": "борис",
        "\u1106\u1175\u11ab": "민",
    }
    assert_column_results(
        spark, text.plain_name, cases | dict.fromkeys(["", " \n", None])
    )
    assert_column_results(spark, text.plain_name, {None: None})


def test_is_workbook_matches_only_non_temp_xlsx_files_one_folder_deep(spark):
    valid_paths = ["a/b.xlsx", "~$a/수업 1.xlsx", "a/b~$.xlsx", "a/b\n.xlsx"]
    invalid_paths = [
        "b.xlsx",
        "a/b/c.xlsx",
        "a/b.XLSX",
        "a/~$b.xlsx",
        "a/b.xlsx.bak",
        "a/b.xlsx\n",
    ]
    assert_column_results(
        spark,
        paths.is_workbook,
        dict.fromkeys(valid_paths, True) | dict.fromkeys(invalid_paths, False),
    )


def test_round_money_matches_numpy(spark):
    values = [
        0.125,
        1.015,
        0.545,
        -0.125,
        -0.001,
        1234567890123.455,
        *np.arange(0, 5, 0.005),
    ]
    cases = {float(value): Decimal(f"{np.round(value, 2):.2f}") for value in values}
    assert [str(cases[value]) for value in values[:3]] == ["0.12", "1.01", "0.55"]
    assert_column_results(spark, money.round_money, cases, "double")


@examples(database=None)
@given(
    st.text() | st.sampled_from(["USD", "usd", "USD ", "USD\n", "code_24", "total_eur"])
)
def test_currency_code_round_trips_through_column_name(code):
    column_name = money.currency_column(code)
    assert column_name.isidentifier() and column_name == column_name.lower()
    assert money.currency_code(column_name) == code
