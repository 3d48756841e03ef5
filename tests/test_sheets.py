import csv
import io
import os

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lessonledger.sources.folders import (
    list_workbooks,
    get_latest_per_folder,
    read_folders,
)
from lessonledger.sources.sheets import parse_csv_exports, drop_header
from tests.support.frames import utc_timestamp, create_df, rows

FIELDS = st.text(alphabet="ab1 ,\"\\\n\r\t#'é민\ufeff", max_size=6)
FILES = st.tuples(
    st.lists(st.lists(FIELDS, min_size=1, max_size=6), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def parse_csv_records(spark, *contents):
    files = [
        (f"a/{n:03}.csv", utc_timestamp("2024-01-01"), content)
        for n, content in enumerate(contents)
    ]
    parsed_df = drop_header(parse_csv_exports(create_df(spark, "sheet_exports", files)))
    return [row[3:] for row in sorted(rows(parsed_df))]


@examples(max_examples=15, deadline=None, database=None)
@given(st.lists(FILES, min_size=8, max_size=12))
def test_csv_round_trip_preserves_arbitrary_text(spark, files):
    contents, expected = [], []
    for records, line_terminator, quoting in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            [["head"], *records]
        )
        contents.append(buffer.getvalue())
        expected += [tuple([*record, "", "", ""][:4]) for record in records]
    assert parse_csv_records(spark, *contents) == expected


def test_bom_and_empty_lines_are_not_treated_as_header(spark):
    assert parse_csv_records(spark, '\ufeff\r\n\n"h\n1",h\n1,2,3,4,5\r\n\n6') == [
        ("1", "2", "3", "4"),
        ("6", "", "", ""),
    ]
    assert parse_csv_records(spark, "", "\ufeff", "only a header", "header\n\n") == []


def test_lines_with_only_blank_fields_are_parsed_as_records(spark):
    assert parse_csv_records(spark, 'h\n \n,,,\n""\n') == [
        (" ", "", "", ""),
        ("",) * 4,
        ("",) * 4,
    ]


def test_quote_inside_unquoted_field_is_literal(spark):
    assert parse_csv_records(spark, 'h\n1,5" disk\n2,b\n') == [
        ("1", '5" disk', "", ""),
        ("2", "b", "", ""),
    ]


def test_long_fields_are_not_truncated(spark):
    long_field = 'line ""one"",\n' * 100_000
    assert parse_csv_records(spark, f'h\n1,2,3,"{long_field}"\n') == [
        ("1", "2", "3", long_field.replace('""', '"'))
    ]


@pytest.mark.parametrize("count", [3999, 4000, 4001])
def test_large_file_preserves_records_and_row_numbers(spark, count):
    content = "".join(f"{n},x\n" for n in range(count))
    parsed_df = parse_csv_exports(
        create_df(
            spark, "sheet_exports", [("a/b.csv", utc_timestamp("2024-01-01"), content)]
        )
    )
    assert sorted(rows(parsed_df.select("row_no", "student_id"))) == [
        (n, str(n)) for n in range(count)
    ]


def test_read_folders_matches_file_table_format(spark, tmp_path):
    root = tmp_path / "drop 100% é"
    mtimes = {
        "a/1.xlsx": 1,
        "a/수업 2+%20.xlsx": 2,
        "a/3.XLSX": 3,
        "a/~$4.xlsx": 4,
        "b/old/5.xlsx": 5,
    }
    for path, mtime in mtimes.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(b"x" * mtime)
        os.utime(root / path, (mtime, mtime))

    files = read_folders(spark, f"{root}/")

    sizes = rows(list_workbooks(files).select("path", "size_bytes"))
    assert sorted(sizes) == [("a/1.xlsx", 1), ("a/수업 2+%20.xlsx", 2)]
    assert sorted(rows(get_latest_per_folder(files))) == [
        ("a", "a/수업 2+%20.xlsx", utc_timestamp("1970-01-01T00:00:02"), 2),
        ("b", None, None, 0),
    ]
