"""A synthetic business dataset small enough to calculate expected results by hand."""

from decimal import Decimal

from tests.support.frames import utc_timestamp, day, make_rate_response, write_tables
from tests.support.xlsx import HEADER

STUDENTS = [(1, "Ana", Decimal(25), "USD"), (2, "Dara", Decimal(20), "EUR")]
RATES = [(1, utc_timestamp("2024-12-01"), 200, make_rate_response())]


def october_date(day_of_month):
    return day(f"2024-10-{day_of_month:02}")


def make_lesson(student_id, day_of_month, name="", kind="regular"):
    """Build a lesson record for the given day in October 2024."""
    return student_id, october_date(day_of_month), kind, name


def make_fetch_rows(sheet_id, fetched_at, *lessons):
    """Build the ``sheet_rows`` records for one fetch, including the header row."""
    grid = [
        HEADER,
        *(
            [str(student_id), f"{date:%Y.%m.%d}", kind, name]
            for student_id, date, kind, name in lessons
        ),
    ]
    return [
        (sheet_id, utc_timestamp(fetched_at), row_no, cells)
        for row_no, cells in enumerate(grid)
    ]


def make_upload_tables(*uploads):
    """Build the upload tables from ``(upload_id, path, uploaded_at, lessons[, header])`` tuples."""
    tables = {"uploads": [], "upload_rows": []}
    for upload_id, path, uploaded_at, lessons, *header in uploads:
        tables["uploads"].append(
            (upload_id, path, utc_timestamp(uploaded_at), *(header or [HEADER]))
        )
        for row_no, (student_id, date, kind, name) in enumerate(lessons, start=1):
            tables["upload_rows"].append(
                (upload_id, row_no, str(student_id), str(date), kind, name)
            )
    return tables


def create_data_dir(folder, **tables):
    """Write the given tables to a data directory, with default students and exchange rates."""
    default_tables = {"students": STUDENTS, "fx_payloads": RATES, "lesson": []}
    return write_tables(folder, default_tables | tables)
