"""A small dataset covering all input tables, in which nearly every row is an edge case.

All data is synthetic, including the people and the corrupt files and payloads.
"""

import unicodedata
from datetime import timedelta
from decimal import Decimal

from tests.support.frames import utc_timestamp, day, make_rate_response
from tests.support.xlsx import HEADER, make_workbook

_NFD_NAME = unicodedata.normalize("NFD", "민지 É")

STUDENTS = [
    (1, "Ana", Decimal("25.00"), "USD"),
    (1, "Ana", Decimal("25.00"), "USD"),
    (1, "Ana Maria", Decimal("20.10"), "EUR"),
    (2, "Борис", Decimal("2000.50"), "RUB"),
    (3, "민지 É", Decimal("30000.00"), "KRW"),
    (4, None, None, "USD"),
    (4, " \t", None, None),
    (5, "Eli", Decimal("-15.00"), "usd"),
    (6, "Finn", Decimal("0.00"), "EUR "),
    (7, "Gus", Decimal("10.00"), None),
    (8, "Hana", Decimal("40.00"), "CHF"),
    (9, "Ida", Decimal("1.00"), ""),
    (10, "Jo", Decimal("2.00"), 'a,"b".`c`\r \nd\\'),
    (11, "ana", Decimal("3.00"), "total_eur"),
    (12, "Lev", Decimal("15.00"), "GBP"),
    (13, "Mo", None, "RUB"),
    (None, "Ana", Decimal("99.00"), "USD"),
    (None, None, None, None),
]

LESSON = [
    *[
        (2, day("2023-09-04") + timedelta(weeks=n), "regular", "Борис")
        for n in range(9)
    ],
    *[(1, day("2024-10-02"), "regular", "Ana")] * 3,
    (1, day("2024-10-02"), "regular", "Zoe"),
    *[
        (12, day("2024-05-06"), lesson_type, name)
        for lesson_type in ("a", "b")
        for name in ("A", "M", "Z")
    ],
    (1, day("2024-10-02"), "regular ", "ANA\r\n maria "),
    (1, day("2024-10-02"), None, None),
    (1, day("2024-02-29"), "", ""),
    (1, day("2024-03-31"), "regular", "Lev"),
    (2, day("2024-10-06"), "regular", None),
    (2, day("2024-10-07"), "Regular", "x" * 6000),
    (3, day("2023-12-31"), "회화", _NFD_NAME),
    (3, day("2024-01-01"), "회화", "민지 É"),
    (3, day("2024-11-04"), "회화", "Nobody"),
    (4, day("2024-10-08"), "trial", "Dara"),
    *[
        (student_id, day("2024-10-09"), "regular", "")
        for student_id in (5, 6, 9, 10, 11, 12, 13)
    ],
    (7, day("2024-10-10"), "regular", "Gus"),
    (12, day("2024-11-05"), "regular", "Lev"),
    (98, day("2024-10-11"), "regular", ""),
    (99, day("2024-10-11"), "regular", "Nobody"),
    (99, day("2025-06-01"), "regular", "Anybody"),
    (1, day("2024-12-02"), "regular", "Ana"),
    (1, day("2024-12-03"), "regular", "Ana"),
    (4, day("2025-02-02"), "regular", "Dara"),
]


def make_fetch_rows(
    sheet_id, fetched_at, *data_rows, header=("id", "date", "type", "name")
):
    """Build the ``sheet_rows`` records for one fetch, including the header row."""
    return [
        (sheet_id, utc_timestamp(fetched_at), row_no, list(cells))
        for row_no, cells in enumerate((header, *data_rows))
    ]


SHEET_ROWS = [
    *make_fetch_rows(
        1,
        "2024-11-01T23:30",
        ("1", "2024.10.02", "regular", "Anna"),
        (" 002 ", "2024.10.6", "regular", "Boris"),
        ("3", "2023.1.5", "late", "First"),
        ("3", "2023.01.05", "late", "Second", "a note"),
        ("1", "2024.10.2"),
        ("8", "2024.11.20", None, "Hana"),
        header=("5", "2024.1.1", "a lesson", "as header"),
    ),
    *make_fetch_rows(
        1,
        "2024-11-02T23:30",
        ("1", "2024.02.30", "regular", "Ana"),
        ("6", "2024.5.5", "", ""),
    ),
    *make_fetch_rows(
        1,
        "2024-11-03T23:30",
        ("3", "2023.1.5", "late", "Third"),
        ("1", "2024.10.02", "regular", "Zoe"),
        ("12", "2025.1.1", "regular", "Lev"),
        ("12", "2024.5.6", "a", "M"),
        ("12", "2024.5.6", "b", "N"),
    ),
    *make_fetch_rows(
        2,
        "2024-11-01T23:30",
        ("3", "2023.1.5", "late", "Tie"),
        ("4", "2024.10.8", "trial", ""),
    ),
    *make_fetch_rows(2, "2024-11-04T00:10"),
    *make_fetch_rows(
        3, "2024-11-01T00:00", ("new", "2024.1.1", "", ""), (), ("1\n", "2024.1.1\n")
    ),
    *make_fetch_rows(
        4,
        "2024-11-01T00:00",
        ("١", " 2024.1.1", "", ""),
        ("1" * 19, "2024.1.1.", "", ""),
    ),
    *make_fetch_rows(5, "2024-11-01T00:00", ("8", "2024.11.20", "", "Hana K")),
]

SHEET_EXPORTS = [
    (
        "a/1.csv",
        utc_timestamp("2024-11-01"),
        '\ufeff"i\nd",d\r\n\r\n1,2024.9.1,"a,""b""","x\r\ny\\"\r\n',
    ),
    (
        "a/тест 2.csv",
        utc_timestamp("2024-11-01"),
        'h\n1,2024.9.1,"a,""b""",Later\n 02,2024.9.2\n\n',
    ),
    (
        "b/0.csv",
        utc_timestamp("2024-10-01"),
        "\nh\n2,2024.9.2,,Earlier,extra\r\n1,2024.10.02,regular,Known",
    ),
    (
        "b/bad.csv",
        utc_timestamp("2024-11-02"),
        "h\n3,2024.9.3,regular,Good\n3,2024-09-04,regular,Bad\n",
    ),
    ("b/spaces.csv", utc_timestamp("2024-11-03"), "h\n3,2024.9.5,regular,Good\n \n"),
    ("c/empty.csv", utc_timestamp("2024-11-04"), ""),
    ("c/header.csv", utc_timestamp("2024-11-05"), "1,2024.1.1,regular,Header\n"),
]

UPLOADS = [
    (
        1,
        "a/x.xlsx",
        utc_timestamp("2024-11-02T23:59:59"),
        [*reversed(HEADER), None, "student_id"],
    ),
    (2, "a/x.xlsx", utc_timestamp("2024-11-01T00:00"), HEADER),
    (3, "a/y.xlsx", utc_timestamp("2024-11-01T00:00"), HEADER),
    (
        4,
        "b/x.xlsx",
        utc_timestamp("2024-10-01T00:00"),
        ["Student_Id", "lesson_date ", "lesson_type", None],
    ),
    (5, "b/x.xlsx", utc_timestamp("2024-10-01T00:00"), HEADER),
    (6, "loose.xlsx", utc_timestamp("2024-10-01T00:00"), HEADER),
    (7, "c/empty.xlsx", utc_timestamp("2024-10-01T00:00"), HEADER),
    (8, "c/bare.xlsx", utc_timestamp("2024-10-01T00:00"), []),
]

UPLOAD_ROWS = [
    (1, 1, "3", "2023-06-01T09:15:00", None, "Later"),
    (1, 2, "1", "10/2/2024", None, "Stored"),
    (1, 3, "1", "10/2/2024", "", "Not stored"),
    (2, 1, " 003", " 2023/6/1 ", None, None),
    (2, 2, "3", "2023.6.1", None, "Repeat"),
    (2, 3, "777", "2024-10-02 23:30:00", "regular", "Unlisted"),
    (3, 1, "3", "6/1/2023", None, "Tie"),
    (3, 2, "2", "2024-12-03", "regular", "Booked"),
    (4, 1, "3", "2023-06-01", None, "Rejected"),
    (5, 1, "x", "2024-10-02 24:00:00", "regular", "Both"),
    (5, 2, None, None, None, None),
    (5, 3, "  ", "", "regular", "Blank"),
    (5, 4, "2", "2024.10/02", "regular", "Mixed"),
    (6, 1, "-1", "2024-10-02", "regular", "Signed"),
    (6, 2, "2", "2024-07-07", "regular", "Sound"),
    (404, 1, "2", "2024-08-08", "regular", "Unknown upload"),
]

_VALID_WORKBOOK = make_workbook(
    [HEADER, [2, 45567.75, "regular", "Sound"], ["1", "10/2/2024", None, "Stored"]]
)
_DATE1904_WORKBOOK = make_workbook(
    [HEADER, [2, 44105, "regular", "Mac"]], shared=False, date1904=True
)

DROP_FILES = [
    (
        "a/old.xlsx",
        utc_timestamp("2024-10-01"),
        make_workbook([HEADER, [3, "2024-05-05", "regular", "Old"]]),
    ),
    ("a/new.xlsx", utc_timestamp("2024-11-01"), _VALID_WORKBOOK),
    ("a/~$new.xlsx", utc_timestamp("2024-11-02"), b"lock"),
    ("a/NEW.XLSX", utc_timestamp("2024-11-02"), _VALID_WORKBOOK),
    ("a/sub/deep.xlsx", utc_timestamp("2024-11-02"), _VALID_WORKBOOK),
    (
        "b/z.xlsx",
        utc_timestamp("2024-11-01"),
        make_workbook([HEADER, [3, "2024-06-06", "regular", "Passed over"]]),
    ),
    ("b/é.xlsx", utc_timestamp("2024-11-01"), _VALID_WORKBOOK[:200]),
    ("c/1904.xlsx", utc_timestamp("2024-10-01"), _DATE1904_WORKBOOK),
    ("d/readme.txt", utc_timestamp("2024-11-01"), b""),
    (
        "e/gap.xlsx",
        utc_timestamp("2024-11-01"),
        make_workbook([HEADER, None, [2, 45000, "regular", "After"]]),
    ),
    (
        "f/short.xlsx",
        utc_timestamp("2024-11-01"),
        make_workbook([HEADER[:3], [2, 45001, "regular"]]),
    ),
    ("loose.xlsx", utc_timestamp("2024-11-01"), _VALID_WORKBOOK),
]

FX_PAYLOADS = [
    (
        9,
        utc_timestamp("2023-10-31T23:59:59"),
        200,
        make_rate_response(USD=1.0531, GBP=0.87, XAU=5.2e-7),
    ),
    (
        1,
        utc_timestamp("2024-10-09T00:00"),
        200,
        make_rate_response(GBP=0, CHF=None, JPY="160", KRW=1433.07),
    ),
    (2, utc_timestamp("2024-10-09T23:00"), 503, make_rate_response(GBP=0.5)),
    (
        3,
        utc_timestamp("2024-10-10"),
        200,
        '{"success": false, "error": {"type": "quota", "code": 104}}',
    ),
    (4, utc_timestamp("2024-10-11"), 200, make_rate_response()[:-2]),
    (5, utc_timestamp("2024-10-12"), 200, make_rate_response(RUB=0)),
    (6, utc_timestamp("2024-10-13"), 200, make_rate_response(KRW=None)),
    (7, utc_timestamp("2024-12-01T23:00"), 200, "{}"),
    (
        8,
        utc_timestamp("2024-12-01T23:00"),
        200,
        make_rate_response(USD=1.085, RUB=104.5, KRW=1480.25, GBP=0.83),
    ),
]

TABLES = {
    "students": STUDENTS,
    "lesson": LESSON,
    "sheet_rows": SHEET_ROWS,
    "sheet_exports": SHEET_EXPORTS,
    "uploads": UPLOADS,
    "upload_rows": UPLOAD_ROWS,
    "drop_files": DROP_FILES,
    "fx_payloads": FX_PAYLOADS,
}
