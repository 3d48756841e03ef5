"""Test the audit queries on small datasets against hand-calculated results."""

from collections import Counter

import pytest

from lessonledger.queries import audits, exchange, loads, steps
from lessonledger.queries.business import (
    cohort_retention,
    monthly_revenue_movements,
    tutor_revenue,
)
from tests.support.business import (
    STUDENTS,
    create_data_dir,
    make_fetch_rows,
    make_lesson,
    october_date,
    make_upload_tables,
)
from tests.support.frames import (
    utc_timestamp,
    row_multiset,
    day,
    make_rate_response,
    rows,
)

MON, TUE, WED, THU = (f"2024-11-0{n}" for n in range(4, 8))


@pytest.fixture
def check(spark, tmp_path):
    def assert_rows(query, expected, **tables):
        assert row_multiset(
            query(spark, create_data_dir(tmp_path, **tables))
        ) == Counter(expected)

    return assert_rows


def key(student_id, day_of_month):
    return make_lesson(student_id, day_of_month)[:3]


def make_lessons(student_id, *lesson_dates):
    return [(student_id, day(date_str), "regular", "") for date_str in lesson_dates]


def test_sheet_changes_ignore_rejected_fetches_and_reordered_rows(check):
    sheet_rows = [
        *make_fetch_rows(
            1,
            MON,
            make_lesson(1, 1, "Ana"),
            make_lesson(1, 2, "Ana"),
            make_lesson(2, 1, "Dara"),
        ),
        *make_fetch_rows(1, TUE, make_lesson("unknown", 1)),
        *make_fetch_rows(
            1,
            WED,
            make_lesson(2, 1, "Dara"),
            make_lesson(1, 1, "Anna"),
            make_lesson(1, 1, "x"),
            make_lesson(1, 3),
        ),
        *make_fetch_rows(2, MON, make_lesson(2, 9, "Dara")),
        *make_fetch_rows(2, THU),
    ]
    expected = [
        (1, utc_timestamp(WED), *key(1, 1), "renamed", "Ana", "Anna"),
        (1, utc_timestamp(WED), *key(1, 2), "removed", "Ana", None),
        (1, utc_timestamp(WED), *key(1, 3), "added", None, ""),
        (2, utc_timestamp(THU), *key(2, 9), "removed", "Dara", None),
    ]
    check(audits.sheet_changes, expected, sheet_rows=sheet_rows)


def test_lesson_is_withdrawn_when_absent_from_all_current_sheets(check):
    sheet_rows = [
        *make_fetch_rows(
            1, MON, make_lesson(1, 1), make_lesson(1, 2), make_lesson(1, 3)
        ),
        *make_fetch_rows(1, TUE, make_lesson(1, 1)),
        *make_fetch_rows(1, WED),
        *make_fetch_rows(2, MON, make_lesson(1, 3)),
        *make_fetch_rows(2, TUE, make_lesson("unknown", 1)),
    ]
    expected = [
        (*key(1, 1), utc_timestamp(MON), utc_timestamp(TUE), 2),
        (*key(1, 2), utc_timestamp(MON), utc_timestamp(MON), 0),
    ]
    stored_lessons = [make_lesson(1, 1), make_lesson(1, 1), make_lesson(2, 5)]
    check(
        audits.withdrawn_lessons, expected, sheet_rows=sheet_rows, lesson=stored_lessons
    )


def test_correction_is_flagged_as_ignored_when_no_stored_row_matches(check):
    stored_lessons = [
        *(make_lesson(1, 1, name) for name in "abc"),
        make_lesson(1, 2, "old"),
        make_lesson(1, 3, None),
    ]
    latest_lessons = [
        make_lesson(1, 1, "b"),
        *(make_lesson(1, n, "new") for n in (2, 3, 4, 5)),
        make_lesson(1, 6, ""),
    ]
    earlier_lessons = [make_lesson(1, 4, "first"), make_lesson(1, 6, "first")]
    sheet_rows = make_fetch_rows(1, MON, *earlier_lessons) + make_fetch_rows(
        2, TUE, *latest_lessons
    )
    stored_names = {2: "old", 3: None, 4: "first"}
    expected = [
        (*key(1, n), name, "new", 2, utc_timestamp(TUE))
        for n, name in stored_names.items()
    ]
    check(
        audits.ignored_corrections,
        expected,
        sheet_rows=sheet_rows,
        lesson=stored_lessons,
    )


def test_lesson_is_blocked_when_only_in_rejected_fetches(check):
    sheet_rows = [
        *make_fetch_rows(
            1,
            MON,
            make_lesson(1, 1),
            make_lesson(1, 2),
            make_lesson(1, 3),
            make_lesson("unknown", 4),
        ),
        *make_fetch_rows(1, TUE, make_lesson("unknown", 4), make_lesson(1, 1)),
        *make_fetch_rows(2, WED, make_lesson(1, 2)),
    ]
    expected = [(*key(1, 1), utc_timestamp(MON), utc_timestamp(TUE), 1, 1)]
    check(
        audits.blocked_lessons,
        expected,
        sheet_rows=sheet_rows,
        lesson=[make_lesson(1, 3)],
    )


def test_load_summary_counts_every_row_in_chronological_order(check):
    tables = make_upload_tables(
        (1, "a/1.xlsx", WED, [make_lesson(1, 2), make_lesson(1, 3)]),
        (
            2,
            "a/1.xlsx",
            TUE,
            [
                make_lesson(1, 1),
                make_lesson(1, 1),
                make_lesson(1, 2),
                make_lesson(1, 2),
            ],
        ),
        (3, "a/1.xlsx", MON, [make_lesson(1, 3), make_lesson("unknown", 1)]),
        (4, "a/1.xlsx", MON, []),
    )
    expected = [
        (1, True, 2, 0, 0, 1, 1),
        (2, True, 4, 0, 2, 1, 1),
        (3, False, 2, 2, 0, 0, 0),
        (4, True, 0, 0, 0, 0, 0),
    ]
    check(loads.load_ledger, expected, lesson=[make_lesson(1, 1)], **tables)


def test_late_arriving_lessons_restate_revenue_by_lesson_month(check):
    late_lessons = [
        *make_lessons(1, "2024-08-05"),
        make_lesson(2, 1),
        make_lesson(2, 2),
        make_lesson(9, 2),
        *make_lessons(2, "2024-12-03"),
    ]
    expected = [
        (day("2024-08-31"), 1, 0, 20, 20, 0, 30_000, 30_000),
        (day("2024-09-30"), 0, 0, 0, 0, 0, 0, 0),
        (october_date(31), 2, 20, 40, 20, 30_000, 60_000, 30_000),
    ]
    tables = make_upload_tables((1, "a/1.xlsx", MON, late_lessons))
    check(loads.late_lesson_restatement, expected, lesson=[make_lesson(2, 1)], **tables)


def test_cohort_retention_counts_reactivated_students(check):
    stored_lessons = make_lessons(
        1, "2024-09-02", "2024-11-04", "2024-11-04", "2024-12-01"
    )
    stored_lessons += make_lessons(9, "2024-09-30") + make_lessons(2, "2024-11-30")
    september = day("2024-09-30")
    november = day("2024-11-30")
    expected = [
        (september, 0, 2, 2, 2, 1.0),
        (september, 1, 2, 0, 0, 0.0),
        (september, 2, 2, 1, 2, 0.5),
        (november, 0, 1, 1, 1, 1.0),
    ]
    check(cohort_retention, expected, lesson=stored_lessons)


def test_revenue_movements_reconcile_consecutive_months(check):
    students = [*STUDENTS[1:], (3, "Eli", 7, "EUR")]
    stored_lessons = make_lessons(2, "2024-09-02", "2024-11-04") + make_lessons(
        3, "2024-10-01", "2024-11-01", "2024-11-02"
    )
    expected = [
        ("EUR", day("2024-09-30"), 0, 20, 0, 0, 0, 20),
        ("EUR", day("2024-10-31"), 20, 7, 0, 0, 20, 7),
        ("EUR", day("2024-11-30"), 7, 0, 20, 7, 0, 34),
    ]
    check(monthly_revenue_movements, expected, lesson=stored_lessons, students=students)


PAYLOADS = [
    (1, utc_timestamp("2024-10-02T23:59:59"), 200, make_rate_response(USD=5)),
    (2, utc_timestamp("2024-10-03"), 500, make_rate_response(USD=50)),
    (3, utc_timestamp("2024-10-31"), 200, make_rate_response(USD=1, KRW=1000)),
    (4, utc_timestamp("2024-12-01"), 200, make_rate_response()),
]


def test_revaluation_uses_each_valid_payload_since_month_end(check):
    expected = [(october_date(31), 2, 20, 25, 25_000, 30_000)]
    check(
        exchange.rate_revaluation,
        expected,
        lesson=[make_lesson(1, 1)],
        fx_payloads=PAYLOADS,
    )


def test_historical_revenue_uses_latest_valid_rate_as_of_lesson_date(check):
    expected = [
        (october_date(1), "USD", 25, None, None, None),
        (october_date(2), "USD", 25, 1, 5.0, 7500.0),
        (october_date(30), "USD", 25, 1, 5.0, 7500.0),
        (october_date(31), "USD", 25, 3, 25.0, 25_000.0),
    ]
    stored_lessons = [make_lesson(1, n) for n in (1, 2, 30, 31)]
    check(
        exchange.revenue_at_historical_rates,
        expected,
        lesson=stored_lessons,
        fx_payloads=PAYLOADS,
    )


def test_unknown_currency_codes_map_to_quoted_codes_where_possible(check):
    codes = ["USD", "usd", "$", "EUR ", "RUR", "XYZ"]
    students = [(n, "", 100, code) for n, code in enumerate(codes)]
    expected = [
        ("usd", "USD", 2, 200, 160),
        ("$", "USD", 1, 100, 80),
        ("EUR ", "EUR", 1, 100, 100),
        ("RUR", "RUB", 1, 100, 1),
        ("XYZ", None, 1, 100, None),
    ]
    stored_lessons = [make_lesson(n, 1) for n in (*range(6), 1)]
    check(
        audits.currency_code_repairs, expected, students=students, lesson=stored_lessons
    )


def test_duplicate_lessons_are_reported_even_without_revenue(check):
    stored_lessons = [
        make_lesson(1, 1, kind=kind)
        for kind in ("regular", "Regular", " regular\n", "trial")
    ]
    stored_lessons += [make_lesson(3, 1), make_lesson(9, 1)] * 2
    expected = [
        (*key(1, 1), 3, "USD", 50),
        *((*key(n, 1), 2, None, None) for n in (3, 9)),
    ]
    students = [*STUDENTS, (3, "Eli", 7, None)]
    check(
        audits.double_billed_lessons, expected, students=students, lesson=stored_lessons
    )


def test_feed_gap_with_rate_jump_raises_both_alerts(spark, tmp_path):
    payloads = [
        (1, utc_timestamp("2024-11-01"), 200, make_rate_response(GBP=0.8)),
        (2, utc_timestamp("2024-12-01"), 200, make_rate_response(USD=1.375)),
    ]
    alerts_df = exchange.rate_feed_alerts(
        spark, create_data_dir(tmp_path, fx_payloads=payloads)
    )
    gap_alerts = [(code, 30, "gap") for code in ("EUR", "KRW", "RUB", "USD")]
    expected = [*gap_alerts, ("USD", 30, "jump"), ("GBP", 31, "stale")]
    assert sorted(rows(alerts_df.select("currency", "days", "alert"))) == sorted(
        expected
    )


def test_insert_ignore_skips_incomplete_uploads_and_keeps_earliest_row(check):
    tables = make_upload_tables(
        (1, "a/1.xlsx", TUE, [make_lesson(1, 2, "later")]),
        (2, "a/1.xlsx", MON, [make_lesson("unknown", 1), make_lesson(1, 2, "earlier")]),
        (
            3,
            "a/1.xlsx",
            MON,
            [make_lesson(1, 1, kind=None)],
            ["student_id", "lesson_date"],
        ),
    )
    tables["upload_rows"].append((99, 1, "1", "2024-10-09", "regular", "of no upload"))
    check(
        steps.insert_ignore,
        [make_lesson(1, 2, "earlier")],
        lesson=[make_lesson(1, 1)],
        **tables,
    )


def test_atomic_load_reports_status_for_all_exports_including_empty(check):
    contents = {
        "empty": "",
        "blank": "\n\n",
        "sound": "h\n1,2024.1.5",
        "bad": "h\n1,someday",
    }
    expected = [
        ("empty", 0, 0, 0, None, "ok"),
        ("blank", 0, 0, 0, None, "ok"),
        ("sound", 1, 0, 0, None, "ok"),
        ("bad", 1, 1, 0, 1, "bad_date"),
    ]
    exports = [
        (path, utc_timestamp(MON), content) for path, content in contents.items()
    ]
    check(steps.atomic_load, expected, sheet_exports=exports)


def test_lesson_revenue_is_attributed_to_first_accepted_sheet(check):
    sheet_rows = [
        *make_fetch_rows(
            3, MON, make_lesson(2, 1), make_lesson(2, 2), make_lesson("unknown", 1)
        ),
        *make_fetch_rows(2, TUE, make_lesson(2, 1), *make_lessons(2, "2024-12-03")),
        *make_fetch_rows(1, WED, make_lesson(2, 1), make_lesson(2, 2)),
        *make_fetch_rows(1, THU, make_lesson(2, 2)),
    ]
    expected = [
        (2, october_date(31), "EUR", 2, 2, 40),
        (1, october_date(31), "EUR", 1, 0, 20),
        (None, october_date(31), "USD", 1, 0, 25),
    ]
    stored_lessons = [
        make_lesson(2, 1),
        make_lesson(2, 1),
        make_lesson(1, 1, kind=None),
    ]
    check(tutor_revenue, expected, sheet_rows=sheet_rows, lesson=stored_lessons)
