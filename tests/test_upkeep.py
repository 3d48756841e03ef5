"""Tests for compaction, sync, backfill and stored aggregates, including interrupted runs."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from lessonledger.cli import main
from lessonledger.functions.dates import today
from lessonledger.plans import backfill
from lessonledger.plans.syncing import sync_store
from lessonledger.queries.common import read_fetches, create_scratch_context
from lessonledger.sources.filesystem import read_latest_commit
from lessonledger.sources.reports import read_reports
from tests.support.business import (
    STUDENTS,
    create_data_dir,
    make_fetch_rows,
    make_lesson,
    october_date,
)
from tests.support.frames import utc_timestamp, row_multiset, make_rate_response, rows


def power_cut(*_arguments):
    raise OSError("power cut")


def test_sync_applies_current_sheets_and_is_idempotent(spark, tmp_path):
    stored_lessons = [make_lesson(1, n, "Ana") for n in (1, 1, 2, 3, 4)]
    current_lessons = [
        make_lesson(1, 1, "x"),
        make_lesson(1, 1, "Anna"),
        make_lesson(1, 3),
        make_lesson(1, 5),
    ]
    sheet_rows = [
        *make_fetch_rows(1, "2024-11-04", make_lesson(1, 2), make_lesson(1, 9)),
        *make_fetch_rows(1, "2024-11-05", *current_lessons),
        *make_fetch_rows(1, "2024-11-06", make_lesson("unknown", 1)),
    ]
    data_dir = create_data_dir(tmp_path, lesson=stored_lessons, sheet_rows=sheet_rows)
    options = [
        "--data",
        data_dir,
        "--out",
        data_dir,
        "--history",
        f"{data_dir}/lesson.parquet",
    ]
    assert main(["sync", *options]) == 0

    commit_dir = read_latest_commit(spark, f"{data_dir}/synced")["folder"]
    assert row_multiset(spark.read.parquet(f"{commit_dir}/changes")) == {
        (*make_lesson(1, 1, "Anna"), "Ana", "renamed"): 2,
        (*make_lesson(1, 2, "Ana"), "Ana", "deleted"): 1,
        (*make_lesson(1, 5), None, "inserted"): 1,
    }
    synced_df = spark.read.parquet(f"{commit_dir}/lessons")
    assert row_multiset(synced_df) == Counter(
        [make_lesson(1, 1, "Anna")] * 2 + stored_lessons[3:] + [make_lesson(1, 5)]
    )
    second_sync = sync_store(
        read_fetches(spark, data_dir), synced_df, f"{data_dir}/synced"
    )
    assert row_multiset(second_sync.actions.select("action")) == {("kept",): 5}


@pytest.fixture
def missed_nights(tmp_path):
    """Create input for four missed nightly runs from 10 October. 22:00 UTC is midnight in Madrid."""
    sheet_rows = [
        *make_fetch_rows(1, "2024-09-01", make_lesson(1, 1)),
        *make_fetch_rows(
            1,
            "2024-10-10T22:00",
            make_lesson(1, 1),
            make_lesson(1, 2),
            make_lesson(1, 13),
        ),
        *make_fetch_rows(1, "2024-10-12", make_lesson(1, 3)),
        *make_fetch_rows(2, "2024-10-12", make_lesson("unknown", 4)),
        *make_fetch_rows(1, "2024-10-13T22:00", make_lesson(1, 5)),
    ]
    payloads = [
        (1, utc_timestamp("2024-10-11"), 200, make_rate_response()),
        (2, utc_timestamp("2024-10-12"), 200, make_rate_response()),
        (3, utc_timestamp("2024-10-13"), 200, make_rate_response(USD=1)),
    ]
    return create_data_dir(
        tmp_path,
        sheet_rows=sheet_rows,
        fx_payloads=payloads,
        lesson=[make_lesson(2, 1)],
    )


@pytest.mark.parametrize("stop_at", [(backfill, "publish_amounts")])
def test_interrupted_backfill_resumes_with_extended_date_range(
    spark, missed_nights, monkeypatch, stop_at
):
    context = create_scratch_context(spark, missed_nights)
    sheet_rows = spark.read.parquet(f"{missed_nights}/sheet_rows.parquet")
    backfill_args = sheet_rows, context, f"{missed_nights}/log"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(*stop_at, power_cut)
        backfill.backfill_nights(*backfill_args, october_date(10), october_date(12))
    assert sorted(
        rows(
            backfill.backfill_nights(*backfill_args, october_date(10), october_date(13))
        )
    ) == [
        (october_date(10), 1, 0, 1, None, "no_rates", None, None, None),
        (october_date(11), 1, 0, 2, 1, "ok", october_date(11), 60, 90_000),
        (october_date(12), 2, 1, 1, 2, "bad_input", october_date(11), 60, 90_000),
        (october_date(13), 0, 0, 0, 3, "ok", october_date(13), 120, 180_000),
    ]
    assert (
        context.store.read().count() == 5
        and spark.read.parquet(context.log_dir).count() == 4
    )


def test_backfill_with_failed_last_night_exits_nonzero_and_keeps_last_good_reports(
    spark, missed_nights
):
    date_options = ["--since", "2024-10-10", "--as-of", "2024-10-12"]
    assert (
        main(
            ["backfill", "--data", missed_nights, "--out", missed_nights, *date_options]
        )
        == 1
    )
    daily_df = read_reports(spark, f"{missed_nights}/reports", ["daily"])
    assert rows(daily_df.select("lesson_date", "usd")) == [
        (october_date(n), 25) for n in (1, 2, 13)
    ]


def test_strict_nightly_run_fails_on_rejected_fetch(spark, missed_nights):
    options = ["--data", missed_nights, "--out", missed_nights, "--strict"]
    assert main(["nightly", "sheets", *options]) == 1
    assert not {"store", "reports"} & {
        path.name for path in Path(missed_nights).iterdir()
    }


def test_current_date_uses_configured_time_zone(spark, tmp_path):
    # These two time zones are 25 hours apart, so they never share a date.
    zone_ahead = "Pacific/Kiritimati"
    zone_behind = "Pacific/Pago_Pago"
    stored_lessons = [
        (2, today(zone_ahead) - timedelta(days), "regular", "") for days in (0, 3)
    ]
    data_dir = create_data_dir(tmp_path, lesson=stored_lessons)
    options = [
        "--data",
        data_dir,
        "--out",
        data_dir,
        "--history",
        f"{data_dir}/lesson.parquet",
    ]
    for zone, expected_eur in ((zone_ahead, 40), (zone_behind, 20)):
        assert main(["report", *options, "--time-zone", zone]) == 0
        monthly_df = read_reports(spark, f"{data_dir}/reports", ["monthly"])
        assert sum(row.eur for row in monthly_df.collect()) == expected_eur
