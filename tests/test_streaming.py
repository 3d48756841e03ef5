"""Streaming output must match the batch result for split, reordered, replayed or interrupted input."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from lessonledger.operators.validation import workbook_batches
from lessonledger.queries import sql, streams
from lessonledger.sources.tables import read_table, stream_table
from lessonledger.streaming import (
    first_seen,
    latest_rates,
    upload_monitor,
    weekly_amounts,
)
from lessonledger.streaming.sinks import LiveTable
from tests.support import awkward
from tests.support.duck import assert_matches_sql
from tests.support.frames import day, append_to_table, rows


def run_weekly_amounts(spark, home):
    table = weekly_amounts.weekly_amounts_table(spark, f"{home}/table")
    inputs = stream_table(spark, home, "lesson"), read_table(spark, home, "students")
    weekly_amounts.track_weekly_amounts(
        *inputs, table, f"{home}/progress"
    ).awaitTermination()
    return table


def run_first_seen(spark, home):
    table = first_seen.first_seen_table(spark, f"{home}/table")
    sheet_rows = stream_table(spark, home, "sheet_rows")
    first_seen.track_first_seen(
        sheet_rows, table, f"{home}/progress"
    ).awaitTermination()
    return table


def run_latest_rates(spark, home):
    table = latest_rates.latest_rates_table(spark, f"{home}/table")
    payloads = stream_table(spark, home, "fx_payloads")
    query = latest_rates.track_latest_rates(
        payloads, table, f"{home}/log", f"{home}/progress"
    )
    query.awaitTermination()
    return table


def run_upload_monitor(spark, home):
    table = upload_monitor.upload_counts_table(spark, f"{home}/table")
    inputs = stream_table(spark, home, "uploads"), stream_table(
        spark, home, "upload_rows"
    )
    upload_monitor.monitor_uploads(
        *inputs, table, f"{home}/progress"
    ).awaitTermination()
    return table


JOBS = [
    (run_weekly_amounts, ["lesson"], streams.STREAM_WEEKLY_AMOUNTS_SQL),
    (run_first_seen, ["sheet_rows"], streams.STREAM_SHEET_FIRST_SEEN_SQL),
    (run_latest_rates, ["fx_payloads"], streams.STREAM_LATEST_RATES_SQL),
    (run_upload_monitor, ["uploads", "upload_rows"], streams.STREAM_UPLOAD_MONITOR_SQL),
]


def append_third_of_rows(home, table_names, chunk_index):
    for table_name in table_names:
        records = awkward.TABLES[table_name]
        append_to_table(
            home,
            table_name,
            random.Random(table_name).sample(records, len(records))[chunk_index::3],
        )


@pytest.mark.parametrize("crash", [None, "before", "during", "after"])
@pytest.mark.parametrize(
    ("run", "inputs", "statement"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_incremental_runs_match_batch_result(
    spark, tmp_path, monkeypatch, run, inputs, statement, crash
):
    home = str(tmp_path)
    original_replace_periods = LiveTable.replace_periods
    append_to_table(home, "students", awkward.STUDENTS)

    def replace_periods_and_fail(table, df):
        if crash != "before":
            original_replace_periods(table, df if crash == "after" else df.limit(1))
        raise OSError("power cut")

    for chunk_index in range(3):
        append_third_of_rows(home, inputs, chunk_index)
        if crash and chunk_index == 1:
            with monkeypatch.context() as patch:
                patch.setattr(LiveTable, "replace_periods", replace_periods_and_fail)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    run(spark, home)
        else:
            table = run(spark, home)
            assert_matches_sql(table.read(), home, statement)


def test_update_rewrites_only_affected_partitions(spark, tmp_path):
    append_to_table(tmp_path, "students", awkward.STUDENTS)
    append_to_table(tmp_path, "lesson", awkward.LESSON)
    run_weekly_amounts(spark, str(tmp_path))
    files_before = set(tmp_path.glob("table/*/*.parquet"))

    append_to_table(tmp_path, "lesson", [(2, day("2023-09-05"), "late", "")])
    run_weekly_amounts(spark, str(tmp_path))

    changed_files = files_before ^ set(tmp_path.glob("table/*/*.parquet"))
    assert {file.parent.name for file in changed_files} == {"period=2023-01-01"}


def test_table_rejects_replay_from_new_checkpoint(spark, awkward_dir, tmp_path):
    table = first_seen.first_seen_table(spark, f"{tmp_path}/table")
    sheet_rows = stream_table(spark, awkward_dir, "sheet_rows")
    first_seen.track_first_seen(
        sheet_rows, table, f"{tmp_path}/progress"
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="a second time"):
        first_seen.track_first_seen(
            sheet_rows, table, f"{tmp_path}/afresh"
        ).awaitTermination()
    assert_matches_sql(table.read(), awkward_dir, streams.STREAM_SHEET_FIRST_SEEN_SQL)


def test_invalid_payloads_are_logged(spark, tmp_path):
    append_to_table(tmp_path, "fx_payloads", awkward.FX_PAYLOADS)
    run_latest_rates(spark, str(tmp_path))
    invalid_df = spark.read.parquet(f"{tmp_path}/log").filter("status <> 'ok'")
    assert sorted(
        payload_id for (payload_id,) in rows(invalid_df.select("payload_id"))
    ) == [2, 3, 4, 5, 6, 7]


def write_input_file(root, path, content):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)
