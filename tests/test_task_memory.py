"""Tests that per-task memory stays bounded regardless of the number of lessons."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from lessonledger.analytics.load_audit import find_blocked_lessons
from lessonledger.analytics.tutors import compute_tutor_revenue
from lessonledger.operators.dedupe import (
    keep_first_per_key,
    filter_new_rows,
    anti_join_keys,
)
from lessonledger.operators.validation import validate_sheet_batches, workbook_batches
from lessonledger.queries import audits, loads, reports, steps, streams, upkeep
from lessonledger.queries.common import read_fetches, read_uploads, create_scratch_store
from lessonledger.sizing import partitions_for_tables, partitions_for_rows, small_splits
from lessonledger.sources.folders import filter_latest_workbooks
from lessonledger.sources.key_table import write_key_table
from lessonledger.sources.sheets import parse_csv_exports
from lessonledger.sources.tables import read_table
from tests.support.frames import NO_BROADCAST, row_multiset, settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Mimic a large input, where Spark does not shrink splits to give every core one.
FULL_SPLITS_CONF = {"spark.sql.files.openCostInBytes": "128m"}


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda self: written_dfs.append(self) or get_writer(self)),
    )
    return written_dfs


def get_scan_ancestors(df):
    """Return the input files and ancestor operators (nearest first) of each leaf in the plan."""

    def walk(node, ancestors):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.initialPlan(), ancestors)
        elif children.isEmpty():
            files = (
                node.relation().inputFiles() if name.startswith("Scan parquet") else []
            )
            yield " ".join(files), [
                op for op in ancestors if op not in ("Project", "Filter")
            ]
        for i in range(children.size()):
            yield from walk(children.apply(i), [name, *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan(), []))


def get_lesson_scan_parents(*dfs):
    scans = [scan for df in dfs for scan in get_scan_ancestors(df)]
    return {ancestors[0] for files, ancestors in scans if "lesson.parquet" in files}


def get_plan_operators(df):
    return {op for _, ancestors in get_scan_ancestors(df) for op in ancestors}


def generate_lessons(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id % 1000 AS student_id",
        "date_add(DATE '2024-01-01', int(id % 7)) AS lesson_date",
        "if(id % 3 = 0, NULL, 'regular') AS lesson_type",
        "string(id) AS student_name",
    )


def test_partition_count_scales_with_row_count(spark):
    assert (
        partitions_for_tables(spark.range(0)) == spark.sparkContext.defaultParallelism
    )
    assert partitions_for_rows(spark, 10**10) == 10 * partitions_for_rows(spark, 10**9)


def test_deduplication_is_independent_of_partition_count(spark):
    lessons = generate_lessons(spark, 50_000)
    order_by = ["student_name"]
    assert row_multiset(
        keep_first_per_key(lessons, order_by, partitions=5)
    ) == row_multiset(keep_first_per_key(lessons, order_by))


@pytest.mark.parametrize(
    "load",
    [
        steps.atomic_load,
        loads.load_csv_exports,
        loads.load_latest_workbook,
        loads.load_lessons,
        loads.load_sheet_lessons,
        upkeep.skip_index_conflicts,
        streams.stream_workbook_load,
        steps.insert_ignore,
    ],
)
def test_load_does_not_buffer_input_split_or_all_validation_results(
    spark, awkward_dir, written, load
):
    load(spark, awkward_dir)
    assert get_lesson_scan_parents(*written) == {"Exchange"}
    new_lesson_dfs = [
        df for df in written if any("/_keys/" in file for file in df.inputFiles())
    ]
    assert new_lesson_dfs
    for df in new_lesson_dfs:
        *_, validation_ancestors = [
            ancestors
            for _, ancestors in get_scan_ancestors(df)
            if "Generate" in ancestors
        ]
        salting_index = validation_ancestors.index("Generate")
        assert validation_ancestors[salting_index + 1 :][:3] == [
            "Exchange",
            "ShuffledHashJoin",
            "Exchange",
        ]


def test_recently_loaded_keys_are_not_broadcast(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir)
    store.append(generate_lessons(spark, 100))
    new_rows = anti_join_keys(generate_lessons(spark, 120), store.known_keys()[1:])
    assert "BroadcastExchange" not in get_plan_operators(new_rows)
    assert new_rows.count() == 20


def test_orphan_lessons_are_aggregated_before_price_list_join(spark, awkward_dir):
    assert get_lesson_scan_parents(audits.orphan_lessons(spark, awkward_dir)) == {
        "HashAggregate"
    }


def count_stored_key_partitions(df):
    """Return the number of partitions ``generate_lessons`` rows are shuffled into before buffering."""
    assert {
        ancestors[0] for files, ancestors in get_scan_ancestors(df) if not files
    } == {"Exchange"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(
        map(
            int,
            re.findall(r"hashpartitioning\(student_id.*, (\d+)\), REPARTITION", plan),
        )
    )


def test_find_blocked_lessons_repartitions_large_store(spark, awkward_dir):
    blocked_df = find_blocked_lessons(
        read_fetches(spark, awkward_dir), generate_lessons(spark, 10**8)
    )
    assert count_stored_key_partitions(blocked_df) >= 200


def test_preview_aggregates_first_dates_before_price_list_join(spark, awkward_dir):
    assert "HashAggregate" in get_lesson_scan_parents(
        reports.preview_rows(spark, awkward_dir)
    )


def test_load_ledger_repartitions_large_store(spark, awkward_dir, written):
    loads.load_ledger(spark, awkward_dir)
    assert get_lesson_scan_parents(*written) == {"Exchange"}
    new_rows = filter_new_rows(
        read_uploads(spark, awkward_dir).rows, generate_lessons(spark, 10**8)
    )
    assert count_stored_key_partitions(new_rows) >= 200


def test_tutor_revenue_repartitions_large_store(spark, awkward_dir):
    fetches = read_fetches(spark, awkward_dir)
    students = read_table(spark, awkward_dir, "students")
    assert (
        count_stored_key_partitions(
            compute_tutor_revenue(fetches, generate_lessons(spark, 10**8), students)
        )
        >= 200
    )


def write_single_large_file(df, path):
    """Write ``df`` as one uncompressed Parquet file with many row groups and read it back."""
    pq.write_table(df.toArrow(), path, 10, compression="none", use_dictionary=False)
    return df.sparkSession.read.parquet(str(path))


def test_write_key_table_splits_large_file_across_tasks(spark, tmp_path):
    lessons = generate_lessons(spark, 400).withColumn(
        "student_name", repeat(lit("x"), 100_000)
    )
    partition_ids = write_single_large_file(lessons, tmp_path / "lesson").select(
        spark_partition_id().alias("n")
    )
    with settings(spark, FULL_SPLITS_CONF):
        assert partition_ids.distinct().count() == 1
        write_key_table(partition_ids, f"{tmp_path}/keys")
    assert spark.read.parquet(f"{tmp_path}/keys").count() == 3


@pytest.mark.parametrize(("own", "within"), [("1g", str(16 * 2**20)), ("1m", "1m")])
def test_small_splits_never_increases_split_size_and_restores_it_on_error(
    spark, own, within
):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: own}):
        with pytest.raises(OSError), small_splits(spark):
            with small_splits(spark):
                assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == within
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == within
            raise OSError
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_csv_export_partition_count_scales_with_input_size(spark, tmp_path):
    data_dir = tmp_path / "수업 100%25+"
    data_dir.mkdir()
    # Simulate a large input with a 4 GB sparse file; only its size is ever read.
    (data_dir / "sheet_exports.parquet").touch()
    os.truncate(data_dir / "sheet_exports.parquet", 2**32)
    records = parse_csv_exports(read_table(spark, str(data_dir), "sheet_exports"))
    plan = records._jdf.queryExecution().executedPlan().toString()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(path.*, (\d+)\), REPARTITION", plan
    )
    assert int(num_partitions) >= 256


@pytest.mark.parametrize("session", [{}, NO_BROADCAST])
def test_latest_workbooks_are_selected_without_buffering_content(
    spark, awkward_dir, session
):
    with settings(spark, session):
        latest_df = filter_latest_workbooks(
            read_table(spark, awkward_dir, "drop_files")
        )
        (_, content_ancestors), _ = get_scan_ancestors(latest_df)
    assert content_ancestors == ["Exchange", "ShuffledHashJoin"]


def test_workbook_rows_are_counted_without_sorting(spark, awkward_dir):
    validation_results = workbook_batches(
        read_table(spark, awkward_dir, "drop_files")
    ).verdicts
    ((_, ancestors),) = get_scan_ancestors(validation_results)
    assert ancestors[ancestors.index("MapInArrow") + 1 :][:2] == [
        "HashAggregate",
        "Exchange",
    ]
