"""Scalability tests: skew-resistant joins, scan pruning and shared scratch storage."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from lessonledger.operators.components import connected_components
from lessonledger.operators.dedupe import deduplicate_new_rows
from lessonledger.operators.joins import lookup_join, spread_join
from lessonledger.operators.validation import ARRIVAL_ORDER
from lessonledger.queries import audits, business, intake, reports
from lessonledger.queries.common import read_fetches, create_scratch_store
from lessonledger.sources.scratch import materialize, scratch_path
from tests.support.frames import NO_BROADCAST, row_multiset, create_df, rows, settings

NO_AQE_CONF = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
# AQE skew join thresholds, scaled down to the size of the test tables.
SKEW_JOIN_CONF = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_facts(spark, copies):
    """Build a fact table where a third of the rows have key 0 and a sixth have a null key.

    If ``copies`` is true, the rows for each of those two keys are exact duplicates.
    """
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 997)
    note = when(key > 0, col("id")) if copies else col("id")
    return spark.range(24_000, numPartitions=6).select(
        key.alias("key"), note.alias("note")
    )


def ancestors_of_scan(df, path_fragment):
    """Return the ancestor operators of the single scan matching a path, nearest first."""

    def walk(node, ancestors):
        children = node.children()
        if (
            node.nodeName().startswith("Scan")
            and path_fragment in node.relation().inputFiles()[0]
        ):
            yield ancestors
        for i in range(children.size()):
            yield from walk(children.apply(i), [node.nodeName(), *ancestors])

    (scan_ancestors,) = walk(df._jdf.queryExecution().executedPlan().initialPlan(), [])
    return [name for name in scan_ancestors if name not in ("Project", "Filter")]


@pytest.mark.parametrize("join", [lookup_join, spread_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_mixed_key_types(spark, join, how):
    facts = make_skewed_facts(spark, copies=False)
    lookup = create_df(
        spark, "key int, fee int", [(0, 1), (0, 1), (0, 2), (5, 3), (None, 4)]
    )
    with settings(spark, NO_BROADCAST):
        assert row_multiset(join(facts, lookup, ["key"], "note", how)) == row_multiset(
            facts.join(lookup, "key", how)
        )


@pytest.mark.parametrize("join", [lookup_join, spread_join])
@pytest.mark.parametrize(
    ("copies", "session"), [(False, NO_AQE_CONF), (True, SKEW_JOIN_CONF)]
)
def test_hot_key_is_split_across_partitions(spark, join, copies, session):
    facts = make_skewed_facts(spark, copies)
    lookup = spark.range(997).toDF("key").distinct()

    def max_partition_fraction(joined_df):
        partition_sizes = row_multiset(joined_df.select(spark_partition_id()))
        return max(partition_sizes.values()) / partition_sizes.total()

    with settings(spark, NO_AQE_CONF):
        assert max_partition_fraction(facts.join(lookup, "key")) > 0.4
    with settings(spark, session):
        assert max_partition_fraction(join(facts, lookup, ["key"], "note")) < 0.25


def test_load_does_not_sort_or_shuffle_existing_store(spark, sample_dir):
    store = create_scratch_store(spark, sample_dir)
    incoming_df = read_fetches(spark, sample_dir).accepted_rows()
    for conf in ({}, NO_BROADCAST):
        with settings(spark, conf):
            new_rows = deduplicate_new_rows(
                incoming_df, store.known_keys(), ARRIVAL_ORDER
            )
            assert ancestors_of_scan(new_rows, "/_keys/") == ["ShuffledHashJoin"]
            assert not any("lesson.parquet" in file for file in new_rows.inputFiles())
    assert not spark.catalog.listTables()


def test_daily_amounts_shuffle_lessons_once_without_broadcast(spark, sample_dir):
    with settings(spark, NO_BROADCAST):
        ancestors = ancestors_of_scan(
            reports.sum_by_day_currency(spark, sample_dir), "lesson.parquet"
        )
    assert ancestors[: ancestors.index("HashAggregate")] == [
        "Exchange",
        "Sort",
        "SortMergeJoin",
    ]


def test_post_join_filter_is_pushed_down_without_broadcast(spark, sample_dir, capsys):
    with settings(spark, NO_BROADCAST):
        fees = reports.join_students(spark, sample_dir).filter(
            "lesson_date = DATE '2024-10-02'"
        )
        plan = get_query_plan(fees.select("fee"), capsys)
    assert "EqualTo(lesson_date,2024-10-02)" in plan
    assert "ReadSchema: struct<student_id:bigint,lesson_date:date>" in plan


@pytest.mark.parametrize(
    "audit", [audits.sheet_changes, audits.withdrawn_lessons, audits.blocked_lessons]
)
def test_audit_needs_no_scratch_storage_without_broadcast(spark, sample_dir, audit):
    with settings(spark, NO_BROADCAST):
        assert all(sample_dir in file for file in audit(spark, sample_dir).inputFiles())


def test_daily_amounts_prune_columns_and_use_broadcast_join(spark, sample_dir, capsys):
    plan = get_query_plan(reports.sum_by_day_currency(spark, sample_dir), capsys)
    assert "ReadSchema: struct<student_id:bigint,lesson_date:date>" in plan
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_large_price_list_is_not_broadcast(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_query_plan(reports.sum_by_day_currency(spark, sample_dir), capsys)
    assert "Broadcast" not in plan


def test_date_filter_is_pushed_down(spark, sample_dir, capsys):
    plan = get_query_plan(reports.filter_on_date(spark, sample_dir), capsys)
    assert "EqualTo(lesson_date,2024-10-02)" in plan


def test_latest_file_prunes_content_column(spark, sample_dir, capsys):
    assert "content" not in get_query_plan(
        intake.latest_file(spark, sample_dir), capsys
    )


def test_top_students_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(business.top_students_by_month(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "probe")


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(3)
    shuffled_ids = rng.sample(range(1000, 2000), 60)
    edges = [
        *[(n, n + 1) for n in range(-20, 80)],
        *zip(shuffled_ids, shuffled_ids[1:]),
        *[(9999, n) for n in range(3000, 3100)],
        *[(rng.randrange(5000, 5100), rng.randrange(5000, 5100)) for _ in range(60)],
        (7, 7),
        (8000, 8000),
        (1, 0),
    ]
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual = rows(connected_components(create_df(spark, "a bigint, b bigint", edges)))
    assert sorted(actual) == sorted(
        (n, min(ids)) for n, ids in components.items() if n != min(ids)
    )
