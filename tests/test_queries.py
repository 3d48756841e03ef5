"""Test every query against its reference SQL and check the structure of its plan."""

import pytest

from lessonledger.queries.catalog import get_all_queries, get_reference_sql
from tests.support import awkward
from tests.support.duck import assert_matches_sql
from tests.support.frames import NO_BROADCAST, rows, settings, write_tables

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Simulate a cluster whose configuration differs as much as possible from the default session.
ALTERNATE_SESSION_CONF = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Seoul",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

RATE_ONLY_QUERIES = {
    "check_fx_payload",
    "extract_rates",
    "rate_feed_alerts",
    "conversion_factors",
    "cross_rates",
    "stream_latest_rates",
    "fx_snapshot_scan",
    "inverse_rate",
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, name):
    with settings(spark, ALTERNATE_SESSION_CONF):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir),
            awkward_dir,
            get_reference_sql(QUERIES[name]),
        )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = dict.fromkeys(awkward.TABLES, []) | {"fx_payloads": awkward.FX_PAYLOADS}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in RATE_ONLY_QUERIES]
)
def test_query_handles_empty_input_tables(spark, empty_dir, name):
    expected_row_counts = {
        "report_reconciliation": 6,
        "revenue_forecast": 4 * 28,
        "nightly_backfill": 63,
    }
    assert len(rows(QUERIES[name](spark, empty_dir))) == expected_row_counts.get(
        name, 0
    )
