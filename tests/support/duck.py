"""Compare Spark results with DuckDB queries over the same files."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from tests.support.frames import rows, to_tuples


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that columns and rows match, counting duplicates and allowing float rounding error."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    actual_rows = sorted(rows(df), key=_row_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row):
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(exact_values), [value for value in row if type(value) is float]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs
