"""Test loading into Parquet and database stores."""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lessonledger.operators.dedupe import (
    deduplicate_new_rows,
    select_join_keys,
    filter_new_rows,
)
from lessonledger.operators.validation import validate_upload_batches
from lessonledger.plans.loading import (
    dedupe_store,
)
from lessonledger.schemas import TABLE_SCHEMAS
from tests.support import awkward
from tests.support.frames import row_multiset, day, create_df, rows

NEW_LESSONS = [
    (3, day("2023-06-01"), None, None),
    (777, day("2024-10-02"), "regular", "Unlisted"),
    (2, day("2024-12-03"), "regular", "Booked"),
    (1, day("2024-10-02"), "", "Not stored"),
]
EXPECTED_STORE_ROWS = Counter(awkward.LESSON + NEW_LESSONS)


@pytest.fixture
def uploads(spark):
    tables = (
        create_df(spark, name, awkward.TABLES[name])
        for name in ("uploads", "upload_rows")
    )
    return validate_upload_batches(*tables)


@pytest.fixture
def log_dir(tmp_path):
    return str(tmp_path / "log")


def test_deduplication_does_not_overwrite_existing_store(spark, tmp_path):
    deduped_df = dedupe_store(
        create_df(spark, "lesson", awkward.LESSON), str(tmp_path / "store")
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        dedupe_store(deduped_df, str(tmp_path / "store"))
    assert (
        dedupe_store(deduped_df, str(tmp_path / "again")).count() == deduped_df.count()
    )


LESSONS_STRATEGY = st.lists(
    st.tuples(
        st.integers(1, 2),
        st.dates(day("2024-01-01"), day("2024-01-02")),
        st.sampled_from([None, "", "a", "A", "a "]),
        st.sampled_from([None, "", "x", "y"]),
    ),
    max_size=25,
)


@examples(max_examples=10, deadline=None, database=None)
@given(LESSONS_STRATEGY, LESSONS_STRATEGY)
def test_set_based_deduplication_matches_row_by_row_inserts(
    spark, stored_lessons, incoming_lessons
):
    numbered_rows = [(*lesson, n) for n, lesson in enumerate(incoming_lessons)]
    new_rows = [
        row
        for row in numbered_rows
        if row[:3] not in {lesson[:3] for lesson in stored_lessons}
    ]
    first_row_by_key = {row[:3]: row for row in reversed(new_rows)}

    incoming_df = create_df(
        spark, TABLE_SCHEMAS["lesson"] + ", row_no int", numbered_rows
    )
    stored_df = create_df(spark, "lesson", stored_lessons)
    assert row_multiset(filter_new_rows(incoming_df, stored_df)) == Counter(new_rows)
    assert row_multiset(
        deduplicate_new_rows(incoming_df, [select_join_keys(stored_df)], ["row_no"])
    ) == Counter(first_row_by_key.values())
