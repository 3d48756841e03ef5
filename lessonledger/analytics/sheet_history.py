"""Change detection for tutors' sheet edits, which the append-only store does not reflect.

Only accepted fetches are considered. Each job groups rows by lesson key, so a sheet containing
most of the rows is distributed across all tasks instead of causing skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from lessonledger.operators.joins import spread_join
from lessonledger.operators.validation import ARRIVAL_ORDER, Batches
from lessonledger.schemas import LESSON_KEY


def detect_sheet_changes(fetches: Batches) -> DataFrame:
    """Return lessons ``added``, ``removed`` or ``renamed`` since the same sheet's previous fetch.

    Each row is compared twice: as the new state for its own fetch, and as the old state for the
    next fetch.
    """
    compared_at = when(col("has_previous"), col("arrived_at"))
    comparisons = array(
        struct(compared_at.alias("fetched_at"), lit(True).alias("is_new")),
        struct(col("next_at").alias("fetched_at"), lit(False).alias("is_new")),
    )
    old, new = col("old_name"), col("new_name")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("renamed")
    )
    return (
        _get_sequenced_rows(fetches)
        .select("*", inline(comparisons))
        .dropna(subset="fetched_at")
        .groupBy(col("batch_id").alias("sheet_id"), "fetched_at", *LESSON_KEY)
        .agg(
            _first_matching_name(~col("is_new")).alias("old_name"),
            _first_matching_name(col("is_new")).alias("new_name"),
        )
        .filter(~old.eqNullSafe(new))
        .select("sheet_id", "fetched_at", *LESSON_KEY, change.alias("change"), old, new)
    )


def find_withdrawn_lessons(fetches: Batches, stored: DataFrame) -> DataFrame:
    """Return previously fetched lessons missing from all current sheets, with stored row counts."""
    fetched_rows = _get_sequenced_rows(fetches).select(
        *LESSON_KEY, "arrived_at", col("next_at").isNull().alias("is_current")
    )
    return (
        fetched_rows.unionByName(stored.select(*LESSON_KEY), allowMissingColumns=True)
        .groupBy(*LESSON_KEY)
        .agg(
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            count_if(col("arrived_at").isNull()).alias("stored_rows"),
            bool_or("is_current").alias("is_current"),
        )
        .filter(col("first_seen").isNotNull() & ~col("is_current"))
        .drop("is_current")
    )


def find_ignored_corrections(fetches: Batches, stored: DataFrame) -> DataFrame:
    """Return lessons whose latest student name on a sheet matches none of their stored names.

    Lessons not yet loaded are compared with their first fetched name, which a load would store.
    """
    name_by_arrival = struct(*ARRIVAL_ORDER, "student_name")
    fetched_names = (
        fetches.accepted_rows()
        .groupBy(*LESSON_KEY)
        .agg(
            F.min(name_by_arrival)["student_name"].alias("first_name"),
            F.max(name_by_arrival)["student_name"].alias("latest_name"),
            F.max(name_by_arrival)["batch_id"].alias("sheet_id"),
            F.max(name_by_arrival)["arrived_at"].alias("fetched_at"),
        )
        .filter(col("latest_name") != "")
    )
    stored_names = stored.distinct().withColumn("is_stored", lit(True))
    retained_name = when(col("is_stored"), col("student_name")).otherwise(
        col("first_name")
    )
    latest_cols = ("latest_name", "sheet_id", "fetched_at")
    return (
        fetched_names.join(stored_names, list(LESSON_KEY), "left")
        .groupBy(*LESSON_KEY, *latest_cols)
        .agg(
            F.min(retained_name).alias("kept_name"),
            bool_or(retained_name.eqNullSafe(col("latest_name"))).alias("is_kept"),
        )
        .filter(~col("is_kept"))
        .select(*LESSON_KEY, "kept_name", *latest_cols)
    )


def plan_sync_actions(fetches: Batches, stored: DataFrame) -> DataFrame:
    """Plan a sync with the current sheets: an action per stored row, plus the rows to insert.

    The ``action`` is ``inserted``, ``deleted`` (for a withdrawn lesson), ``renamed`` or ``kept``.
    The name comes from the lesson's last row on a current sheet; an empty name never overwrites.
    """
    join_keys = list(LESSON_KEY)
    current_row = when(col("next_at").isNull(), struct(*ARRIVAL_ORDER, "student_name"))
    sheet_lessons = (
        _get_sequenced_rows(fetches)
        .groupBy(*join_keys)
        .agg(
            F.max(current_row)["student_name"].alias("sheet_name"),
            lit(True).alias("was_sent"),
        )
    )
    new_name = col("sheet_name")
    old_name = col("student_name")
    is_renamed = (new_name != "") & ~new_name.eqNullSafe(old_name)
    action = when(col("was_sent") & new_name.isNull(), "deleted").when(
        is_renamed, "renamed"
    )
    stored_actions = spread_join(
        stored, sheet_lessons, join_keys, "student_name", "left"
    ).select(
        *join_keys,
        when(is_renamed, new_name).otherwise(old_name).alias("student_name"),
        old_name.alias("old_name"),
        action.otherwise("kept").alias("action"),
    )
    unmatched = sheet_lessons.dropna().join(
        stored.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    inserts = unmatched.select(
        *join_keys, new_name.alias("student_name"), lit("inserted").alias("action")
    )
    return stored_actions.unionByName(inserts, allowMissingColumns=True)


def _get_sequenced_rows(fetches: Batches) -> DataFrame:
    """Return accepted rows with a flag for a previous fetch and their sheet's next fetch time."""
    fetch_window = Window.partitionBy("batch_id").orderBy("arrived_at")
    sequenced_fetches = fetches.accepted().withColumns(
        {
            "has_previous": lag("arrived_at").over(fetch_window).isNotNull(),
            "next_at": lead("arrived_at").over(fetch_window),
        }
    )
    return fetches.rows_of(sequenced_fetches)


def _first_matching_name(condition: Column) -> Column:
    return min_by("student_name", when(condition, col("row_no")))
