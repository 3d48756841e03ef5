"""Lesson deduplication: set operations that emulate a database's unique index.

Keys are compared with exact, null-safe equality. Incoming duplicates are partially aggregated
before reaching a single task, so a lesson resent any number of times cannot overload that task.

``partitions``, from ``sizing.partitions_for_tables``, bounds the rows per task. Without it, task
size depends on the input splits and the session's number of shuffle partitions.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    lower,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from lessonledger.operators.joins import prepare_shuffle_hash_join, spread_join
from lessonledger.schemas import LESSON_KEY
from lessonledger.sizing import partitions_for_tables


def aggregate_by_key(
    df: DataFrame,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
    salt_by: Sequence[str],
    key: Sequence[str] = LESSON_KEY,
    partitions: int | None = None,
) -> DataFrame:
    """Aggregate to one row per key. ``aggregations`` maps output names to (function, input) pairs.

    Each function must be able to merge its own partial results, as ``min`` can: with
    ``partitions``, rows are first aggregated by key and a salt derived from ``salt_by``.
    """
    agg_exprs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()
    ]
    if not partitions:
        return df.groupBy(*key).agg(*agg_exprs)
    salted = df.withColumn("_salt", pmod(xxhash64(*key, *salt_by), lit(partitions)))
    partials = (
        salted.repartition(partitions, *key, "_salt")
        .groupBy(*key, "_salt")
        .agg(*agg_exprs)
    )
    final_exprs = [
        agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()
    ]
    return partials.repartition(partitions, *key).groupBy(*key).agg(*final_exprs)


def keep_first_per_key(
    df: DataFrame,
    order_by: Sequence[str],
    key: Sequence[str] = LESSON_KEY,
    partitions: int | None = None,
) -> DataFrame:
    """Return the first row for each key, ranked by the ``order_by`` columns."""
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    aggregations = {"first": (F.min, struct(*order_by, *other_cols))}
    first_rows = aggregate_by_key(df, aggregations, order_by, key, partitions)
    return first_rows.select(*key, "first.*").select(*df.columns)


def deduplicate_lessons(lessons: DataFrame) -> DataFrame:
    """Return one row per lesson, with its minimum student name and its row count as ``copies``."""
    return lessons.groupBy(*LESSON_KEY).agg(
        F.min("student_name").alias("student_name"), count("*").alias("copies")
    )


def select_join_keys(lessons: DataFrame, key: Sequence[str] = LESSON_KEY) -> DataFrame:
    """Select the lessons' null-safe join keys, including duplicates."""
    return lessons.select(
        *(value.alias(name) for name, value in _build_join_key(key).items())
    )


def select_distinct_keys(stored: DataFrame, partitions: int) -> DataFrame:
    """Return the distinct keys from :func:`select_join_keys`, partitioned for a shuffle hash join.

    Nearly all stored keys are unique, so duplicates are dropped per partition after the shuffle.
    """
    keys = select_join_keys(stored)
    return keys.repartition(partitions, *keys.columns).distinct().hint("shuffle_hash")


def anti_join_keys(
    df: DataFrame, existing_keys: Iterable[DataFrame], key: Sequence[str] = LESSON_KEY
) -> DataFrame:
    """Anti join ``df`` against each ``existing_keys`` table, as built by :func:`select_join_keys`.

    The input should have few rows per key. Tables are joined one at a time to avoid shuffling
    bucketed ones.
    """
    unmatched = df.withColumns(_build_join_key(key))
    for keys in existing_keys:
        unmatched = unmatched.join(keys, keys.columns, "left_anti")
    return unmatched.select(*df.columns)


def deduplicate_new_rows(
    incoming: DataFrame,
    existing_keys: Iterable[DataFrame],
    order_by: Sequence[str],
    key: Sequence[str] = LESSON_KEY,
    partitions: int | None = None,
) -> DataFrame:
    """Return the rows to append: the first by ``order_by`` per key not in ``existing_keys``."""
    return anti_join_keys(
        keep_first_per_key(incoming, order_by, key, partitions), existing_keys, key
    )


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return all incoming rows whose key is not already stored, including duplicates.

    The join is salted by ``row_no``. Both tables are counted unless ``partitions`` is given.
    """
    partitions = partitions or partitions_for_tables(incoming, stored)
    stored_keys = select_distinct_keys(stored, partitions)
    keyed = incoming.withColumns(_build_join_key(LESSON_KEY))
    new_rows = spread_join(
        keyed, stored_keys, stored_keys.columns, "row_no", "left_anti", partitions
    )
    return new_rows.select(*incoming.columns)


def find_case_conflicts(
    incoming: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Simulate inserting deduplicated lessons into a unique index with case-insensitive types.

    ``outcome`` is ``conflict`` if a stored lesson or one earlier by ``order_by`` matches, otherwise
    ``inserted``. ``kept_type`` is the minimum type among the matching rows the index retains.
    """
    normalized_type = _to_null_safe_key(lower("lesson_type")).alias("_folded")
    index_key = ["student_id", "lesson_date", "_folded"]
    candidates = incoming.select("*", normalized_type)
    partitions = partitions_for_tables(incoming)
    stored_matches = (
        stored.select(*LESSON_KEY, normalized_type)
        .join(
            prepare_shuffle_hash_join(candidates, index_key, partitions),
            index_key,
            "left_semi",
        )
        .groupBy(*index_key)
        .agg(F.min(struct("lesson_type")).alias("_held"))
    )
    key_window = Window.partitionBy(*index_key).orderBy(*order_by)
    is_first = col("_held").isNull() & (row_number().over(key_window) == 1)
    retained = coalesce("_held", first(struct("lesson_type")).over(key_window))
    return candidates.join(
        stored_matches.hint("shuffle_hash"), index_key, "left"
    ).select(
        *incoming.columns,
        when(is_first, "inserted").otherwise("conflict").alias("outcome"),
        retained["lesson_type"].alias("kept_type"),
    )


def _build_join_key(key: Sequence[str]) -> dict[str, Column]:
    """Build the join key columns, encoding nullable text because equi-joins never match nulls.

    Ids and dates are never null, so they are used as is.
    """
    return dict(
        (
            (name, col(name))
            if name in ("student_id", "lesson_date")
            else (f"{name}_key", _to_null_safe_key(col(name)))
        )
        for name in key
    )


def _to_null_safe_key(text: Column) -> Column:
    """Encode text so that null maps to a sentinel that cannot collide with any other value."""
    return coalesce(concat(lit("="), text), lit(""))
