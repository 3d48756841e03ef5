"""Read-only audits of a load's impact on the lesson store and on reported revenue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    last_day,
    lit,
    struct,
    when,
)

from lessonledger.functions.money import MONEY_TYPE
from lessonledger.operators.dedupe import (
    select_distinct_keys,
    deduplicate_new_rows,
    keep_first_per_key,
    aggregate_by_key,
    filter_new_rows,
    anti_join_keys,
)
from lessonledger.operators.joins import spread_join
from lessonledger.operators.periods import MONTHLY, roll_up, up_to
from lessonledger.operators.pricing import aggregate_billing, compute_daily_amounts
from lessonledger.operators.rates import Rates
from lessonledger.operators.revenue import pivot_currencies, total
from lessonledger.operators.validation import (
    ARRIVAL_ORDER,
    BATCH_KEY,
    Batches,
    is_accepted,
)
from lessonledger.schemas import LESSON_KEY
from lessonledger.sizing import partitions_for_tables
from lessonledger.sources.scratch import materialize


def summarize_batch_loads(batches: Batches, stored: DataFrame) -> DataFrame:
    """Count the rejected, already stored, duplicate and inserted rows in each batch."""
    batches = batches.judged_as(materialize(batches.verdicts, "verdicts"))
    partitions = partitions_for_tables(batches.rows, stored)
    incoming = (
        batches.dealt_over(partitions)
        .accepted_rows()
        .select(*LESSON_KEY, *ARRIVAL_ORDER)
    )
    new_rows = materialize(
        filter_new_rows(incoming, stored, partitions), "unstored-rows"
    )
    new_counts = new_rows.groupBy(*BATCH_KEY).agg(count("*").alias("new_rows"))
    deduped = keep_first_per_key(
        new_rows, ARRIVAL_ORDER, partitions=partitions_for_tables(new_rows)
    )
    inserted_counts = deduped.groupBy(*BATCH_KEY).agg(count("*").alias("inserted"))
    accepted_count = when(is_accepted(), col("data_rows")).otherwise(0)
    return (
        batches.verdicts.join(new_counts, list(BATCH_KEY), "left")
        .join(inserted_counts, list(BATCH_KEY), "left")
        .fillna(0, ["new_rows", "inserted"])
        .select(
            *BATCH_KEY,
            is_accepted().alias("accepted"),
            "data_rows",
            (col("data_rows") - accepted_count).alias("rejected_rows"),
            (accepted_count - col("new_rows")).alias("already_stored"),
            (col("new_rows") - col("inserted")).alias("repeated"),
            "inserted",
        )
    )


def find_blocked_lessons(batches: Batches, stored: DataFrame) -> DataFrame:
    """Return valid lessons that are unbilled because every batch containing them was rejected.

    Each result includes the latest such batch and its ``first_bad_row``, the row to correct.
    """
    batches = batches.dealt_over(partitions_for_tables(batches.rows))
    statuses = batches.verdicts.select(
        *BATCH_KEY, "first_bad_row", is_accepted().alias("gets_in")
    )
    incoming = batches.rows_of(statuses).dropna(subset=["student_id", "lesson_date"])
    aggregations = {
        "gets_in": (bool_or, "gets_in"),
        "waiting_since": (F.min, "arrived_at"),
        "latest": (F.max, struct(*BATCH_KEY, "first_bad_row")),
    }
    blocked = (
        aggregate_by_key(
            incoming, aggregations, ARRIVAL_ORDER, partitions=batches.partitions
        )
        .filter(~col("gets_in"))
        .select(*LESSON_KEY, "waiting_since", "latest.*")
    )
    return anti_join_keys(
        blocked, [select_distinct_keys(stored, partitions_for_tables(stored))]
    )


def summarize_upload_status(
    uploads: DataFrame, batches: Batches, appended: DataFrame
) -> DataFrame:
    """Summarize each uploaded path's status after validating and loading all its saved versions.

    Returns the ``versions`` and ``rejected`` counts and the latest version's validation result.
    ``new_lessons`` counts the appended lessons found in an accepted version, and
    ``resaved_lessons`` counts the subset that loading only the first version would have missed.
    """
    paths = uploads.select(col("upload_id").alias("batch_id"), "path")
    versions = batches.verdicts.join(paths, "batch_id")
    files = versions.groupBy("path").agg(
        count("*").alias("versions"),
        count_if(~is_accepted()).alias("rejected"),
        F.max(struct(*BATCH_KEY))["batch_id"].alias("upload_id"),
        F.max(struct(*BATCH_KEY, "verdict"))["verdict"].alias("verdict"),
        F.min(struct(*BATCH_KEY))["batch_id"].alias("first_id"),
    )
    accepted_versions = versions.filter(is_accepted()).select("path", "batch_id")
    first_versions = files.select("path", "first_id")
    incoming = batches.rows_of(
        spread_join(accepted_versions, first_versions, ["path"], "batch_id")
    )
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*LESSON_KEY).alias("lesson")
    only_in_later_versions = bool_and(col("batch_id") != col("first_id")).alias("later")
    lessons_by_path = incoming.groupBy("path", join_key).agg(only_in_later_versions)
    counts = (
        spread_join(
            lessons_by_path, appended.select(join_key), ["lesson"], "path", "left_semi"
        )
        .groupBy("path")
        .agg(
            count("*").alias("new_lessons"), count_if("later").alias("resaved_lessons")
        )
    )
    return (
        files.drop("first_id")
        .join(counts, "path", "left")
        .fillna(0, counts.columns[1:])
    )


def restate_monthly_totals(
    batches: Batches,
    stored: DataFrame,
    students: DataFrame,
    rates: Rates,
    as_of: date | None = None,
) -> DataFrame:
    """Return monthly totals before and after loading ``batches``, with counts of added lessons.

    Daily sums are additive, so stored lessons are priced once and new ones added incrementally.
    """
    batches = batches.dealt_over(partitions_for_tables(batches.rows))
    incoming = up_to(batches.accepted_rows().drop("student_name"), as_of)
    stored_keys = select_distinct_keys(
        up_to(stored, as_of), partitions_for_tables(stored)
    )
    new_rows = deduplicate_new_rows(
        incoming, [stored_keys], ARRIVAL_ORDER, partitions=batches.partitions
    )
    added = materialize(new_rows.select("student_id", "lesson_date"), "added-lessons")

    versions = explode(lit(["before", "after"]))
    old_amounts = compute_daily_amounts(up_to(stored, as_of), students).withColumn(
        "version", versions
    )
    new_amounts = compute_daily_amounts(added, students).withColumn(
        "version", lit("after")
    )
    amounts = aggregate_billing(
        old_amounts.unionByName(new_amounts), "lesson_date", "version"
    )
    daily = pivot_currencies(amounts, by=["lesson_date", "version"]).select(
        "lesson_date",
        *[
            when(col("version") == version, total(rates, code.upper())).alias(
                f"{code}_{version}"
            )
            for code in ("eur", "krw")
            for version in ("before", "after")
        ],
    )
    monthly = roll_up(daily, [MONTHLY], as_of).withColumnRenamed(
        "lesson_date", "month_end"
    )
    added_counts = added.groupBy(last_day("lesson_date").alias("month_end")).agg(
        count("*").alias("lessons_added")
    )
    return (
        monthly.join(added_counts, "month_end", "left")
        .fillna({"lessons_added": 0})
        .select(
            "month_end",
            "lessons_added",
            "eur_before",
            "eur_after",
            (col("eur_after") - col("eur_before")).cast(MONEY_TYPE).alias("eur_change"),
            "krw_before",
            "krw_after",
            (col("krw_after") - col("krw_before")).cast(MONEY_TYPE).alias("krw_change"),
        )
    )
