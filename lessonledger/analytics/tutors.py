"""Revenue per tutor. The store has no tutor column, so lessons are attributed to source sheets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lessonledger.functions.dates import month_end
from lessonledger.functions.money import sum_money
from lessonledger.operators.dedupe import aggregate_by_key
from lessonledger.operators.joins import lookup_join
from lessonledger.operators.periods import up_to
from lessonledger.operators.pricing import build_price_list
from lessonledger.operators.validation import ARRIVAL_ORDER, BATCH_KEY, Batches
from lessonledger.schemas import LESSON_KEY
from lessonledger.sizing import partitions_for_tables


def compute_tutor_revenue(
    fetches: Batches, stored: DataFrame, students: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute post-load revenue through ``as_of`` per sheet, month and currency.

    Each lesson is attributed to the sheet of the earliest accepted fetch containing it, if any.
    ``shared_lessons`` counts lessons that also appeared on another sheet and may be disputed.
    """
    partitions = partitions_for_tables(fetches.rows, stored, students)
    incoming = up_to(fetches.dealt_over(partitions).accepted_rows(), as_of)
    aggregations = {
        "first": (F.min, struct(*BATCH_KEY)),
        "least_id": (F.min, "batch_id"),
        "greatest_id": (F.max, "batch_id"),
    }
    sources = aggregate_by_key(
        incoming, aggregations, ARRIVAL_ORDER, partitions=partitions
    )
    stored_counts = (
        up_to(stored, as_of)
        .repartition(partitions, *LESSON_KEY)
        .groupBy(*LESSON_KEY)
        .count()
    )
    row_count = coalesce("count", lit(1))
    attributed = stored_counts.join(
        sources.hint("shuffle_hash"), list(LESSON_KEY), "full"
    ).select(
        "student_id",
        "lesson_date",
        col("first.batch_id").alias("sheet_id"),
        row_count.alias("taken"),
        when(col("least_id") < col("greatest_id"), row_count)
        .otherwise(0)
        .alias("shared"),
    )
    prices = build_price_list(students)
    return (
        lookup_join(
            attributed, prices, ["student_id"], "lesson_date", partitions=partitions
        )
        .withColumn("month_end", month_end(col("lesson_date")))
        .groupBy("sheet_id", "month_end", "currency")
        .agg(
            F.sum(col("taken") * col("lessons")).alias("lessons"),
            F.sum(col("shared") * col("lessons")).alias("shared_lessons"),
            sum_money(col("taken") * col("amount")).alias("amount"),
        )
    )
