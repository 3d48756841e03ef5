"""Maintain a store's daily aggregates incrementally, so reports only price new lessons.

Amounts are stored in each student's currency and exchange rates are applied downstream, so only a
price list change or a compaction requires a full recompute.
"""

from pyspark.sql import DataFrame

from lessonledger.functions.money import MONEY_TYPE
from lessonledger.operators.pricing import aggregate_billing, compute_daily_amounts
from lessonledger.sources.filesystem import write_commit, read_latest_commit
from lessonledger.sources.logs import generate_run_id
from lessonledger.sources.scratch import materialize
from lessonledger.sources.store import LessonStore, ParquetStore, checksum
from lessonledger.sources.tables import write_table

_SCHEMA = f"lesson_date date, currency string, lessons bigint, amount {MONEY_TYPE}"


def materialize_daily_amounts(store: LessonStore, students: DataFrame) -> DataFrame:
    """Materialize the result of ``compute_daily_amounts`` for the entire store.

    Database stores are always fully recomputed, since other writers may modify their rows.
    """
    if not isinstance(store, ParquetStore):
        return materialize(
            compute_daily_amounts(store.read(), students), "daily-amounts"
        )
    spark = store.spark
    sums_dir = f"{store.path}/_sums"
    segments = store.pieces()
    price_checksum = checksum(students.select("student_id", "fee", "currency"))
    commit = read_latest_commit(spark, sums_dir)
    if commit.get("prices") == price_checksum and set(commit["pieces"]) <= set(
        segments
    ):
        amounts = spark.read.schema(_SCHEMA).parquet(f"{sums_dir}/{commit['table']}")
        if not (new_segments := set(segments).difference(commit["pieces"])):
            return amounts
        new_amounts = compute_daily_amounts(store.read_pieces(new_segments), students)
        amounts = aggregate_billing(amounts.unionByName(new_amounts), "lesson_date")
    else:
        amounts = compute_daily_amounts(store.read_pieces(segments), students)
    commit = {"table": generate_run_id(), "prices": price_checksum, "pieces": segments}
    amounts = write_table(amounts, f"{sums_dir}/{commit['table']}")
    write_commit(spark, sums_dir, commit)
    return amounts
