"""Backfill a range of missed nightly sheet runs.

Replaying the runs individually would scan the store once per run date. Instead, a single load
covers the whole range: each lesson is attributed to the first run that receives it and daily
aggregates are additive, so the state as of any run date is the final state minus later inserts.
Only the last successful run's reports are written, since they would overwrite all earlier ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from lessonledger.functions.dates import BUSINESS_TIME_ZONE, to_local_date, today
from lessonledger.functions.money import sum_money, zero_if_null
from lessonledger.operators.dedupe import deduplicate_new_rows
from lessonledger.operators.pricing import aggregate_billing, compute_period_amounts
from lessonledger.operators.rates import (
    REPORT_CURRENCIES,
    validate_payloads,
    newest_rates,
)
from lessonledger.operators.revenue import pivot_currencies, total
from lessonledger.operators.validation import (
    ARRIVAL_ORDER,
    BATCH_KEY,
    is_accepted,
    validate_sheet_batches,
)
from lessonledger.plans.daily_sums import materialize_daily_amounts
from lessonledger.plans.nightly import Books
from lessonledger.plans.reporting import publish_amounts
from lessonledger.schemas import LESSON_KEY
from lessonledger.sources.logs import log_new_entries
from lessonledger.sources.scratch import cached, materialize

_COUNTS = ("fetches", "rejected", "inserted")


def backfill_nights(
    sheet_rows: DataFrame,
    context: Books,
    progress_dir: str,
    first: date,
    last: date | None = None,
    time_zone: str = BUSINESS_TIME_ZONE,
    max_rejected_ratio: float = 0.2,
) -> DataFrame:
    """Backfill ``first`` through ``last`` (default: today) and return one row per run date.

    Fetches and payloads are assigned to runs by their date in ``time_zone``. Fetches before
    ``first`` go to the first run. Every run loads its valid fetches. Its ``status`` is
    ``bad_input`` if the share of rejected fetches exceeds ``max_rejected_ratio``, ``no_rates`` if
    that date's latest payload is missing or unusable, and ``ok`` otherwise. Only ``ok`` runs
    publish, so ``report_date`` and the totals reflect the latest successful run as of each date.

    ``progress_dir`` records each run and the run date on which each lesson arrived. Reruns append
    only the missing entries, including after an interruption or over a longer range.
    """
    last = last or today(time_zone)
    if last < first:
        raise ValueError(f"the last night, {last}, lies before the first")
    fetched_rows = sheet_rows.filter(
        to_local_date(col("fetched_at"), time_zone) <= last
    )
    run_date = greatest(to_local_date(col("arrived_at"), time_zone), lit(first)).alias(
        "run_date"
    )
    validation_results, arrivals = _load_fetches(
        fetched_rows, context, run_date, f"{progress_dir}/arrivals"
    )

    fetch_counts = validation_results.groupBy(run_date).agg(
        count("*").alias("fetches"), count_if(~is_accepted()).alias("rejected")
    )
    status = (
        when(try_divide("rejected", "fetches") > max_rejected_ratio, "bad_input")
        .when(col("status") == "ok", "ok")
        .otherwise("no_rates")
    )
    runs = materialize(
        sheet_rows.sparkSession.range(1, numPartitions=1)
        .select(explode(sequence(lit(first), lit(last))).alias("run_date"))
        .join(fetch_counts, "run_date", "left")
        .join(
            arrivals.groupBy("run_date").agg(count("*").alias("inserted")),
            "run_date",
            "left",
        )
        .join(_get_nightly_payloads(context.payloads, time_zone), "run_date", "left")
        .fillna(0, _COUNTS)
        .withColumn("status", status),
        "nights",
    )
    successful_runs = runs.filter("status = 'ok'")
    amounts = _compute_amounts_by_night(context, arrivals, first, last)
    run_results = runs.join(
        _compute_monthly_totals(amounts, successful_runs), "run_date", "left"
    ).select(
        "run_date",
        *_COUNTS,
        "payload_id",
        "status",
        *(
            when(col("status") == "ok", zero_if_null(name)).alias(name)
            for name in ("eur", "krw")
        ),
    )
    run_log = log_new_entries(run_results, f"{progress_dir}/nights", ["run_date"])

    (latest_run,) = (
        run_log.filter("status = 'ok'")
        .agg(F.max(struct("run_date", "payload_id")))
        .first()
    )
    if latest_run and first <= latest_run.run_date <= last:
        rates = newest_rates(
            context.payloads.filter(col("payload_id") == latest_run.payload_id)
        )
        latest_amounts = materialize(
            amounts.filter(col("run_date") == latest_run.run_date), "daily-amounts"
        )
        publish_amounts(latest_amounts, rates, context.report_dir, latest_run.run_date)
    return _forward_fill_reports(run_log).filter(col("run_date").between(first, last))


def _load_fetches(
    sheet_rows: DataFrame, context: Books, run_date: Column, arrivals_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load all fetches and return their validation results and the lesson arrival log.

    Each lesson's run date is logged before the lesson is stored, so an interruption cannot lose it.
    """
    batches = validate_sheet_batches(sheet_rows)
    with cached(batches.rows):
        validation_results = materialize(batches.verdicts, "verdicts")
        log_new_entries(validation_results, context.log_dir, BATCH_KEY)
        accepted_rows = batches.judged_as(validation_results).accepted_rows()
        new_lessons = materialize(
            deduplicate_new_rows(
                accepted_rows, context.store.known_keys(), ARRIVAL_ORDER
            ),
            "lessons",
        )
    arrivals = log_new_entries(
        new_lessons.select(*LESSON_KEY, run_date), arrivals_dir, LESSON_KEY
    )
    context.store.append(new_lessons)
    return validation_results, arrivals


def _get_nightly_payloads(payloads: DataFrame, time_zone: str) -> DataFrame:
    """Return the latest payload for each run date, with its validation status and rates."""
    run_date = to_local_date(col("fetched_at"), time_zone).alias("run_date")
    latest = F.max(struct("fetched_at", "payload_id", "http_status", "body")).alias(
        "newest"
    )
    validated = validate_payloads(
        payloads.groupBy(run_date).agg(latest).select("newest.*")
    )
    rates = struct(*(col("rates")[code].alias(code) for code in REPORT_CURRENCIES))
    return validated.select(run_date, "payload_id", "status", rates.alias("rates"))


def _compute_amounts_by_night(
    context: Books, arrivals: DataFrame, first: date, last: date
) -> DataFrame:
    """Reconstruct the store's daily amounts as of the end of each nightly run."""
    later_arrivals = arrivals.filter(col("run_date") > first)
    reversals = compute_period_amounts(
        later_arrivals, context.students, "lesson_date", "run_date"
    ).withColumns(
        {
            "lessons": -col("lessons"),
            "amount": -col("amount"),
            "run_date": least(date_sub("run_date", 1), lit(last)),
        }
    )
    final_amounts = materialize_daily_amounts(
        context.store, context.students
    ).withColumn("run_date", lit(last))
    deltas = materialize(final_amounts.unionByName(reversals), "nightly-changes")
    deltas_by_run = deltas.withColumn(
        "run_date", explode(sequence(lit(first), "run_date"))
    )
    return aggregate_billing(deltas_by_run, "run_date", "lesson_date").filter(
        "lessons > 0"
    )


def _compute_monthly_totals(amounts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the ``eur`` and ``krw`` totals of each run's monthly report at that run's rates."""
    is_report_currency = col("currency").isin(*REPORT_CURRENCIES)
    report_amounts = amounts.filter("lesson_date <= run_date").filter(
        is_report_currency
    )
    daily = pivot_currencies(report_amounts, by=["run_date", "lesson_date"])
    aggs = [
        sum_money(total(col("rates"), code)).alias(code.lower())
        for code in ("EUR", "KRW")
    ]
    return (
        daily.join(runs.select("run_date", "rates"), "run_date")
        .groupBy("run_date")
        .agg(*aggs)
    )


def _forward_fill_reports(run_log: DataFrame) -> DataFrame:
    """Forward-fill the report date and totals from the last successful run.

    The window is unpartitioned, but covers only one row per calendar day.
    """
    report = when(col("status") == "ok", struct("run_date", "eur", "krw"))
    latest_report = F.max(report).over(Window.orderBy("run_date"))
    return run_log.withColumns(
        {
            "report_date": latest_report["run_date"],
            "total_eur": latest_report["eur"],
            "total_krw": latest_report["krw"],
        }
    ).drop("eur", "krw")
