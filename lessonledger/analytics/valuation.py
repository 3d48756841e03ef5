"""Alternative valuations of daily amounts, beyond the standard totals at the latest rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from lessonledger.functions.dates import month_end, utc_date
from lessonledger.functions.money import currency_column, sum_money, zero_if_null
from lessonledger.operators.periods import up_to
from lessonledger.operators.rates import (
    REPORT_CURRENCIES,
    filter_valid_rates,
    lookup_rate,
    filter_usable_payloads,
)
from lessonledger.operators.revenue import pivot_currencies, total
from lessonledger.sources.scratch import materialize


def convert_total_revenue(amounts: DataFrame, rates: dict[str, float]) -> DataFrame:
    """Convert daily revenue in all quoted currencies to unrounded EUR and KRW totals."""
    has_rate = col("rate").isNotNull()
    return (
        amounts.withColumn("rate", lookup_rate(rates, col("currency")))
        .groupBy("lesson_date")
        .agg(
            zero_if_null(F.sum(when(has_rate, col("lessons")))).alias(
                "converted_lessons"
            ),
            zero_if_null(F.sum(when(~has_rate, col("lessons")))).alias(
                "unconverted_lessons"
            ),
            zero_if_null(F.sum(col("amount") / col("rate"))).alias("revenue_eur"),
        )
        .withColumn("revenue_krw", col("revenue_eur") * rates["KRW"])
    )


def convert_at_historical_rates(amounts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Convert each daily amount at the latest rate as of its date, or to null if there is none.

    This is an as-of join: each day's latest quote is unioned with the amounts and forward-filled
    over a per-currency window, which has at most two rows per day.
    """
    quote = struct(
        "fetched_at", "payload_id", "rate", col("rates")["KRW"].alias("krw_rate")
    )
    quotes = (
        filter_usable_payloads(payloads)
        .select(
            "*", explode(filter_valid_rates(col("rates"))).alias("currency", "rate")
        )
        .groupBy("currency", utc_date(col("fetched_at")).alias("lesson_date"))
        .agg(F.max(quote).alias("quote"))
    )
    as_of_window = Window.partitionBy("currency").orderBy("lesson_date")
    amount_eur = col("amount") / col("known.rate")
    return (
        amounts.unionByName(quotes, allowMissingColumns=True)
        .withColumn("known", F.max("quote").over(as_of_window))
        .filter(col("quote").isNull())
        .select(
            "lesson_date",
            "currency",
            "amount",
            "known.payload_id",
            amount_eur.alias("amount_eur"),
            (amount_eur * col("known.krw_rate")).alias("amount_krw"),
        )
    )


def compute_revaluation_ranges(
    amounts: DataFrame, payloads: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each month's min and max totals across rate snapshots taken on or after month end.

    Amounts are converted and rounded per day for each snapshot, matching the report calculation.
    """
    currency_cols = [
        col(currency_column(code)).cast("double") for code in REPORT_CURRENCIES
    ]
    month = month_end(col("lesson_date")).alias("month_end")
    daily = materialize(
        pivot_currencies(up_to(amounts, as_of)).select(month, *currency_cols),
        "daily-sums",
    )
    min_month, max_month = daily.agg(F.min("month_end"), F.max("month_end")).first()
    month_starts = sequence(
        trunc(lit(min_month), "month"),
        lit(max_month).cast("date"),
        expr("interval 1 month"),
    )
    closed_months = F.filter(
        transform(month_starts, month_end),
        lambda end: end <= utc_date(col("fetched_at")),
    )
    report_rates = struct(
        *[col("rates")[code].alias(code) for code in REPORT_CURRENCIES]
    )
    valuations = filter_usable_payloads(payloads).select(
        "payload_id",
        report_rates.alias("rates"),
        explode(closed_months).alias("month_end"),
    )
    return (
        valuations.join(daily, "month_end", "left")
        .groupBy("month_end", "payload_id")
        .agg(
            sum_money(total(col("rates"), "EUR")).alias("total_eur"),
            sum_money(total(col("rates"), "KRW")).alias("total_krw"),
        )
        .groupBy("month_end")
        .agg(
            count("*").alias("snapshots"),
            F.min("total_eur").alias("low_eur"),
            F.max("total_eur").alias("high_eur"),
            F.min("total_krw").alias("low_krw"),
            F.max("total_krw").alias("high_krw"),
        )
    )
