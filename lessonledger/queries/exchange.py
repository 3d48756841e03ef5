"""Queries for exchange rates and for revenue converted at rates the standard reports do not use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lessonledger.analytics import rate_feed, valuation
from lessonledger.operators import rates
from lessonledger.plans.reporting import publish_rate_history
from lessonledger.queries import sql
from lessonledger.queries.common import AS_OF, read_amounts, read_rates
from lessonledger.sources.scratch import scratch_path
from lessonledger.sources.tables import read_table


def check_fx_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ingested exchange rate payload and return its status and any error."""
    return rates.validate_payloads(read_table(spark, data_dir, "fx_payloads")).drop(
        "rates"
    )


CHECK_FX_PAYLOAD_SQL = f"""
    SELECT payload_id, fetched_at, status,
           if(status = 'refused', coalesce(answer ->> '$.error', 'unknown'), NULL) AS error
    FROM ({sql.VALIDATED_PAYLOADS})"""


def extract_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history of all valid exchange rates and their inverses."""
    payloads = read_table(spark, data_dir, "fx_payloads")
    return publish_rate_history(payloads, scratch_path(spark, "tables"))


EXTRACT_RATES_SQL = f"""
    SELECT payload_id, fetched_at, currency, rate, 1 / rate AS to_eur
    FROM ({sql.select_valid_rates(sql.VALIDATED_PAYLOADS)})"""


def rate_feed_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect jumps, gaps and stale values in each currency's rate history."""
    history = rates.build_rate_history(read_table(spark, data_dir, "fx_payloads"))
    return rate_feed.detect_rate_anomalies(history, as_of)


RATE_FEED_ALERTS_SQL = f"""
    WITH days AS (
        SELECT currency, {sql.utc_day("fetched_at")} AS quoted_on,
               last(rate ORDER BY fetched_at, payload_id) AS rate
        FROM ({sql.select_valid_rates(sql.VALIDATED_PAYLOADS)}) WHERE quoted_on <= {sql.TODAY} GROUP BY ALL)
    SELECT this.*, coalesce(later.quoted_on, {sql.TODAY}) - this.quoted_on AS days,
           later.rate / this.rate - 1 AS change,
           unnest(if(abs(change) > 0.02, ['jump'], [])
               || if(days > 3, [if(change IS NULL, 'stale', 'gap')], [])) AS alert
    FROM days AS this ASOF LEFT JOIN days AS later
      ON later.currency = this.currency AND this.quoted_on < later.quoted_on
    WHERE days > 3 OR abs(change) > 0.02"""


def conversion_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reports' five currency conversion factors from the latest payload."""
    payloads = read_table(spark, data_dir, "fx_payloads")
    return rates.conversion_factors(rates.newest_snapshot(payloads))


CONVERSION_FACTORS_SQL = f"""
    SELECT payload_id, fetched_at, 1 / u AS usd_to_eur, 1 / r AS rub_to_eur, k AS eur_to_krw,
           (1 / u) * k AS usd_to_krw, (1 / r) * k AS rub_to_krw
    FROM ({sql.LATEST_PAYLOAD})"""


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross rate for every currency pair in the latest payload."""
    return rates.cross_rates(
        rates.newest_snapshot(read_table(spark, data_dir, "fx_payloads"))
    )


CROSS_RATES_SQL = f"""
    WITH quotes AS ({sql.select_valid_rates(sql.LATEST_PAYLOAD)})
    SELECT a.currency AS source_currency, b.currency AS target_currency,
           if(a.currency = b.currency, 1, (1 / a.rate) * b.rate) AS factor
    FROM quotes AS a JOIN quotes AS b USING (payload_id)"""


def all_currency_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue in EUR and KRW, including currencies that the standard totals omit."""
    return valuation.convert_total_revenue(
        read_amounts(spark, data_dir), read_rates(spark, data_dir)
    )


ALL_CURRENCY_REVENUE_SQL = f"""
    SELECT lesson_date, count(rate) AS converted_lessons,
           count(*) - count(rate) AS unconverted_lessons,
           coalesce(sum(fee / rate), 0) AS revenue_eur,
           coalesce(sum(fee / rate * k), 0) AS revenue_krw
    FROM ({sql.join_price_list()}) LEFT JOIN ({sql.select_valid_rates(sql.LATEST_PAYLOAD)}) USING (currency)
    GROUP BY lesson_date"""


def revenue_at_historical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily fees at point-in-time exchange rates, so that past revenue does not change."""
    payloads = read_table(spark, data_dir, "fx_payloads")
    return valuation.convert_at_historical_rates(
        read_amounts(spark, data_dir), payloads
    )


REVENUE_AT_HISTORICAL_RATES_SQL = f"""
    SELECT lesson_date, amounts.currency, amount, payload_id,
           amount / rate AS amount_eur, amount / rate * k AS amount_krw
    FROM ({sql.DAILY_AMOUNTS}) AS amounts LEFT JOIN ({sql.select_valid_rates(sql.VALIDATED_PAYLOADS)}) AS quotes
      ON quotes.currency = amounts.currency AND {sql.utc_day("fetched_at")} <= lesson_date
    QUALIFY row_number() OVER (
        PARTITION BY lesson_date, amounts.currency ORDER BY fetched_at DESC, payload_id DESC) = 1"""


def rate_revaluation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the range of each closed month's totals across exchange rate snapshots.

    The totals vary because every run revalues the full history.
    """
    payloads = read_table(spark, data_dir, "fx_payloads")
    return valuation.compute_revaluation_ranges(
        read_amounts(spark, data_dir), payloads, as_of
    )


RATE_REVALUATION_SQL = f"""
    WITH months AS (SELECT lesson_date AS month_end FROM ({sql.REPORTS}) WHERE report = 'monthly'),
    days AS (
        SELECT last_day(lesson_date) AS month_end, {sql.CURRENCY_SUMS}
        FROM ({sql.join_price_list()}) WHERE lesson_date <= {sql.TODAY} GROUP BY lesson_date),
    valued_days AS (
        SELECT month_end, payload_id, {sql.CURRENT_TOTALS}
        FROM months LEFT JOIN days USING (month_end)
        JOIN ({sql.VALIDATED_PAYLOADS})
          ON status = 'ok' AND {sql.utc_day("fetched_at")} >= month_end),
    valued_months AS (
        SELECT month_end, {sql.to_money("sum(total_eur)")} AS eur, {sql.to_money("sum(total_krw)")} AS krw
        FROM valued_days GROUP BY month_end, payload_id)
    SELECT month_end, count(*) AS snapshots, min(eur) AS low_eur, max(eur) AS high_eur,
           min(krw) AS low_krw, max(krw) AS high_krw
    FROM valued_months GROUP BY month_end"""
