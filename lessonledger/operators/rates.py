"""Parse exchange rates from raw rate API responses. Rates are in units per 1 EUR."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_filter,
    map_zip_with,
    regexp_replace,
    try_element_at,
    when,
)

BASE_CURRENCY = "EUR"

# Currencies used in the report totals. A usable payload must quote all of them.
REPORT_CURRENCIES = ("EUR", "KRW", "RUB", "USD")

# (source, target) currency pairs required by the report totals.
REPORT_CONVERSIONS = (
    ("USD", "EUR"),
    ("RUB", "EUR"),
    ("EUR", "KRW"),
    ("USD", "KRW"),
    ("RUB", "KRW"),
)

_JSON_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_KEY_OR_STRING_PATTERN = (
    rf'("{_JSON_STRING_PATTERN}"\s*+:)|("){_JSON_STRING_PATTERN}(")'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STATUS_SQL = f"""CASE
    WHEN http_status >= 400 THEN 'http_error'
    WHEN is_object IS NOT TRUE THEN 'bad_json'
    WHEN success IS NOT TRUE THEN 'refused'
    WHEN exists(array{REPORT_CURRENCIES}, code -> rates[code] IS NULL) THEN 'missing_rate'
    WHEN rates['USD'] = 0 OR rates['RUB'] = 0 THEN 'zero_rate'
    ELSE 'ok' END"""
_ERROR_SQL = "CASE WHEN status = 'refused' THEN coalesce(error, 'unknown') END"

Rates = Mapping[str, float] | Column


class UnusableRatesError(ValueError):
    """Raised when the latest payload cannot be used to convert revenue."""


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's ``status``, ``rates`` and, for refused requests, the API ``error``.

    The status is the first match among ``http_error``, ``bad_json``, ``refused``,
    ``missing_rate``, ``zero_rate`` and ``ok``. Rates that are not JSON numbers become null.
    """
    response = from_json("body", "success boolean, error string", _STRICT_JSON_OPTIONS)
    # Parse entries as strings so one malformed rate does not invalidate the rest. Blank out JSON
    # string values first so that quoted numbers are not mistaken for numeric rates.
    sanitized_body = regexp_replace("body", _JSON_KEY_OR_STRING_PATTERN, "$1$2$3")
    entries = from_json(
        sanitized_body, "rates map<string, string>", _STRICT_JSON_OPTIONS
    )
    # Zipping the map with itself also deduplicates repeated currency codes.
    numeric_rates = map_zip_with(
        "rates", "rates", lambda _code, rate, _: rate.try_cast("double")
    )
    return (
        # A generator parses each body once; filter pushdown would duplicate a plain expression.
        payloads.select("*", inline(array(response)))
        .select("*", inline(array(entries)))
        .withColumns(
            {"is_object": _is_json_object(col("body")), "rates": numeric_rates}
        )
        .withColumn("status", expr(_STATUS_SQL))
        .selectExpr(
            "payload_id", "fetched_at", "status", f"{_ERROR_SQL} AS error", "rates"
        )
    )


def _is_json_object(body: Column) -> Column:
    """Check that ``body`` is exactly one JSON object.

    The parser stops after the first value, so wrap the body in an array to detect trailing content.
    """
    values = from_json(
        concat(lit("["), body, lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    return body.rlike(r"(?s)\A\s*\{.*\}\s*\z") & array_size(values).eqNullSafe(1)


def filter_usable_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that pass validation, with their parsed ``rates``."""
    return (
        validate_payloads(payloads)
        .filter(col("status") == "ok")
        .drop("status", "error")
    )


def filter_valid_rates(rates: Column) -> Column:
    """Filter a rate map to entries with a positive rate."""
    return map_filter(rates, lambda _, rate: rate > 0)


def build_rate_history(payloads: DataFrame) -> DataFrame:
    """Return one row per usable payload and quoted currency, with the ``rate`` and its inverse."""
    entries = explode(filter_valid_rates(col("rates"))).alias("currency", "rate")
    return (
        filter_usable_payloads(payloads)
        .select("payload_id", "fetched_at", entries)
        .withColumn("to_eur", 1 / col("rate"))
    )


def newest_rates(payloads: DataFrame, also: Iterable[str] = ()) -> dict[str, float]:
    """Return the latest payload's rates. ``also`` lists additional required currency codes.

    Raises :class:`UnusableRatesError` rather than falling back to an older payload.
    """
    rates = _require_usable_payload(_get_latest_payload(payloads)).rates
    if missing := sorted(
        c for c in also if c not in REPORT_CURRENCIES and not rates.get(c)
    ):
        raise UnusableRatesError(
            f"the newest rate payload does not quote {', '.join(missing)}"
        )
    return {code: rate for code, rate in rates.items() if rate is not None}


def newest_snapshot(payloads: DataFrame) -> DataFrame:
    """Return the latest payload and its ``rates`` as one row. Raises like :func:`newest_rates`."""
    latest_df = _get_latest_payload(payloads)
    _require_usable_payload(latest_df)
    return latest_df.drop("status", "error")


def _get_latest_payload(payloads: DataFrame) -> DataFrame:
    return validate_payloads(
        payloads.orderBy(desc("fetched_at"), desc("payload_id")).limit(1)
    )


def _require_usable_payload(latest_df: DataFrame) -> Row:
    payload = next(iter(latest_df.collect()), None)
    if payload is None:
        raise UnusableRatesError("no rate payload has landed")
    if payload.status != "ok":
        detail = "" if payload.error is None else f": {payload.error}"
        raise UnusableRatesError(
            f"rate payload {payload.payload_id}: {payload.status}{detail}"
        )
    return payload


def lookup_rate(rates: Mapping[str, float], currency: Column) -> Column:
    """Look up a rate by exact currency code, returning null if it is missing or not positive."""
    rates_json = json.dumps({code: rate for code, rate in rates.items() if rate > 0})
    return try_element_at(from_json(lit(rates_json), "map<string, double>"), currency)


def get_conversion_factor(rates: Rates, source: str, target: str) -> float | Column:
    """Return units of ``target`` per unit of ``source``, from a rate dictionary or map column."""
    if source == target:
        return 1.0
    to_base = 1.0 if source == BASE_CURRENCY else 1 / rates[source]
    return to_base if target == BASE_CURRENCY else to_base * rates[target]


def conversion_factors(snapshots: DataFrame) -> DataFrame:
    """Compute the report conversion factors, such as ``usd_to_eur``, for each snapshot."""
    factors = [
        get_conversion_factor(col("rates"), source, target).alias(
            f"{source}_to_{target}".lower()
        )
        for source, target in REPORT_CONVERSIONS
    ]
    return snapshots.select("payload_id", "fetched_at", *factors)


def cross_rates(snapshot: DataFrame) -> DataFrame:
    """Compute a snapshot's cross rates, with one row per ordered pair of quoted currencies."""
    entries = explode(filter_valid_rates(col("rates")))
    is_same_currency = col("source_currency") == col("target_currency")
    cross_rate = (1 / col("source_rate")) * col("target_rate")
    return (
        snapshot.select("rates", entries.alias("source_currency", "source_rate"))
        .select(
            "source_currency",
            "source_rate",
            entries.alias("target_currency", "target_rate"),
        )
        .withColumn("factor", when(is_same_currency, 1.0).otherwise(cross_rate))
        .drop("source_rate", "target_rate")
    )
