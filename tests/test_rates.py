import pytest

from lessonledger.operators import rates
from tests.support.frames import utc_timestamp, create_df, make_rate_response, rows


def payloads(spark, *bodies, status=200):
    payload_rows = [
        (payload_id, utc_timestamp("2024-12-01"), status, body)
        for payload_id, body in enumerate(bodies)
    ]
    return create_df(spark, "fx_payloads", payload_rows)


def test_validate_payloads_assigns_first_matching_status(spark):
    # The invalid API responses are synthetic test data.
    cases = {
        "": ("bad_json", None),
        "<html></html>": ("bad_json", None),
        "null": ("bad_json", None),
        "{'success': true}": ("bad_json", None),
        '{"success": true, "base": \'EUR\'}': ("bad_json", None),
        f"[{make_rate_response()}]": ("bad_json", None),
        make_rate_response()[:-1]: ("bad_json", None),
        make_rate_response() + " and more": ("bad_json", None),
        make_rate_response() * 2: ("bad_json", None),
        make_rate_response() + "," + make_rate_response(): ("bad_json", None),
        make_rate_response(USD=float("nan")): ("bad_json", None),
        "{}": ("refused", "unknown"),
        '{"success": "true", "error": null}': ("refused", "unknown"),
        '{"success": 1, "error": "say \\"later\\""}': ("refused", 'say "later"'),
        '{"success": false, "error": {"z": 1, "a": [true]}}': (
            "refused",
            '{"z":1,"a":[true]}',
        ),
        '{"rates": [], "error": 429}': ("refused", "429"),
        '{"success": true}': ("missing_rate", None),
        '{"rates": [1], "success": true}': ("missing_rate", None),
        make_rate_response(USD="1.25"): ("missing_rate", None),
        make_rate_response(EUR=None, RUB=0): ("missing_rate", None),
        make_rate_response().replace("KRW", "krw"): ("missing_rate", None),
        make_rate_response(RUB=0.0): ("zero_rate", None),
        make_rate_response(KRW=0, JPY={"odd": 1}): ("ok", None),
        make_rate_response()[:-2] + ', "X": {"a": 1, "a": 2}}}': ("ok", None),
        make_rate_response(X='", "USD": "', Y="ends in \\"): ("ok", None),
        f" \n{make_rate_response()}\n": ("ok", None),
    }
    validated_df = rates.validate_payloads(payloads(spark, *cases)).orderBy(
        "payload_id"
    )
    assert dict(zip(cases, rows(validated_df.select("status", "error")))) == cases


def test_http_error_takes_precedence_over_valid_body(spark):
    validated_df = rates.validate_payloads(
        payloads(spark, make_rate_response(), status=400)
    )
    assert rows(validated_df.select("status", "error")) == [("http_error", None)]


def test_rate_history_has_one_row_per_positive_numeric_rate(spark):
    body = (
        make_rate_response(XAU=5.2e-7, GEL=0, JPY=None, ARS=-1, GBP="0.8")[:-2]
        + ', "USD": 1.25}}'
    )
    history = rows(
        rates.build_rate_history(payloads(spark, body)).select("currency", "rate")
    )
    assert history == [
        ("EUR", 1),
        ("USD", 1.25),
        ("RUB", 100),
        ("KRW", 1500),
        ("XAU", 5.2e-7),
    ]


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ('{"success": false, "error": {"code": 101}}', '{"code":101}'),
        ("{}", "unknown"),
        (make_rate_response(RUB=None), "missing_rate"),
        (make_rate_response(USD=0), "zero_rate"),
    ],
)
def test_invalid_latest_payload_raises_without_fallback(spark, body, complaint):
    for read_rates in (rates.newest_rates, rates.newest_snapshot):
        with pytest.raises(rates.UnusableRatesError, match=complaint):
            read_rates(payloads(spark, make_rate_response(), body))


def test_missing_payload_raises_error(spark):
    with pytest.raises(rates.UnusableRatesError, match="no rate payload"):
        rates.newest_rates(payloads(spark))


def test_conversion_factors_use_eur_as_base_currency(spark):
    factors_df = rates.conversion_factors(
        rates.newest_snapshot(payloads(spark, make_rate_response()))
    )
    assert rows(factors_df)[0][2:] == (0.8, 0.01, 1500, 1200, 15)
