"""Shared DuckDB fragments for building each query's SQL statement."""

from lessonledger.queries.common import AS_OF

TODAY = f"DATE '{AS_OF}'"
LESSON_KEY_COLUMNS = "student_id, lesson_date, lesson_type"
WEEK_END = "lesson_date + CAST(7 - isodow(lesson_date) AS INTEGER)"
IS_REPORT_CURRENCY = "currency IN ('EUR', 'KRW', 'RUB', 'USD')"
IS_WORKBOOK_PATH = (
    "(path LIKE '%/%.xlsx' AND path NOT LIKE '%/%/%' AND path NOT LIKE '%/~$%')"
)
NORMALIZED_NAME = r"""
    trim(regexp_replace(lower(nfc_normalize(student_name)), '[ \t\r\n]+', ' ', 'g'), ' ')"""
MISSING_COLUMNS = """
    list_filter(['student_id', 'lesson_date', 'lesson_type', 'student_name'],
                lambda name: NOT coalesce(list_contains(header, name), false))"""


def to_money(amount: str) -> str:
    """Return SQL that casts an amount to a decimal, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28, 2))"


def round_to_cents(value: str) -> str:
    """Return SQL that rounds a double to cents using half-even rounding."""
    return f"CAST(CAST(round_even(({value}) * 100, 0) AS HUGEINT) * 0.01 AS DECIMAL(28, 2))"


def utc_day(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def date_series(start_date: str, end_date: str) -> str:
    """Return SQL that generates one row per day from ``start_date`` through ``end_date``."""
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY)) AS DATE)"


def parse_student_id(text: str) -> str:
    """Return SQL that parses a student ID, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,18}} *') THEN {text}::BIGINT END"


def read_dotted(text: str) -> str:
    """Return SQL that parses a dot-separated date, yielding null if it is invalid."""
    return _parse_date_formats(text, [(r"\d{4}\.\d\d?\.\d\d?", "%Y.%m.%d")])


def parse_date(text: str) -> str:
    """Return SQL that parses a date in any supported format, yielding null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    formats = [
        (r"\d{4}\.\d\d?\.\d\d?", "%Y.%m.%d"),
        (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (rf"\d{{4}}-\d\d-\d\d {time_pattern}", "%Y-%m-%d %H:%M:%S"),
        (rf"\d{{4}}-\d\d-\d\dT{time_pattern}", "%Y-%m-%dT%H:%M:%S"),
    ]
    return _parse_date_formats(f"trim({text}, ' ')", formats)


def _parse_date_formats(text: str, formats: list[tuple[str, str]]) -> str:
    branches = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{fmt}')::DATE"
        for pattern, fmt in formats
    )
    return f"CASE WHEN {text} LIKE '%0000%' THEN NULL {branches} END"


def lesson_key_condition(left: str, right: str) -> str:
    """Return a join condition on the lesson key that is null-safe for ``lesson_type``."""
    return f"""{left}.student_id = {right}.student_id AND {left}.lesson_date = {right}.lesson_date
        AND {left}.lesson_type IS NOT DISTINCT FROM {right}.lesson_type"""


FETCHED_TEXT = """
    SELECT sheet_id, fetched_at, row_no,
           coalesce(cells[1], '') AS student_id, coalesce(cells[2], '') AS lesson_date,
           coalesce(cells[3], '') AS lesson_type, coalesce(cells[4], '') AS student_name
    FROM sheet_rows"""

EXPORTED_TEXT = r"""
    WITH files AS (
        SELECT path, created_at,
               regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+') AS records
        FROM sheet_exports),
    records AS (
        SELECT path, created_at, generate_subscripts(records, 1) - 1 AS row_no,
               unnest(records) AS record
        FROM files),
    parsed AS (
        SELECT *, list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS cells
        FROM records)
    SELECT path, created_at, row_no,
           coalesce(cells[1], '') AS student_id, coalesce(cells[2], '') AS lesson_date,
           coalesce(cells[3], '') AS lesson_type, coalesce(cells[4], '') AS student_name
    FROM parsed"""


def _parse_positional_rows(text_rows: str, arrived_at: str, batch_id: str) -> str:
    return f"""
        SELECT {arrived_at} AS arrived_at, {batch_id} AS batch_id, row_no,
               {parse_student_id("student_id")} AS student_id, {read_dotted("lesson_date")} AS lesson_date,
               lesson_type, student_name
        FROM ({text_rows}) WHERE row_no <> 0"""


def _filter_valid_batches(rows: str) -> str:
    return f"""
        SELECT * FROM ({rows})
        QUALIFY bool_and(student_id IS NOT NULL AND lesson_date IS NOT NULL)
                OVER (PARTITION BY arrived_at, batch_id)"""


FETCHED_ROWS = _parse_positional_rows(FETCHED_TEXT, "fetched_at", "sheet_id")
EXPORTED_ROWS = _parse_positional_rows(EXPORTED_TEXT, "created_at", "path")
UPLOADED_ROWS = f"""
    SELECT upload_id, row_no, {parse_student_id("student_id")} AS student_id,
           {parse_date("lesson_date")} AS lesson_date, lesson_type, student_name
    FROM upload_rows"""

ACCEPTED_FETCHED_ROWS = _filter_valid_batches(FETCHED_ROWS)
ACCEPTED_EXPORTED_ROWS = _filter_valid_batches(EXPORTED_ROWS)
ACCEPTED_UPLOADED_ROWS = _filter_valid_batches(
    f"""
    SELECT created_at AS arrived_at, upload_id AS batch_id, row_no, {LESSON_KEY_COLUMNS}, student_name
    FROM ({UPLOADED_ROWS}) JOIN uploads USING (upload_id) WHERE len({MISSING_COLUMNS}) = 0"""
)


def appended(rows: str, order: str = "arrived_at, batch_id, row_no") -> str:
    """Return SQL for the new, deduplicated lessons that loading ``rows`` appends to ``lesson``."""
    return f"""
        SELECT {LESSON_KEY_COLUMNS}, student_name FROM ({rows}) AS sent
        WHERE NOT EXISTS (SELECT 1 FROM lesson WHERE {lesson_key_condition("lesson", "sent")})
        QUALIFY row_number() OVER (PARTITION BY {LESSON_KEY_COLUMNS} ORDER BY {order}) = 1"""


def store_after_load(rows: str) -> str:
    """Return SQL for the full contents of the lesson store after loading ``rows``."""
    return f"SELECT {LESSON_KEY_COLUMNS}, student_name FROM lesson UNION ALL ({appended(rows)})"


def _extract_rate(code: str) -> str:
    return f"TRY_CAST(CAST(answer -> '$.rates.{code}' AS VARCHAR) AS DOUBLE)"


VALIDATED_PAYLOADS = f"""
    SELECT *, CASE
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN CAST(answer -> '$.success' AS VARCHAR) IS DISTINCT FROM 'true' THEN 'refused'
        WHEN u IS NULL OR r IS NULL OR k IS NULL OR e IS NULL THEN 'missing_rate'
        WHEN u = 0 OR r = 0 THEN 'zero_rate'
        ELSE 'ok' END AS status
    FROM (
        SELECT *, {_extract_rate("USD")} AS u, {_extract_rate("RUB")} AS r, {_extract_rate("KRW")} AS k, {_extract_rate("EUR")} AS e
        FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS answer FROM fx_payloads))"""

LATEST_PAYLOAD = (
    f"{VALIDATED_PAYLOADS} ORDER BY fetched_at DESC, payload_id DESC LIMIT 1"
)

# The latest USD, RUB and KRW rates, aliased as u, r and k.
LATEST_RATES = ", ".join(
    f"(SELECT {name} FROM ({LATEST_PAYLOAD})) AS {name}" for name in "urk"
)


def select_valid_rates(payloads: str) -> str:
    """Return SQL that selects positive rates from payloads that passed validation."""
    return f"""
        SELECT * FROM (
            SELECT payload_id, fetched_at, k, entry.key AS currency,
                   TRY_CAST(CAST(entry.value AS VARCHAR) AS DOUBLE) AS rate
            FROM ({payloads}), json_each(answer, '$.rates') AS entry WHERE status = 'ok')
        WHERE rate > 0"""


def join_price_list(lessons: str = "SELECT * FROM lesson") -> str:
    """Return SQL that joins lessons to price list rows with a non-null currency."""
    return f"""
        SELECT {LESSON_KEY_COLUMNS}, fee, currency
        FROM ({lessons}) JOIN students USING (student_id) WHERE currency IS NOT NULL"""


DAILY_AMOUNTS = f"""
    SELECT lesson_date, currency, count(*) AS lessons, {to_money("sum(fee)")} AS amount
    FROM ({join_price_list()}) GROUP BY ALL"""

CURRENCY_SUMS = ", ".join(
    f"CAST(sum(coalesce(fee, 0)) FILTER (currency = '{code.upper()}') AS DECIMAL(28, 2)) AS {code}"
    for code in ("eur", "krw", "rub", "usd")
)

_EUR, _KRW, _RUB, _USD = (
    f"coalesce({code}, 0)::DOUBLE" for code in ("eur", "krw", "rub", "usd")
)
_IN_EUR = f"{_USD} * (1 / u) + {_RUB} * (1 / r)"
_IN_KRW = f"{_KRW} + {_USD} * ((1 / u) * k) + {_RUB} * ((1 / r) * k)"
LEGACY_TOTALS = (
    f"{round_to_cents(_IN_EUR)} AS total_eur, {round_to_cents(_IN_KRW)} AS total_krw"
)
CURRENT_TOTALS = f"""
    {round_to_cents(f"{_IN_EUR} + {_EUR}")} AS total_eur,
    {round_to_cents(f"{_IN_KRW} + {_EUR} * k")} AS total_krw"""


def daily_report(
    lessons: str = "SELECT * FROM lesson", totals: str = CURRENT_TOTALS
) -> str:
    """Return SQL for the daily revenue report over ``lessons`` at the latest rates."""
    return f"""
        SELECT lesson_date, eur, krw, rub, usd, {totals} FROM (
            SELECT *, {LATEST_RATES}
            FROM (SELECT lesson_date, {CURRENCY_SUMS} FROM ({join_price_list(lessons)}) GROUP BY ALL))"""


def all_reports(daily: str) -> str:
    """Return SQL that unions a daily report with its weekly and monthly rollups."""
    date_spine = (
        f"SELECT {date_series('min(lesson_date)', 'max(lesson_date)')} AS lesson_date"
    )
    sums = ", ".join(
        f"{to_money(f'sum({name})')} AS {name}"
        for name in ("eur", "krw", "rub", "usd", "total_eur", "total_krw")
    )
    return f"""
        WITH daily AS ({daily}), past AS (SELECT * FROM daily WHERE lesson_date <= {TODAY})
        SELECT 'daily' AS report, * FROM daily
        UNION ALL
        SELECT 'weekly', {WEEK_END}, {sums}
        FROM ({date_spine} FROM daily) LEFT JOIN daily USING (lesson_date) GROUP BY 1, 2
        UNION ALL
        SELECT 'monthly', last_day(lesson_date), {sums}
        FROM ({date_spine} FROM past) LEFT JOIN past USING (lesson_date) GROUP BY 1, 2"""


REPORTS = all_reports(daily_report())
