"""Date parsing and calendar periods for report aggregation.

Each value is parsed independently against fixed formats, so results never depend on other rows,
the session time zone or ANSI mode.
"""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    from_utc_timestamp,
    last_day,
    lit,
    next_day,
    raise_error,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    unix_seconds,
    when,
)

# Time zone that defines business dates.
BUSINESS_TIME_ZONE = "Europe/Madrid"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Date formats used by tutors.
_DOTTED_DATE_PATTERN = rf"\A{_YEAR_PATTERN}\.\d\d?\.\d\d?\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?\z"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}([./])\d\d?\1\d\d?\z"
_MONTH_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"

_SECONDS_PER_DAY = 86_400


def dotted_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``2024.10.02`` or ``2024.1.5``, or return null."""
    return when(
        text.rlike(_DOTTED_DATE_PATTERN), replace(text, lit("."), lit("-"))
    ).try_cast("date")


def coerce_date(text: Column) -> Column:
    """Parse a date in any supported format, dropping the time. Return null if parsing fails.

    Supported formats, after trimming spaces: ``2024-10-02`` with an optional ``HH:mm:ss`` after a
    space or ``T``, ``2024.10.2``, ``2024/10/2`` and ``10/2/2024`` (month first).
    """
    trimmed = trim(text)
    return (
        when(trimmed.rlike(_ISO_DATE_PATTERN), substring(trimmed, 1, len("yyyy-MM-dd")))
        .when(trimmed.rlike(_YEAR_FIRST_PATTERN), translate(trimmed, "./", "--"))
        .when(
            trimmed.rlike(_MONTH_FIRST_PATTERN),
            regexp_replace(trimmed, _MONTH_FIRST_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def strict_date(text: Column) -> Column:
    """Parse like :func:`coerce_date`, but fail the job on a null or unparseable value."""
    error_message = format_string("unreadable date: '%s'", coalesce(text, lit("")))
    return coalesce(coerce_date(text), raise_error(error_message))


def iso_date(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return day.cast("string")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def to_local_date(instant: Column, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def week_end(day: Column) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``day``."""
    return next_day(date_sub(day, 1), "Sun")


def month_end(day: Column) -> Column:
    """Return the last day of the month containing ``day``."""
    return last_day(day)


def today(time_zone: str = BUSINESS_TIME_ZONE) -> date:
    """Return the current date in ``time_zone``, ignoring the system and session time zones."""
    return datetime.now(ZoneInfo(time_zone)).date()


def date_or_today(day: date | None) -> Column:
    """Return ``day`` as a literal column, defaulting to today in the business time zone."""
    return lit(day or today())
