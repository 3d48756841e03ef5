"""String helpers for tutor-entered student ids and names, and for array literals."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, regexp_replace, trim, when


def string_array_literal(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal, correctly typed even when empty."""
    return lit(list(values)).cast("array<string>")


def parse_student_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, optionally padded with spaces, as a bigint, or return null."""
    return when(text.rlike(r"\A *+\d{1,18} *+\z"), trim(text)).try_cast("bigint")


def is_blank(text: Column) -> Column:
    """Return whether a value is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def plain_name(name: Column) -> Column:
    """Normalise a name for matching. Return null if it is null or only whitespace.

    Collapses whitespace, applies Unicode NFC and lowercases. Spark has no Unicode normalisation,
    so that step needs a pandas UDF: apply this to distinct names, not to every lesson row.
    """

    @pandas_udf("string")
    def normalize_and_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    single_spaced = trim(regexp_replace(name, r"[ \t\r\n]+", " "))
    return normalize_and_lowercase(when(single_spaced != "", single_spaced))
