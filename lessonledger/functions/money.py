"""Money arithmetic.

Fees are summed as decimals, so totals do not depend on partitioning. Only currency conversion
uses doubles, and its result is cast back to decimal.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint

MONEY_TYPE = "decimal(28,2)"

_ISO_CODE_PATTERN = re.compile("[A-Z]{3}")
_NON_ISO_CODE_PREFIX = "code_"


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return coalesce(amount, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 instead of null if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def round_money(value: Column) -> Column:
    """Round a double to cents, using half-to-even rounding on the scaled value.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the decimal representation
    instead, and differ by a cent on values such as 1.015.
    """
    return (rint(value * 100) / 100).cast(MONEY_TYPE)


def currency_column(code: str) -> str:
    """Return the column name for a currency's amounts in a wide table.

    ``USD`` becomes ``usd``. Spark column names are case-insensitive, but ``usd`` and ``USD`` are
    distinct codes, so any code other than three uppercase letters is hex-encoded.
    """
    return (
        code.lower()
        if _ISO_CODE_PATTERN.fullmatch(code)
        else _NON_ISO_CODE_PREFIX + code.encode().hex()
    )


def currency_code(column: str) -> str:
    """Return the currency code for a column name. Inverse of :func:`currency_column`."""
    if column.startswith(_NON_ISO_CODE_PREFIX):
        return bytes.fromhex(column.removeprefix(_NON_ISO_CODE_PREFIX)).decode()
    return column.upper()
