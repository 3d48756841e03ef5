"""Exchange rate feed monitoring. One bad response can block the reports or revalue all history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_diff,
    explode,
    lead,
    max_by,
    nvl,
    struct,
    when,
)

from lessonledger.functions.dates import date_or_today, utc_date


def detect_rate_anomalies(
    history: DataFrame,
    as_of: date | None = None,
    stale_days: int = 3,
    max_change: float = 0.02,
) -> DataFrame:
    """Flag quote gaps longer than ``stale_days`` and relative rate changes above ``max_change``.

    Each day's latest quote through ``as_of`` is compared with the next such quote. Returns one row
    per ``alert``: ``jump``, ``gap``, or ``stale`` when a currency's most recent quote is too old.
    """
    window = Window.partitionBy("currency").orderBy("quoted_on")
    today = date_or_today(as_of)
    is_overdue = col("days") > stale_days
    alerts = array(
        when(F.abs("change") > max_change, "jump"),
        when(is_overdue, when(col("change").isNull(), "stale").otherwise("gap")),
    )
    return (
        history.withColumn("quoted_on", utc_date(col("fetched_at")))
        .filter(col("quoted_on") <= today)
        .groupBy("currency", "quoted_on")
        .agg(max_by("rate", struct("fetched_at", "payload_id")).alias("rate"))
        .withColumns(
            {
                "days": date_diff(
                    nvl(lead("quoted_on").over(window), today), "quoted_on"
                ),
                "change": lead("rate").over(window) / col("rate") - 1,
            }
        )
        .withColumn("alert", explode(array_compact(alerts)))
    )
