"""Nightly jobs that load incoming lessons and then publish reports from the entire store.

Any failure aborts the run before its reports are replaced; rerun the job to complete it.
A ``strict`` run treats a rejected batch as a failure and stores no lessons.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lessonledger.operators.revenue import (
    CURRENT_TOTAL_FORMULAS,
    LEGACY_TOTAL_FORMULAS,
    Formulas,
)
from lessonledger.operators.validation import validate_sheet_batches
from lessonledger.plans.daily_sums import materialize_daily_amounts
from lessonledger.plans.loading import load_batches, load_newest_workbooks
from lessonledger.plans.reporting import publish_amounts, get_required_rates
from lessonledger.sources.store import LessonStore


@dataclass(frozen=True)
class Books:
    """Inputs and output locations for a run: the lesson store, price list, raw rate payloads,
    and the report and validation log directories.
    """

    store: LessonStore
    students: DataFrame
    payloads: DataFrame
    report_dir: str
    log_dir: str

    def publish(
        self, as_of: date | None = None, formulas: Formulas = CURRENT_TOTAL_FORMULAS
    ) -> DataFrame:
        """Overwrite the daily, weekly and monthly reports using the store's current contents."""
        rates = get_required_rates(self.payloads, formulas)
        amounts = materialize_daily_amounts(self.store, self.students)
        return publish_amounts(amounts, rates, self.report_dir, as_of, formulas)


def run_nightly_sheet_job(
    sheet_rows: DataFrame,
    context: Books,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load fetched sheets and publish reports using the legacy formulas, which omit EUR fees."""
    load_batches(
        validate_sheet_batches(sheet_rows),
        context.store,
        context.log_dir,
        strict=strict,
    )
    return context.publish(as_of, LEGACY_TOTAL_FORMULAS)


def run_nightly_workbook_job(
    files: DataFrame, context: Books, as_of: date | None = None, strict: bool = False
) -> DataFrame:
    """Load each folder's latest workbook and publish reports using the current formulas."""
    load_newest_workbooks(files, context.store, context.log_dir, strict)
    return context.publish(as_of)
