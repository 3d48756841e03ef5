"""Load lessons into a target whose unique index is case-insensitive on lesson type, as in MySQL.

With such an index, a single ``Regular`` that conflicts with a stored ``regular`` would fail the
entire insert, and do so again on every nightly run that resends it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lessonledger.operators.dedupe import find_case_conflicts
from lessonledger.operators.validation import ARRIVAL_ORDER
from lessonledger.schemas import LESSON_COLUMNS, LESSON_KEY, TABLE_SCHEMAS
from lessonledger.sources.logs import write_log
from lessonledger.sources.scratch import materialize
from lessonledger.sources.store import LessonStore
from lessonledger.sources.tables import read_or_empty

_OUTCOME_LOG_SCHEMA = (
    f"{TABLE_SCHEMAS['lesson']}, arrived_at timestamp, batch_id string, row_no bigint, "
    "outcome string, kept_type string"
)


@dataclass(frozen=True)
class CaseInsensitiveStore:
    """A store or database wrapper that skips lessons violating a case-insensitive unique index.

    The outcome of every incoming lesson is logged to ``log_dir``. Any other error from the target
    still fails the load.
    """

    target: LessonStore
    log_dir: str

    def read(self) -> DataFrame:
        """Return all stored lessons."""
        return self.target.read()

    def known_keys(self, key: Sequence[str] = LESSON_KEY) -> list[DataFrame]:
        """Return the target's case-sensitive keys, as an exact duplicate is not a conflict."""
        return self.target.known_keys(key)

    def rows_per_day(self) -> DataFrame:
        """Return the ``count`` of stored rows for each ``lesson_date``."""
        return self.target.rows_per_day()

    def append(self, lessons: DataFrame) -> DataFrame:
        """Append the non-conflicting lessons, resolving case conflicts in arrival order."""
        incoming = materialize(
            lessons.select(*LESSON_COLUMNS, *ARRIVAL_ORDER), "offered"
        )
        outcomes = find_case_conflicts(incoming, self.read(), ARRIVAL_ORDER)
        outcomes = outcomes.withColumn("batch_id", outcomes.batch_id.cast("string"))
        logged = write_log(outcomes, self.log_dir)
        return self.target.append(logged.filter("outcome = 'inserted'"))

    def offers(self) -> DataFrame:
        """Return the log of all insert attempts, each with its ``outcome`` and ``kept_type``."""
        return read_or_empty(
            self.read().sparkSession, self.log_dir, _OUTCOME_LOG_SCHEMA
        )
