"""Reconcile stored lessons with the tutors' current sheets, which append-only loads cannot do."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lessonledger.analytics.sheet_history import plan_sync_actions
from lessonledger.operators.validation import Batches
from lessonledger.schemas import LESSON_COLUMNS
from lessonledger.sources.filesystem import write_commit
from lessonledger.sources.logs import generate_run_id
from lessonledger.sources.scratch import materialize
from lessonledger.sources.tables import write_table


class SyncResult(NamedTuple):
    """The output directory of a sync and the action applied to each row."""

    folder: str
    actions: DataFrame


def sync_store(
    fetches: Batches, stored_lessons: DataFrame, sync_dir: str
) -> SyncResult:
    """Write the synced lessons to a new table, leaving the stored lessons unchanged.

    Each run creates a directory under ``sync_dir`` containing ``verdicts`` (validation results),
    ``lessons`` (usable as a store's history) and ``changes``. The latest commit in ``sync_dir``
    points to the last completed run, so an interrupted sync can simply be rerun.
    """
    run_dir = f"{sync_dir}/{generate_run_id()}"
    fetches = fetches.judged_as(write_table(fetches.verdicts, f"{run_dir}/verdicts"))
    actions = materialize(plan_sync_actions(fetches, stored_lessons), "sync-actions")
    write_table(
        actions.filter("action <> 'deleted'").select(*LESSON_COLUMNS),
        f"{run_dir}/lessons",
    )
    write_table(actions.filter("action <> 'kept'"), f"{run_dir}/changes")
    write_commit(stored_lessons.sparkSession, sync_dir, {"folder": run_dir})
    return SyncResult(run_dir, actions)
