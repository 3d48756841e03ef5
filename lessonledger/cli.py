"""The command line: one command per job, for a scheduler to call."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lessonledger.functions.dates import BUSINESS_TIME_ZONE, today
from lessonledger.operators import validation
from lessonledger.operators.rates import UnusableRatesError
from lessonledger.operators.revenue import CURRENT_TOTAL_FORMULAS, LEGACY_TOTAL_FORMULAS
from lessonledger.plans.backfill import backfill_nights
from lessonledger.plans.loading import RejectedBatchError, load_batches
from lessonledger.plans.nightly import (
    Books,
    run_nightly_sheet_job,
    run_nightly_workbook_job,
)
from lessonledger.plans.reporting import publish_rate_history, publish_statements
from lessonledger.plans.syncing import sync_store
from lessonledger.queries.catalog import get_all_queries
from lessonledger.session import build_session
from lessonledger.sources.case_blind import CaseInsensitiveStore
from lessonledger.sources.database import Database, DatabaseStore
from lessonledger.sources.folders import (
    filter_latest_workbooks,
    read_folders,
    files_to_payloads,
)
from lessonledger.sources.store import LessonStore, ParquetStore
from lessonledger.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    write_table,
)
from lessonledger.streaming import (
    first_seen,
    latest_rates,
    upload_monitor,
    weekly_amounts,
)
from lessonledger.streaming.loads import (
    FILES_PER_BATCH,
    refresh_from_exports,
    stream_file_versions,
    watch_files,
)

logger = logging.getLogger(__name__)

_TOTAL_FORMULAS = {"current": CURRENT_TOTAL_FORMULAS, "earlier": LEGACY_TOTAL_FORMULAS}
_FILE_PATTERNS = {"sheet_exports": "*.csv", "drop_files": "*.xlsx"}

# Credentials come from the environment, so that they stay out of process lists and job logs.
_CREDENTIAL_ENV_VARS = {
    "user": "LESSONLEDGER_DB_USER",
    "password": "LESSONLEDGER_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Bad input ends it with status 1 and a one-line reason."""
    args = _build_parser().parse_args(argv)
    if "as_of" in args:
        args.as_of = args.as_of or today(args.time_zone)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lessonledger").setLevel(logging.INFO)
    try:
        args.run(args)
    except (RejectedBatchError, UnusableRatesError) as problem:
        logger.error("%s", problem)
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Validate handed-in lessons and append the new ones to the store."""
    spark = build_session()
    if args.route == "sheets":
        batches = validation.validate_sheet_batches(
            read_table(spark, args.data, "sheet_rows")
        )
    elif args.route == "uploads":
        uploads, rows = read_tables(spark, args.data, "uploads", "upload_rows")
        batches = validation.validate_upload_batches(uploads, rows)
    elif args.route == "exports":
        batches = validation.export_batches(_read_input(spark, args, "sheet_exports"))
    else:
        batches = validation.workbook_batches(
            filter_latest_workbooks(_read_input(spark, args, "drop_files"))
        )
    load = load_batches(
        batches, _open_store(spark, args), _log_dir(args), strict=args.strict
    )
    logger.info("appended %d lessons", load.appended.count())


def _report(args: argparse.Namespace) -> None:
    """Replace the daily, weekly and monthly reports."""
    _build_books(build_session(), args).publish(
        args.as_of, _TOTAL_FORMULAS[args.totals]
    )


def _statements(args: argparse.Namespace) -> None:
    """Replace the table of the students' monthly statements."""
    spark = build_session()
    lessons = _open_store(spark, args).read()
    students = _read_students(spark, args)
    publish_statements(lessons, students, f"{args.out}/tables", args.as_of)


def _rates(args: argparse.Namespace) -> None:
    """Replace the table of the exchange rates' history."""
    publish_rate_history(_read_fx_payloads(build_session(), args), f"{args.out}/tables")


def _nightly(args: argparse.Namespace) -> None:
    """Load fetched sheets or the newest workbooks, then replace the reports."""
    spark = build_session()
    books = _build_books(spark, args)
    if args.route == "sheets":
        run_nightly_sheet_job(
            read_table(spark, args.data, "sheet_rows"), books, args.as_of, args.strict
        )
    else:
        run_nightly_workbook_job(
            _read_input(spark, args, "drop_files"), books, args.as_of, args.strict
        )


def _backfill(args: argparse.Namespace) -> None:
    """Catch up missed nightly sheet runs. Fails if the last of the nights does."""
    spark = build_session()
    progress_dir = f"{args.out}/logs/backfill"
    inputs = (
        read_table(spark, args.data, "sheet_rows"),
        _build_books(spark, args),
        progress_dir,
    )
    nights = backfill_nights(
        *inputs, args.since, args.as_of, args.time_zone, args.allow_rejected
    )
    (status,) = nights.where(nights.run_date == args.as_of).select("status").first()
    if status != "ok":
        failure = RejectedBatchError if status == "bad_input" else UnusableRatesError
        raise failure(
            f"the night of {args.as_of} ended with {status}; see {progress_dir}/nights"
        )


def _refresh(args: argparse.Namespace) -> None:
    """Load the CSV exports that arrived since the last run, then replace the reports."""
    spark = build_session()
    exports = _stream_input(spark, args, "sheet_exports")
    books = _build_books(spark, args)
    refresh_from_exports(exports, books, _checkpoint_dir(args), args.as_of, args.strict)


def _watch(args: argparse.Namespace) -> None:
    """Load every workbook, CSV export or upload as it arrives or is saved again."""
    spark = build_session()

    def with_rows(uploads: DataFrame) -> validation.Batches:
        return validation.validate_upload_batches(
            uploads, read_table(spark, args.data, "upload_rows")
        )

    table, to_batches = {
        "workbooks": ("drop_files", validation.workbook_batches),
        "exports": ("sheet_exports", validation.export_batches),
        "uploads": ("uploads", with_rows),
    }[args.route]
    target = _open_store(spark, args), _log_dir(args), _checkpoint_dir(args)
    while True:
        watch_files(
            _stream_input(spark, args, table), to_batches, *target
        ).awaitTermination()
        if not args.every:
            return
        time.sleep(pd.Timedelta(args.every).total_seconds())


def _compact(args: argparse.Namespace) -> None:
    """Merge the pieces that the loads have left in the store."""
    for folder in _open_parquet_store(build_session(), args).compact():
        logger.info("no longer read: %s", folder)


def _sync(args: argparse.Namespace) -> None:
    """Write a new table of lessons that follows the tutors' current sheets."""
    spark = build_session()
    fetches = validation.validate_sheet_batches(
        read_table(spark, args.data, "sheet_rows")
    )
    synced = sync_store(fetches, _open_store(spark, args).read(), f"{args.out}/synced")
    logger.info(
        "to adopt the result, start new books with --history %s/lessons", synced.folder
    )


def _track(args: argparse.Namespace) -> None:
    """Keep a summary table up to date while its input tables grow."""
    spark = build_session()
    path = f"{args.out}/tables/{args.route}"
    progress = {"checkpoint_dir": _checkpoint_dir(args), "every": args.every}

    def arriving(name: str) -> DataFrame:
        return stream_table(spark, args.data, name, args.files_per_batch)

    if args.route == "rates":
        table = latest_rates.latest_rates_table(spark, path)
        payloads = arriving("fx_payloads")
        stream = latest_rates.track_latest_rates(
            payloads, table, _log_dir(args), **progress
        )
    elif args.route == "first-seen":
        table = first_seen.first_seen_table(spark, path)
        stream = first_seen.track_first_seen(arriving("sheet_rows"), table, **progress)
    elif args.route == "weekly-amounts":
        table = weekly_amounts.weekly_amounts_table(spark, path)
        lessons = _open_parquet_store(spark, args).stream(
            _checkpoint_dir(args), args.files_per_batch
        )
        students = read_table(spark, args.data, "students")
        stream = weekly_amounts.track_weekly_amounts(
            lessons, students, table, **progress
        )
    else:
        table = upload_monitor.upload_counts_table(spark, path)
        inputs = arriving("uploads"), arriving("upload_rows")
        stream = upload_monitor.monitor_uploads(*inputs, table, **progress)
    stream.awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Show a ready-made query, or write it as a new Parquet table."""
    query = get_all_queries()[args.name]
    dated = "as_of" in inspect.signature(query).parameters
    day = {"as_of": args.as_of} if dated else {}
    result = query(build_session(), args.data, **day)
    if args.to:
        write_table(result, args.to)
    else:
        result.show(truncate=40)


def _queries(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28} {query.__doc__}")


def _read_input(spark: SparkSession, args: argparse.Namespace, table: str) -> DataFrame:
    if args.folders:
        return read_folders(spark, args.folders, _FILE_PATTERNS[table])
    return read_table(spark, args.data, table)


def _stream_input(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    if args.folders and table in _FILE_PATTERNS:
        listing = _read_input(spark, args, table)
        return stream_file_versions(
            listing, _checkpoint_dir(args), args.files_per_batch
        )
    return stream_table(spark, args.data, table, args.files_per_batch)


def _read_fx_payloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.rate_files:
        return files_to_payloads(read_folders(spark, args.rate_files, "*.json"))
    return read_table(spark, args.data, "fx_payloads")


def _open_parquet_store(spark: SparkSession, args: argparse.Namespace) -> ParquetStore:
    return ParquetStore(spark, f"{args.out}/store", args.history)


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, args.jdbc_url, login | dict(args.jdbc_option))


def _open_store(spark: SparkSession, args: argparse.Namespace) -> LessonStore:
    store = (
        DatabaseStore(_open_database(spark, args))
        if args.jdbc_url
        else _open_parquet_store(spark, args)
    )
    return (
        CaseInsensitiveStore(store, f"{args.out}/logs/offers")
        if args.ignore_case
        else store
    )


def _read_students(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.jdbc_url:
        return _open_database(spark, args).read_table("students")
    return read_table(spark, args.data, "students")


def _build_books(spark: SparkSession, args: argparse.Namespace) -> Books:
    inputs = (
        _open_store(spark, args),
        _read_students(spark, args),
        _read_fx_payloads(spark, args),
    )
    return Books(*inputs, report_dir=f"{args.out}/reports", log_dir=_log_dir(args))


def _log_dir(args: argparse.Namespace) -> str:
    return f"{args.out}/logs/{args.route}"


def _checkpoint_dir(args: argparse.Namespace) -> str:
    return f"{args.out}/checkpoints/{args.route}"


_OPTIONS = {
    "--data": {
        "default": ".",
        "help": "folder of the input tables, each <name>.parquet",
    },
    "--out": {
        "required": True,
        "help": "folder for the store, reports, logs and checkpoints",
    },
    "--history": {
        "help": "Parquet table of lessons that the store starts as; never written"
    },
    "--jdbc-url": {"help": "use the lesson and students tables of this database"},
    "--jdbc-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "a further option of Spark's JDBC source; may be repeated",
    },
    "--folders": {
        "help": "read handed-in files from <folders>/<tutor>/<file>, not from a table"
    },
    "--rate-files": {
        "help": "read the rate service's answers from this folder's .json files"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the reporting day; by default today",
    },
    "--time-zone": {
        "default": BUSINESS_TIME_ZONE,
        "help": "the clock that says what today is",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first missed night",
    },
    "--allow-rejected": {
        "type": float,
        "default": 0.2,
        "help": "the share of a night's fetches that may be rejected; 0 is strict",
    },
    "--ignore-case": {
        "action": "store_true",
        "help": "skip and log lessons whose type differs from a stored one only in case",
    },
    "--totals": {
        "choices": _TOTAL_FORMULAS,
        "default": "current",
        "help": "the formulas of the totals",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail without publishing if a batch is invalid",
    },
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "work through a backlog this many files at a time",
    },
    "--to": {"help": "write the result here instead of showing its first rows"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lessonledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run, *options: str, routes: Sequence[str] = ()) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run, route="exports")
        if routes:
            command.add_argument("route", choices=routes)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    store = (
        "--data",
        "--out",
        "--history",
        "--jdbc-url",
        "--jdbc-option",
        "--ignore-case",
    )
    day = ("--as-of", "--time-zone")
    books = (*store, "--rate-files", *day)
    pace = ("--every", "--files-per-batch")
    intakes = ("sheets", "exports", "uploads", "workbooks")
    summaries = ("rates", "first-seen", "weekly-amounts", "upload-errors")
    add(_load, *store, "--folders", "--strict", routes=intakes)
    add(_report, *books, "--totals")
    add(_statements, *books)
    add(_rates, "--data", "--out", "--rate-files")
    add(_nightly, *books, "--folders", "--strict", routes=("sheets", "workbooks"))
    add(_backfill, *books, "--since", "--allow-rejected").set_defaults(route="sheets")
    add(_refresh, *books, "--folders", "--strict", "--files-per-batch")
    add(_watch, *store, "--folders", *pace, routes=("workbooks", "exports", "uploads"))
    add(_track, "--data", "--out", "--history", *pace, routes=summaries)
    add(_compact, "--out", "--history")
    add(_sync, *store)
    query = add(_query, "--data", *day, "--to")
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    add(_queries)
    return parser
