"""Command-line interface for schedulers and ``spark-submit``. Cluster settings come from the Spark configuration."""

from __future__ import annotations

import argparse
import contextlib
import datetime as dt
import logging
import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from varve.ingest.incremental import IncrementalCopy
from varve.ingest.job import COMPATIBLE_FORMAT, RunReport, resume_ingest, run_ingest
from varve.ingest.runlog import read_run_log
from varve.ingest.verify import verify_snapshot
from varve.lake.catalog import register_history
from varve.lake.erasure import erase
from varve.lake.inventory import list_files, read_snapshot_schemas
from varve.lake.layout import RAW_LAYER, Lake, LakeTable
from varve.lake.reader import resolve_history_schema
from varve.lake.upkeep import compact
from varve.lake.writer import FileFormat
from varve.reports import drift, listing, runs
from varve.sources.base import Source
from varve.sources.dialects import DIALECTS
from varve.sources.files import CataloguedFileSource, FileSource
from varve.sources.frozen import frozen
from varve.sources.jdbc import Connection, JdbcSource

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "runs": lambda lake: runs.summarize_runs(read_run_log(lake)),
    "metrics": lambda lake: runs.compute_snapshot_metrics(
        read_run_log(lake), list_files(lake)
    ),
    "failures": lambda lake: runs.summarize_failures_by_cause(read_run_log(lake)),
    "durations": lambda lake: runs.compute_duration_percentiles(read_run_log(lake)),
    "anomalies": lambda lake: runs.detect_row_count_anomalies(read_run_log(lake)),
    "coverage": lambda lake: runs.find_missing_weeks(
        read_run_log(lake), list_files(lake), dt.date.min, _utc_today()
    ),
    "reconcile": lambda lake: runs.reconcile(read_run_log(lake), list_files(lake)),
    "stray-files": lambda lake: listing.find_unexpected_files(list_files(lake)),
    "growth": lambda lake: listing.summarize_storage_growth(list_files(lake)),
    "restore-points": lambda lake: listing.summarize_restore_points(list_files(lake)),
    "expired": lambda lake: listing.find_expired_snapshots(list_files(lake)),
    "fragmented": lambda lake: listing.find_fragmented_snapshots(list_files(lake)),
    "drift": lambda lake: drift.detect_schema_drift(
        read_snapshot_schemas(lake, list_files(lake))
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 if any table failed and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "password_env", None) and args.password_env not in os.environ:
        parser.error("the environment variable named by --password-env is not set")
    if getattr(args, "host", None) and not (args.user and args.password_env):
        parser.error("--host needs --user and --password-env")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    return args.run(Lake(spark, args.lake_root, args.layer), args)


def _run_ingest(lake: Lake, args: argparse.Namespace) -> int:
    with _open_source(lake.spark, args) as source:
        report = run_ingest(
            lake.spark,
            source,
            args.database,
            lake.root,
            args.run_date,
            file_format=FileFormat(
                args.compression, args.calendar, args.max_rows_per_file
            ),
            layer=lake.layer,
            exclude=args.exclude,
            tables_at_once=args.tables_at_once,
            on_failure="report",
            catalog_database=args.catalog_database,
        )
    return _get_exit_code(report)


def _run_resume(lake: Lake, args: argparse.Namespace) -> int:
    with _open_source(lake.spark, args) as source:
        report = resume_ingest(
            lake.spark,
            source,
            args.database,
            lake.root,
            layer=lake.layer,
            exclude=args.exclude,
            tables_at_once=args.tables_at_once,
            on_failure="report",
            catalog_database=args.catalog_database,
        )
    return _get_exit_code(report)


def _run_increment(lake: Lake, args: argparse.Namespace) -> int:
    incremental_copy = IncrementalCopy(
        lake.table(args.database, args.table), args.cursor_column
    )
    with _open_source(lake.spark, args) as source:
        write_result = incremental_copy.run(
            source.read_named(lake.spark, args.table), args.run_date
        )
    logger.info(
        "%s: %d new rows", args.table, write_result.row_count if write_result else 0
    )
    return 0


def _run_verify(lake: Lake, args: argparse.Namespace) -> int:
    table = lake.table(args.database, args.table)
    with _open_source(lake.spark, args) as source:
        source_df = source.read_named(lake.spark, args.table)
        summary = verify_snapshot(
            source_df, table, args.run_date, args.differences
        ).summary.first()
    logger.info("%s: %s", args.table, summary.asDict())
    return 0 if summary.passed else 1


def _run_register(lake: Lake, args: argparse.Namespace) -> int:
    return _for_each_table(
        lake, args, lambda table: register_history(table, args.catalog_database)
    )


def _run_compact(lake: Lake, args: argparse.Namespace) -> int:
    return _for_each_table(
        lake,
        args,
        lambda table: f"{len(compact(table, args.max_rows_per_file))} rewritten",
    )


def _run_erase(lake: Lake, args: argparse.Namespace) -> int:
    ids_df = lake.spark.read.parquet(args.ids)

    def erase_from_table(table: LakeTable) -> str:
        stored_columns = {
            name.lower()
            for name in resolve_history_schema(table, table.snapshots()).names
        }
        if not stored_columns.issuperset(name.lower() for name in ids_df.columns):
            return "has no such columns"
        return f"{len(erase(table, ids_df))} snapshots rewritten"

    return _for_each_table(lake, args, erase_from_table)


def _run_report(lake: Lake, args: argparse.Namespace) -> int:
    report_df = REPORTS[args.name](lake)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(100, truncate=False)
    return 0


@contextlib.contextmanager
def _open_source(spark: SparkSession, args: argparse.Namespace) -> Iterator[Source]:
    if args.export:
        yield FileSource(args.export)
    elif args.export_with_catalog:
        yield CataloguedFileSource(args.export_with_catalog, args.database)
    else:
        live_conn = _build_connection(args)
        with (
            frozen(spark, live_conn)
            if args.one_instant
            else contextlib.nullcontext(live_conn)
        ) as conn:
            yield JdbcSource(
                conn,
                args.schema,
                split_columns=dict(args.split_column),
                split_any_column=args.one_instant,
                max_slices=args.max_slices,
            )


def _build_connection(args: argparse.Namespace) -> Connection:
    password = args.password_env and os.environ[args.password_env]
    jdbc_options = dict(args.jdbc_option)
    if args.url:
        return Connection(
            args.url, args.user, password, DIALECTS[args.dialect], jdbc_options
        )
    return Connection.sql_server(
        args.host, args.port, args.database, args.user, password, **jdbc_options
    )


def _get_exit_code(report: RunReport) -> int:
    logger.info(
        "run %d: %d tables, %d failed",
        report.run.run_id,
        len(report.attempts),
        len(report.failures),
    )
    return 1 if report.failures else 0


def _for_each_table(
    lake: Lake, args: argparse.Namespace, operation: Callable[[LakeTable], str]
) -> int:
    """Apply ``operation`` to each selected table. A failure, such as a type conflict, does not stop the others."""
    tables = [
        table
        for table in lake.tables(args.database)
        if args.table in (None, table.name)
    ]
    if not tables:
        logger.error("the lake holds no such table or database")
        return 1
    exit_code = 0
    for table in filter(LakeTable.snapshot_as_of, tables):
        try:
            logger.info("%s: %s", table.name, operation(table))
        except Exception as error:
            logger.error("%s: %s", table.name, error)
            exit_code = 1
    return exit_code


def _utc_today() -> dt.date:
    return dt.datetime.now(dt.UTC).date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="varve", description="Keep dated snapshots of databases in a lake."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, per_database: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--lake-root", required=True, help="any URI that Hadoop understands"
        )
        subparser.add_argument(
            "--layer",
            default=RAW_LAYER,
            help="the folder under the root; default: %(default)s",
        )
        if per_database:
            subparser.add_argument(
                "--database",
                required=True,
                help="the source database, and its folder in the lake",
            )
        return subparser

    ingest = add_command(
        "ingest", _run_ingest, "snapshot every populated table of a database"
    )
    ingest.add_argument("--compression", default=COMPATIBLE_FORMAT.compression)
    ingest.add_argument(
        "--calendar",
        choices=["legacy", "proleptic"],
        default=COMPATIBLE_FORMAT.calendar,
    )
    ingest.add_argument("--max-rows-per-file", type=int)

    resume = add_command(
        "resume", _run_resume, "finish a database's latest run under its own date"
    )

    increment = add_command(
        "increment", _run_increment, "copy only the new rows of an append-only table"
    )
    increment.set_defaults(layer="increments")
    increment.add_argument("--table", required=True)
    increment.add_argument(
        "--cursor-column", required=True, help="a column that rises with every insert"
    )

    verify = add_command(
        "verify", _run_verify, "compare a snapshot with its source, row for row"
    )
    verify.add_argument("--table", required=True)
    verify.add_argument(
        "--differences",
        required=True,
        metavar="FOLDER",
        help="a new folder for differing rows",
    )

    for source_parser in (ingest, resume, increment, verify):
        _add_source_arguments(source_parser)
    for full_load_parser in (ingest, resume):
        full_load_parser.add_argument(
            "--exclude",
            action="append",
            default=[],
            metavar="TABLE",
            help="may be repeated",
        )
        full_load_parser.add_argument("--tables-at-once", type=int, default=4)
        full_load_parser.add_argument(
            "--catalog-database",
            help="register or refresh each table there once it is copied",
        )
    for dated_parser in (ingest, increment, verify):
        dated_parser.add_argument(
            "--run-date",
            type=dt.date.fromisoformat,
            default=_utc_today(),
            help="default: today in UTC",
        )

    register = add_command(
        "register",
        _run_register,
        "make a database's histories queryable in the catalog",
    )
    register.add_argument("--catalog-database", required=True)
    register.add_argument("--table", help="default: all")

    compaction = add_command(
        "compact", _run_compact, "rewrite snapshots that have many small files"
    )
    compaction.add_argument("--max-rows-per-file", type=int, default=1_000_000)
    compaction.add_argument("--table", help="default: all")

    erasure = add_command(
        "erase", _run_erase, "remove the rows of given ids from every snapshot"
    )
    erasure.add_argument(
        "--ids",
        required=True,
        metavar="PARQUET",
        help="the ids, under their column names",
    )
    erasure.add_argument("--table", help="default: all that have those columns")

    report = add_command(
        "report", _run_report, "report on the lake's runs and files", per_database=False
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--output",
        help="a new folder for the whole report as Parquet; default: show its start",
    )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--host", help="a SQL Server host")
    source_group.add_argument("--url", help="a full JDBC URL")
    source_group.add_argument(
        "--export", metavar="FOLDER", help="a folder of <table>.parquet"
    )
    source_group.add_argument(
        "--export-with-catalog",
        metavar="FOLDER",
        help="the same, with SQL Server's catalog",
    )
    parser.add_argument("--port", type=int, default=1433)
    parser.add_argument(
        "--dialect",
        choices=DIALECTS,
        default="sqlserver",
        help="the product behind --url",
    )
    parser.add_argument("--user")
    parser.add_argument(
        "--password-env",
        metavar="NAME",
        help="the environment variable that holds the password",
    )
    parser.add_argument(
        "--jdbc-option", action="append", default=[], nargs=2, metavar=("KEY", "VALUE")
    )
    parser.add_argument("--schema", help="default: dbo on SQL Server")
    parser.add_argument(
        "--one-instant",
        action="store_true",
        help="read all tables from one database snapshot",
    )
    parser.add_argument(
        "--max-slices", type=int, default=8, help="connections for one table"
    )
    parser.add_argument(
        "--split-column",
        action="append",
        default=[],
        nargs=2,
        metavar=("TABLE", "COLUMN"),
        help="default: the most selective column of the table's keys",
    )
