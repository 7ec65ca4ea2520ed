"""The per-database run log, stored in the lake under ``_runs/<layer>/<database>/run=N/``.

Each table's outcome is written to its own small file as soon as the table finishes, so a crashed run loses no
completed work. The reports read all records as one DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.lake.layout import Lake, validate_folder_name
from varve.lake.writer import FileFormat
from varve.runtime.sessions import create_literal_table
from varve.runtime.storage import as_literal_glob

WRITTEN = "written"
SKIPPED_EMPTY = "skipped_empty"
FAILED = "failed"

# Sort columns that determine which attempt is the latest.
ATTEMPT_ORDER = ["started_at", "attempt_id"]

LOG_SCHEMA = (
    "attempt_id bigint, run_id bigint, database_name string, table_name string, snapshot_date date, "
    "started_at timestamp_ntz, status string, duration_ms bigint, row_count bigint, error_message string, "
    "column_count int, file_count bigint, byte_count bigint, folder string, "
    "split_column string, slice_rows array<bigint>, catalog_name string"
)
CORRUPT_RECORD_MESSAGE = "the log record of this copy is damaged"

_RUN_HEADER_FILE = "_run.json"


@dataclass(frozen=True)
class Run:
    """The metadata needed to resume a run with its original settings."""

    run_id: int
    run_date: dt.date
    file_format: FileFormat


@dataclass(frozen=True)
class Attempt:
    """The outcome of copying one table. ``started_at`` is UTC wall-clock time.

    If the copy succeeds but catalog registration fails, ``status`` reflects the copy and ``error_message`` is set.
    """

    table_name: str
    started_at: dt.datetime
    duration_ms: int
    status: str
    row_count: int | None = None
    error_message: str | None = None
    column_count: int | None = None
    file_count: int | None = None
    byte_count: int | None = None
    folder: str | None = None
    split_column: str | None = None
    slice_rows: list[int] | None = None
    catalog_name: str | None = None


class RunLog:
    def __init__(self, lake: Lake, database: str):
        self._lake = lake
        self._database = validate_folder_name(database)
        self._root = f"{_log_root(lake)}/{database}"

    def start(
        self,
        run_date: dt.date,
        file_format: FileFormat,
        resumed_from: Run | None = None,
    ) -> Run:
        """Start a run with the next run id. If two runs race for the same id, the second fails here."""
        run = Run(max(self._run_ids(), default=0) + 1, run_date, file_format)
        header = {
            "run_date": run_date.isoformat(),
            "file_format": asdict(file_format),
            "continues": resumed_from and resumed_from.run_id,
        }
        self._lake.storage.write_text(
            f"{self._folder(run.run_id)}/{_RUN_HEADER_FILE}", json.dumps(header)
        )
        return run

    def record(self, run: Run, attempt: Attempt) -> None:
        attempt_key = json.dumps(
            [self._database, run.run_id, attempt.table_name]
        ).encode()
        attempt_id = int.from_bytes(hashlib.sha256(attempt_key).digest()[:8]) >> 1
        record = {
            "attempt_id": attempt_id,
            "run_id": run.run_id,
            "database_name": self._database,
            "snapshot_date": run.run_date.isoformat(),
            **asdict(attempt),
            "started_at": attempt.started_at.isoformat(timespec="milliseconds"),
        }
        self._lake.storage.write_text(
            f"{self._folder(run.run_id)}/{attempt_id}.json", json.dumps(record)
        )

    def latest_run(self) -> Run | None:
        for run_id in sorted(self._run_ids(), reverse=True):
            if header := self._header(run_id):
                return Run(
                    run_id,
                    dt.date.fromisoformat(header["run_date"]),
                    FileFormat(**header["file_format"]),
                )
        return None

    def completed_tables(self, run: Run) -> set[str]:
        """Return the tables written or skipped as empty, without errors, by ``run`` or any run it resumes."""
        run_ids = [run.run_id]
        while previous_run_id := self._header(run_ids[-1])["continues"]:
            run_ids.append(previous_run_id)
        log_df = _read_records(self._lake, [self._folder(run_id) for run_id in run_ids])
        completed_df = log_df.filter(
            (log_df.status != FAILED) & F.isnull("error_message")
        ).select("table_name")
        return {row.table_name for row in completed_df.collect()}

    def read(self) -> DataFrame:
        """Return one row per attempt for this database."""
        return _read_records(self._lake, [self._root])

    def _header(self, run_id: int) -> dict | None:
        """Return the run header, or ``None`` if the run crashed before finishing it and so copied nothing."""
        path = f"{self._folder(run_id)}/{_RUN_HEADER_FILE}"
        try:
            return (
                json.loads(self._lake.storage.read_text(path))
                if self._lake.storage.exists(path)
                else None
            )
        except json.JSONDecodeError:
            return None

    def _run_ids(self) -> list[int]:
        names = self._lake.storage.names(self._root)
        return [
            int(name.removeprefix("run=")) for name in names if name.startswith("run=")
        ]

    def _folder(self, run_id: int) -> str:
        return f"{self._root}/run={run_id}"


def read_run_log(lake: Lake) -> DataFrame:
    """Return one row per attempt across all databases, as input for ``varve.reports`` and the forecasts."""
    return _read_records(
        lake,
        [f"{_log_root(lake)}/{name}" for name in lake.storage.names(_log_root(lake))],
    )


def _log_root(lake: Lake) -> str:
    return f"{lake.root}/_runs/{lake.layer}"


def _read_records(lake: Lake, folders: list[str]) -> DataFrame:
    """Read log records. Crash-truncated records become failures, with fields recovered from their path and content."""
    existing_paths = [
        as_literal_glob(folder) for folder in folders if lake.storage.exists(folder)
    ]
    if not existing_paths:
        return create_literal_table(lake.spark, [], LOG_SCHEMA)
    records_df = (
        lake.spark.read.text(existing_paths, wholetext=True, recursiveFileLookup=True)
        .select("value", "_metadata.file_path", "_metadata.file_modification_time")
        .withColumn("record", F.from_json("value", LOG_SCHEMA))
    )

    def extract_from_path(group: int) -> Column:
        return F.regexp_extract(
            "file_path", r"([^/]*)/run=([0-9]+)/([0-9]+)\.json$", group
        )

    def extract_from_partial_json(name: str) -> Column:
        return F.get_json_object(
            F.regexp_extract("value", rf'"{name}": ("(?:[^"\\]|\\.)*+")', 1), "$"
        )

    written_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("file_modification_time").cast("timestamp_ntz")
    )
    fallbacks = {
        "attempt_id": extract_from_path(3).try_cast("bigint"),
        "run_id": extract_from_path(2).try_cast("bigint"),
        "database_name": F.url_decode(
            F.replace(extract_from_path(1), F.lit("+"), F.lit("%2B"))
        ),
        "table_name": F.coalesce(extract_from_partial_json("table_name"), F.lit("")),
        "snapshot_date": F.coalesce(
            extract_from_partial_json("snapshot_date").try_cast("date"),
            written_at.cast("date"),
        ),
        "started_at": written_at,
        "status": F.lit(FAILED),
        "error_message": F.concat(F.lit(f"{CORRUPT_RECORD_MESSAGE}: "), "file_path"),
    }
    is_valid = F.isnotnull(F.try_parse_json("value")) & F.isnotnull("record.status")
    names = records_df.schema["record"].dataType.names
    fields = [
        F.when(is_valid, F.col("record")[name])
        .otherwise(fallbacks.get(name))
        .alias(name)
        for name in names
    ]
    return records_df.select(fields)
