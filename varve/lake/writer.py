"""Write date-partitioned snapshots.

A partition is replaced only after every task has succeeded. A failed or empty write therefore leaves the lake
unchanged, and no write can affect another date. Existing files are only ever replaced by a Spark write.

File systems that support renames use dynamic partition overwrite. Object store committers may not support it, so
there the rows are fully staged, then written over the partition, which is valid again once it has a success marker.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from varve.functions.names import column
from varve.functions.times import date_literal
from varve.functions.types import SchemaConflictError
from varve.lake.layout import SUCCESS_MARKER, LakeTable, Snapshot
from varve.lake.paths import date_parts
from varve.runtime.sessions import (
    PROLEPTIC_WRITES,
    run_jobs_concurrently,
    bind_to_session,
    clone_session,
)
from varve.runtime.storage import (
    OwnedFolder,
    as_literal_glob,
    run_requests_concurrently,
)

STAGING_PREFIX = "_staging-"
_MAX_CONCURRENT_DATES = 8

# Session configs for each calendar. Spark has no equivalent per-write options.
_CALENDAR_SETTINGS = {
    "proleptic": PROLEPTIC_WRITES,
    "legacy": {
        "spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY",
        "spark.sql.parquet.int96RebaseModeInWrite": "LEGACY",
        "spark.sql.parquet.outputTimestampType": "INT96",
        "spark.sql.session.timeZone": "UTC",
    },
}


@dataclass(frozen=True)
class FileFormat:
    """Encoding options for a snapshot's Parquet files.

    The ``proleptic`` calendar preserves all values and types. The ``legacy`` calendar is for Hive and Spark 2
    readers: Julian up to 1582-10-04, with INT96 timestamps (TIMESTAMP_NTZ values are interpreted as UTC).
    Dates from 1582-10-05 to 1582-10-14 do not exist in it and are stored as 1582-10-15.
    """

    compression: str = "snappy"
    calendar: Literal["proleptic", "legacy"] = "proleptic"
    max_rows_per_file: int | None = None

    def __post_init__(self) -> None:
        if self.calendar not in _CALENDAR_SETTINGS:
            raise ValueError(f"unknown calendar {self.calendar!r}")

    @classmethod
    def of(cls, snapshot: Snapshot, max_rows_per_file: int | None = None) -> FileFormat:
        """Infer the format from an existing snapshot's codec and calendar."""
        calendar = "legacy" if snapshot.uses_legacy_calendar else "proleptic"
        return cls(snapshot.codec or cls.compression, calendar, max_rows_per_file)

    def session(self, spark: SparkSession) -> SparkSession:
        """Return a session configured to write this format, leaving ``spark`` unchanged."""
        return clone_session(spark, _CALENDAR_SETTINGS[self.calendar])

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to this format's session and cast its columns to their storage types."""
        df = bind_to_session(df, self.session(df.sparkSession))
        if self.calendar != "legacy":
            return df
        ntz_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampNTZType)
        ]
        return df.withColumns(
            {name: column(name).cast(TimestampType()) for name in ntz_columns}
        )

    def writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        """Build a writer with success markers disabled, as Spark would put one in the table root or an empty folder."""
        writer = prepared_df.write.format("parquet").option(
            "compression", self.compression
        )
        if self.max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.max_rows_per_file)
        return writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written, and the snapshot's location and size after the write."""

    path: str
    folder: str
    row_count: int
    column_count: int
    file_count: int
    byte_count: int


def write_snapshot(
    df: DataFrame,
    table: LakeTable,
    snapshot_date: dt.date,
    file_format: FileFormat = FileFormat(),
    mode: Literal["overwrite", "append"] = "overwrite",
) -> WriteResult | None:
    """Overwrite or append to the snapshot for ``snapshot_date``. Empty input is a no-op and returns ``None``.

    The input is read once, counted during the write and never shuffled. Appending to a folder that has files
    but no success marker is rejected, since the files may be partial output from an interrupted write.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    _require_not_streamed(table)
    df, prefix = file_format.as_stored(df), table.folder_prefix(df.columns)
    storage = table.lake.storage
    path = table.path(snapshot_date, prefix)
    if (
        mode == "append"
        and not storage.exists(f"{path}/{SUCCESS_MARKER}")
        and storage.names(path)
    ):
        raise ValueError(
            f"{path} has files but no marker; overwrite it instead of appending to it"
        )
    for existing_snapshot in table.snapshots(snapshot_date, snapshot_date):
        _require_same_partition_prefix(existing_snapshot, prefix)
        if mode == "append":
            _require_same_columns(existing_snapshot, df)

    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    if not storage.exists(path):
        _write_new_folder(file_format.writer(observed_df), observation, table, path)
    elif storage.renames_by_copying:
        staging = _write_to_staging(file_format.writer(observed_df), table)
        if observation.get["rows"]:
            _write_from_staging(
                df.sparkSession, df.schema, staging.root, path, file_format, mode
            )
        staging.remove(staging.root)
    else:
        writer = _build_partitioned_writer(
            observed_df, date_literal(snapshot_date), df.columns, prefix, file_format
        )
        writer.save(table.root, mode=mode, partitionOverwriteMode="dynamic")
    if not observation.get["rows"]:
        return None

    _write_success_marker(table, path)
    usage = table.lake.storage.usage(path)
    folder = path.removeprefix(f"{table.lake.root}/") + "/"
    return WriteResult(
        path,
        folder,
        observation.get["rows"],
        len(df.columns),
        usage.files - 1,
        usage.bytes,
    )


def write_history(
    history: DataFrame,
    table: LakeTable,
    file_format: FileFormat = FileFormat(),
    *,
    date_column: str = "snapshot_date",
    rebalance: bool = True,
) -> list[dt.date]:
    """Write multiple snapshots in one job, partitioned by ``date_column``, and return the dates written.

    Only those dates are overwritten. Rows are rebalanced so small partitions get one file and large ones are split
    by size. If the input is already grouped by snapshot date, pass ``rebalance=False`` to skip the shuffle.
    """
    snapshot_date = column(date_column)
    prefix = table.folder_prefix(history.columns)
    if prefix:
        old_prefix_snapshots = {
            str(snapshot.date): snapshot
            for snapshot in table.snapshots()
            if snapshot.prefix != prefix
        }
        if (
            conflict := history.select(snapshot_date.cast("string"))
            .filter(snapshot_date.isin(list(old_prefix_snapshots)))
            .first()
        ):
            _require_same_partition_prefix(old_prefix_snapshots[conflict[0]], prefix)
    df = history.hint("rebalance", snapshot_date) if rebalance else history
    return replace_snapshots(df, table, file_format, date_column, prefix)


def replace_snapshots(
    history: DataFrame,
    table: LakeTable,
    file_format: FileFormat,
    date_column: str,
    prefix: str,
) -> list[dt.date]:
    """Overwrite the partitions for the dates in ``history``, using ``prefix`` in the partition column names."""
    _require_not_streamed(table)
    snapshot_date = column(date_column).cast("date")
    observation = Observation()
    df = file_format.as_stored(history).observe(
        observation, F.collect_set(snapshot_date).alias("dates")
    )
    data_columns = [name for name in df.columns if name != date_column]
    validated_date = F.coalesce(
        snapshot_date, F.raise_error(f"{date_column} must not be null")
    )
    writer = _build_partitioned_writer(
        df, validated_date, data_columns, prefix, file_format
    )
    if not table.lake.storage.renames_by_copying:
        writer.save(table.root, mode="overwrite", partitionOverwriteMode="dynamic")
        run_requests_concurrently(
            lambda date: _write_success_marker(table, table.path(date, prefix)),
            observation.get["dates"],
        )
        return sorted(observation.get["dates"])

    staging = _write_to_staging(writer, table)
    schema = StructType([df.schema[name] for name in data_columns])

    def publish_partition(date: dt.date) -> None:
        path = table.path(date, prefix)
        _write_from_staging(
            df.sparkSession,
            schema,
            staging.root + path.removeprefix(table.root),
            path,
            file_format,
        )
        _write_success_marker(table, path)

    run_jobs_concurrently(
        table.lake.spark,
        publish_partition,
        observation.get["dates"],
        _MAX_CONCURRENT_DATES,
    )
    staging.remove(staging.root)
    return sorted(observation.get["dates"])


def _build_partitioned_writer(
    df: DataFrame,
    snapshot_date: Column,
    data_columns: list[str],
    prefix: str,
    file_format: FileFormat,
) -> DataFrameWriter:
    """Build a writer for ``data_columns``, partitioned by the year, month and day of ``snapshot_date``."""
    parts = date_parts(snapshot_date, prefix)
    output_df = df.select(
        *map(column, data_columns),
        *(value.alias(name) for name, value in parts.items()),
    )
    return file_format.writer(output_df).partitionBy(*parts)


def _new_staging_path(table: LakeTable) -> str:
    return f"{table.root}/{STAGING_PREFIX}{uuid.uuid4().hex}"


def _write_to_staging(writer: DataFrameWriter, table: LakeTable) -> OwnedFolder:
    """Write the full input to a staging folder that readers ignore. Remove the folder on failure."""
    folder = table.lake.storage.claim(_new_staging_path(table))
    try:
        writer.save(folder.root, mode="append")
    except BaseException:
        folder.remove(folder.root)
        raise
    return folder


def _write_from_staging(
    spark: SparkSession,
    schema: StructType,
    staging_path: str,
    path: str,
    file_format: FileFormat,
    mode: str = "overwrite",
) -> None:
    """Copy staged rows with an unpartitioned write, which all committers support. They stay staged on failure."""
    file_format.writer(
        spark.read.schema(schema).parquet(as_literal_glob(staging_path))
    ).save(path, mode=mode)


def _write_new_folder(
    writer: DataFrameWriter, observation: Observation, table: LakeTable, path: str
) -> None:
    """Create a snapshot folder with an unpartitioned write, which takes a third less time than a partitioned one.

    The folder is staged and then renamed into place. Object stores rename by copying, so there it is written
    directly to ``path`` and readers ignore it until it has a success marker.
    """
    storage, published = table.lake.storage, False
    folder = storage.claim(
        path if storage.renames_by_copying else _new_staging_path(table)
    )
    try:
        writer.save(folder.root, mode="append")
        if observation.get["rows"]:
            folder.publish(path)
            published = True
    finally:
        if not published:
            folder.remove(folder.root)


def _write_success_marker(table: LakeTable, path: str) -> None:
    marker = f"{path}/{SUCCESS_MARKER}"
    if not table.lake.storage.exists(marker):
        table.lake.storage.write_text(marker)


def _require_not_streamed(table: LakeTable) -> None:
    if table.is_streamed:
        raise ValueError(
            f"{table.root} is written by a stream, whose log would not know other files"
        )


def _require_same_partition_prefix(snapshot: Snapshot, prefix: str) -> None:
    if snapshot.prefix != prefix:
        raise SchemaConflictError(
            f"{snapshot.path} dates from before the table had a date-named column and cannot be rewritten"
        )


def _require_same_columns(snapshot: Snapshot, df: DataFrame) -> None:
    stored_types = {
        field.name: field.dataType.simpleString() for field in snapshot.schema
    }
    if stored_types != dict(df.dtypes):
        raise SchemaConflictError(
            f"rows appended to {snapshot.path} must have its columns and types"
        )
