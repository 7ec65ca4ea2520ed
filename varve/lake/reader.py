"""Read snapshots by date.

Partitions are pruned by folder name, so files outside the requested dates are neither listed nor opened. Within a
snapshot, only files matching the data file pattern are read. Spark also picks up matching files in non-hidden
subfolders, which ``varve.reports.listing.find_unexpected_files`` reports.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from varve.functions.names import column
from varve.functions.types import merge_schemas
from varve.lake.layout import DATA_FILE_GLOB, LakeTable, Snapshot, date_part_names
from varve.runtime.sessions import create_literal_table
from varve.runtime.storage import as_literal_glob, run_requests_concurrently

# Source file metadata available for each row: the file's URI and size, and the row's index within it.
_FILE_METADATA_TYPE = "struct<file_path: string, file_size: bigint, row_index: bigint>"


def read_history(
    table: LakeTable,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    *,
    schema: StructType | None = None,
    date_column: str = "snapshot_date",
    file_column: str | None = None,
) -> DataFrame:
    """Read all snapshots from ``start_date`` to ``end_date`` inclusive. See ``read_snapshots``."""
    snapshots = table.snapshots(start_date, end_date)
    return read_snapshots(
        table,
        snapshots,
        schema=schema,
        date_column=date_column,
        file_column=file_column,
    )


def read_as_of(
    table: LakeTable,
    as_of_date: dt.date | None = None,
    *,
    schema: StructType | None = None,
    date_column: str = "snapshot_date",
) -> DataFrame:
    """Read the latest snapshot on or before ``as_of_date``, or the latest overall by default.

    Empty snapshots are never written, so check ``date_column`` before assuming the rows are current.
    """
    snapshot = table.snapshot_as_of(as_of_date)
    return read_snapshots(
        table, [snapshot] if snapshot else [], schema=schema, date_column=date_column
    )


def read_snapshots(
    table: LakeTable,
    snapshots: Sequence[Snapshot],
    *,
    schema: StructType | None = None,
    date_column: str = "snapshot_date",
    file_column: str | None = None,
) -> DataFrame:
    """Read ``snapshots`` into one DataFrame, with each row's snapshot date in ``date_column``.

    By default the schemas are merged: each column takes its widest type and is null for snapshots that
    lack it. Pass ``schema`` to select other columns or resolve a type conflict; values are cast to
    it. ``file_column`` adds a struct with each row's source file metadata.
    """
    stored_schemas = _read_stored_schemas(table, snapshots)
    if schema is None:
        schema = (
            merge_schemas(stored_schemas)
            if snapshots
            else resolve_history_schema(table, [])
        )
    if conflicts := {date_column, file_column} & {
        name.lower() for name in schema.names
    }:
        raise ValueError(
            f"{table.name} has its own column {conflicts.pop()!r}; ask for another name"
        )

    snapshot_groups = defaultdict(list)
    for snapshot, stored_schema in zip(snapshots, stored_schemas):
        snapshot_groups[snapshot.prefix, stored_schema].append(snapshot)
    scans = [
        _scan_snapshots(group, schema, date_column, file_column)
        for group in snapshot_groups.values()
    ]
    if scans:
        return reduce(DataFrame.union, scans)
    empty_df = create_literal_table(table.lake.spark, [], schema).withColumn(
        date_column, F.lit(None).cast("date")
    )
    return (
        empty_df.withColumn(file_column, F.lit(None).cast(_FILE_METADATA_TYPE))
        if file_column
        else empty_df
    )


def resolve_history_schema(
    table: LakeTable, snapshots: Sequence[Snapshot]
) -> StructType:
    """Return the merged schema of ``snapshots``, or the table's latest or expected schema if there are none."""
    if snapshots:
        return merge_schemas(_read_stored_schemas(table, snapshots))
    if latest := table.snapshot_as_of():
        return latest.schema
    if table.expected_schema is None:
        raise FileNotFoundError(f"{table.root} holds no snapshot")
    return table.expected_schema


def read_raw_epoch_days(
    table: LakeTable, snapshot_date: dt.date, column_name: str, keys: Sequence[str]
) -> DataFrame:
    """Read ``keys`` and a date column's raw epoch days, as ``stored_day``, from one snapshot.

    These are the values a reader sees if it does not apply calendar rebasing.
    """
    snapshots = table.snapshots(snapshot_date, snapshot_date)
    stored_schema = resolve_history_schema(table, snapshots)
    raw_schema = StructType([stored_schema[name] for name in keys]).add(
        column_name, "integer"
    )
    folders = [as_literal_glob(snapshot.path) for snapshot in snapshots]
    raw_df = (
        table.lake.spark.read.schema(raw_schema)
        .option("pathGlobFilter", DATA_FILE_GLOB)
        .parquet(*folders)
    )
    return raw_df.withColumnRenamed(column_name, "stored_day")


def _read_stored_schemas(
    table: LakeTable, snapshots: Sequence[Snapshot]
) -> list[StructType]:
    if snapshots and table.is_streamed:
        return [snapshots[0].schema] * len(snapshots)
    return run_requests_concurrently(lambda snapshot: snapshot.schema, snapshots)


def _scan_snapshots(
    snapshots: list[Snapshot],
    schema: StructType,
    date_column: str,
    file_column: str | None,
) -> DataFrame:
    """Read same-schema snapshots in one scan. The date derives from partition columns to allow partition pruning."""
    table = snapshots[0].table
    read_schema = _build_read_schema(snapshots[0].schema, schema)
    names_by_lowercase = {name.lower(): name for name in read_schema.names}

    def conform_column(field: StructField) -> Column:
        name = names_by_lowercase.get(field.name.lower())
        return (
            (F.lit(None) if name is None else column(name))
            .cast(field.dataType)
            .alias(field.name)
        )

    date = F.make_date(*date_part_names(snapshots[0].prefix))
    reader = table.lake.spark.read.schema(read_schema)
    if table.is_streamed:
        # Spark only uses the sink's log of committed files when reading from the table root.
        df = reader.parquet(table.root).filter(
            date.cast("string").isin([str(snapshot.date) for snapshot in snapshots])
        )
    else:
        folders = [as_literal_glob(snapshot.path) for snapshot in snapshots]
        df = reader.options(basePath=table.root, pathGlobFilter=DATA_FILE_GLOB).parquet(
            *folders
        )
    metadata_columns = [date.alias(date_column)]
    if file_column:
        file_metadata = df.metadataColumn("_metadata")
        file_fields = [
            file_metadata[name].alias(name)
            for name in StructType.fromDDL(_FILE_METADATA_TYPE).names
        ]
        metadata_columns.append(F.struct(*file_fields).alias(file_column))
    return df.select(*map(conform_column, schema), *metadata_columns)


def _build_read_schema(
    stored_schema: StructType, target_schema: StructType
) -> StructType:
    """Build a schema that reads TIMESTAMP_NTZ columns as TIMESTAMP where ``target_schema`` requires it.

    The Parquet reader interprets the values as UTC, whereas a cast would use the session time zone.
    """
    timestamp_columns = {
        field.name.lower()
        for field in target_schema
        if isinstance(field.dataType, TimestampType)
    }
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if isinstance(field.dataType, TimestampNTZType)
                and field.name.lower() in timestamp_columns
                else field
            )
            for field in stored_schema
        ]
    )
