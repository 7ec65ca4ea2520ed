"""Snapshot partition layout: ``<root>/<layer>/<database>/<table>/year=YYYY/month=MM/day=DD/``."""

from __future__ import annotations

import datetime as dt
import fnmatch
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from varve.runtime.storage import (
    ParquetFooter,
    Storage,
    as_literal_glob,
    run_requests_concurrently,
)

RAW_LAYER = "bronze"
DATE_PARTS = ("year", "month", "day")
DATA_FILE_GLOB = "part-*.parquet"
SUCCESS_MARKER = "_SUCCESS"

# Prepended to partition column names that would otherwise shadow a table's own year, month or day column.
COLLISION_PREFIX = "snapshot_"

# Footer properties in which Spark records a file's schema and its use of the hybrid calendar.
SCHEMA_PROPERTY = "org.apache.spark.sql.parquet.row.metadata"
_LEGACY_PROPERTY = "org.apache.spark.legacyDateTime"

# Spark includes the write job's ID in the name of every file the job produces.
_WRITE_ID_PATTERN = re.compile(r"/part-[0-9]+-([0-9a-f-]{36})[^/]*\Z")


def validate_folder_name(name: str) -> str:
    """Require ``name`` to be a single path segment, to prevent path traversal."""
    if name in ("", ".", "..") or "/" in name or "\\" in name:
        raise ValueError(f"{name!r} cannot name a lake folder")
    return name


def date_part_names(prefix: str = "") -> list[str]:
    return [prefix + part for part in DATE_PARTS]


class Lake:
    """One layer of a lake under ``root``, which may be any Hadoop-compatible URI.

    Object stores are detected by URI scheme; set ``object_store`` to treat any other storage as one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layer: str = RAW_LAYER,
        *,
        object_store: bool = False,
    ):
        if not root:
            raise ValueError("a lake needs a root")
        self.spark = spark
        self.storage = Storage(spark, root)
        self.storage.renames_by_copying |= object_store
        self.root = self.storage.root
        self.layer = validate_folder_name(layer)

    def table(
        self, database: str, name: str, expected_schema: StructType | None = None
    ) -> LakeTable:
        """Return a table handle. With ``expected_schema``, the table reads as empty until it has a snapshot."""
        return LakeTable(
            self,
            validate_folder_name(database),
            validate_folder_name(name),
            expected_schema,
        )

    def tables(self, database: str) -> list[LakeTable]:
        names = self.storage.names(
            f"{self.root}/{self.layer}/{validate_folder_name(database)}"
        )
        return [LakeTable(self, database, name) for name in names]


@dataclass(frozen=True)
class LakeTable:
    """The snapshot history of one source table. It has at most one partition per day, so listing is cheap."""

    lake: Lake
    database: str
    name: str
    expected_schema: StructType | None = None

    @property
    def root(self) -> str:
        return f"{self.lake.root}/{self.lake.layer}/{self.database}/{self.name}"

    @property
    def is_streamed(self) -> bool:
        """Whether a streaming file sink owns the table. If so, its log, not the listing, defines the valid files."""
        return self.lake.storage.exists(f"{self.root}/_spark_metadata")

    def path(self, date: dt.date, prefix: str = "") -> str:
        parts = zip(
            date_part_names(prefix),
            (f"{date.year:04}", f"{date.month:02}", f"{date.day:02}"),
        )
        return "/".join([self.root, *(f"{name}={value}" for name, value in parts)])

    def snapshots(
        self, start_date: dt.date | None = None, end_date: dt.date | None = None
    ) -> list[Snapshot]:
        """List the snapshots from ``start_date`` to ``end_date`` inclusive, oldest first.

        A snapshot is a valid date partition containing a data file. On object stores, where files become
        visible one at a time, it must also have a success marker.
        """
        partitions = self._dated_folders(
            start_date or dt.date.min, end_date or dt.date.max
        )
        return list(
            filter(
                None, run_requests_concurrently(self._snapshot_in, sorted(partitions))
            )
        )

    def snapshot_as_of(self, as_of_date: dt.date | None = None) -> Snapshot | None:
        """Return the latest snapshot on or before ``as_of_date``, or the latest overall by default."""
        partitions = self._dated_folders(dt.date.min, as_of_date or dt.date.max)
        return next(
            filter(None, map(self._snapshot_in, sorted(partitions, reverse=True))), None
        )

    def folder_dates(self) -> list[dt.date]:
        """List all partition dates, including those without a valid snapshot."""
        return sorted(date for date, _ in self._dated_folders(dt.date.min, dt.date.max))

    def unfinished_folders(self) -> list[str]:
        """List the non-empty partition folders that have no valid snapshot."""
        partitions = sorted(self._dated_folders(dt.date.min, dt.date.max))
        snapshots = run_requests_concurrently(self._snapshot_in, partitions)
        paths = [
            self.path(*partition)
            for partition, snapshot in zip(partitions, snapshots)
            if not snapshot
        ]
        return [path for path in paths if self.lake.storage.usage(path).bytes]

    def folder_prefix(self, columns: Iterable[str]) -> str:
        """Return a partition prefix that avoids collisions with ``columns``. An existing prefix is never dropped."""
        column_names = {name.lower() for name in columns}
        prefix = max((prefix for prefix, _ in self._years()), key=len, default="")
        while column_names.intersection(date_part_names(prefix)):
            prefix += COLLISION_PREFIX
        return prefix

    def _years(self) -> Iterator[tuple[str, int]]:
        for name in self.lake.storage.names(self.root):
            if match := re.fullmatch(
                f"((?:{COLLISION_PREFIX})*)year=([0-9]{{4}})", name
            ):
                yield match[1], int(match[2])

    def _numbered(self, folder: str, partition_column: str) -> Iterator[int]:
        for name in self.lake.storage.names(folder):
            if match := re.fullmatch(f"{partition_column}=([0-9]{{2}})", name):
                yield int(match[1])

    def _dated_folders(
        self, start_date: dt.date, end_date: dt.date
    ) -> Iterator[tuple[dt.date, str]]:
        for prefix, year in self._years():
            year_folder = f"{self.root}/{prefix}year={year:04}"
            for month in self._numbered(year_folder, f"{prefix}month"):
                if (
                    not (start_date.year, start_date.month)
                    <= (year, month)
                    <= (end_date.year, end_date.month)
                ):
                    continue
                for day in self._numbered(
                    f"{year_folder}/{prefix}month={month:02}", f"{prefix}day"
                ):
                    date = _date_or_none(year, month, day)
                    if date and start_date <= date <= end_date:
                        yield date, prefix

    def _snapshot_in(self, partition: tuple[dt.date, str]) -> Snapshot | None:
        sample_file = next(
            _list_data_files(self.lake.storage, self.path(*partition)), None
        )
        if sample_file is None:
            return None
        snapshot = Snapshot(self, *partition, sample_file)
        needs_marker = self.lake.storage.renames_by_copying and not self.is_streamed
        return None if needs_marker and not snapshot.is_marked else snapshot


@dataclass(frozen=True)
class Snapshot:
    """A stored copy of a table for one date."""

    table: LakeTable
    date: dt.date
    prefix: str
    sample_file: str

    @property
    def path(self) -> str:
        return self.table.path(self.date, self.prefix)

    @property
    def is_marked(self) -> bool:
        return self.table.lake.storage.exists(f"{self.path}/{SUCCESS_MARKER}")

    @cached_property
    def schema(self) -> StructType:
        """The merged schema of the data files, excluding the date partition columns.

        Files from a single write share a schema. Otherwise Spark merges all footers on the cluster and fails
        on type conflicts. For a streamed table, the merge covers the committed files of every date.
        """
        reader = self.table.lake.spark.read.option("mergeSchema", True)
        if self.table.is_streamed:
            schema = (
                reader.parquet(self.table.root)
                .drop(*date_part_names(self.prefix))
                .schema
            )
        elif self._is_one_write() and (
            schema_json := self._footer.get(SCHEMA_PROPERTY)
        ):
            schema = StructType.fromJson(json.loads(schema_json))
        else:
            schema = reader.parquet(
                *map(
                    as_literal_glob,
                    _list_data_files(self.table.lake.storage, self.path),
                )
            ).schema
        return StructType(
            [StructField(field.name, field.dataType) for field in schema.toNullable()]
        )

    @property
    def codec(self) -> str | None:
        """The compression codec. Falls back to other files, since Spark may write a zero-row file with no codec."""
        storage = self.table.lake.storage
        codecs = (
            storage.footer(file).codec for file in _list_data_files(storage, self.path)
        )
        return self._footer.codec or next(filter(None, codecs), None)

    @property
    def uses_legacy_calendar(self) -> bool:
        return self._footer.get(_LEGACY_PROPERTY) is not None

    def _is_one_write(self) -> bool:
        count = self.table.lake.storage.count
        id_match = _WRITE_ID_PATTERN.search(self.sample_file)
        return bool(id_match) and count(
            self.path, f"part-*-{id_match[1]}*.parquet"
        ) == count(self.path, DATA_FILE_GLOB)

    @cached_property
    def _footer(self) -> ParquetFooter:
        return self.table.lake.storage.footer(self.sample_file)


def _list_data_files(storage: Storage, folder: str) -> Iterator[str]:
    return (
        f"{folder}/{name}"
        for name in storage.filled_files(folder)
        if fnmatch.fnmatchcase(name, DATA_FILE_GLOB)
    )


def _date_or_none(year: int, month: int, day: int) -> dt.date | None:
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None
