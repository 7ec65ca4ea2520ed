"""A merge-on-read Parquet table whose upsert cost depends only on the batch size."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.names import column
from varve.functions.types import merge_schemas
from varve.runtime.sessions import proleptic_writer
from varve.runtime.storage import OwnedFolder, Storage, as_literal_glob

# Exposes each row's version to the ``combine`` function. Later versions have higher numbers.
VERSION_COLUMN = "_varve_version"

_VERSION_FOLDER_PREFIX = "version="
_COMMIT_FILE = "_commit.json"


class KeyedTable:
    """A table stored as batches, which ``combine`` merges into the current rows at read time.

    ``combine`` must give the same result if part of its input is already combined or duplicated. Each change is
    written to a new ``version=N`` folder, followed by a small commit file listing the active versions. A job that
    fails at any point leaves the table unchanged, even on object stores. Concurrent writers are not supported.

    Versions written by this instance are deleted one commit after being superseded, so in-flight reads can
    finish. Versions from earlier runs are retained; ``superseded`` lists them for external cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._storage = Storage(spark, root)
        self._combine = combine
        self._own_versions: dict[int, OwnedFolder] = {}

    def read(self) -> DataFrame:
        """Return the current rows. Immediately after compaction this is a plain scan."""
        latest = self._latest_commit()
        if latest is None:
            raise FileNotFoundError(
                f"nothing has been committed to {self._storage.root}"
            )
        folders = [
            as_literal_glob(self._folder(version)) for version in latest.versions
        ]
        df = self._spark.read.schema(
            StructType(list(latest.schema)).add(VERSION_COLUMN, "long")
        ).parquet(*folders)
        return (df if latest.is_combined else self._combine(df)).select(
            *map(column, latest.schema.names)
        )

    def upsert(self, changes: DataFrame) -> None:
        """Append a batch of changes without reading or rewriting existing rows. It may add or widen columns.

        The first call creates the table, even if the batch is empty.
        """
        latest = self._latest_commit() or _Commit([], changes.schema, False)
        schema = merge_schemas([latest.schema, changes.schema])
        self._seal(
            _Commit([*latest.versions, self._write(changes)], schema, False), latest
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which is treated as already combined."""
        latest = self._latest_commit()
        self._seal(_Commit([self._write(df)], df.schema, True), latest)

    def compact(self) -> None:
        """Compact all batches into one version so reads can skip the merge. This rewrites the entire table."""
        if (latest := self._latest_commit()) and not latest.is_combined:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the version folders that new reads no longer need."""
        latest = self._latest_commit()
        older_versions = [
            version
            for version in self._versions()
            if latest and version < latest.versions[-1]
        ]
        return [
            self._folder(version)
            for version in older_versions
            if version not in latest.versions
        ]

    def _write(self, df: DataFrame) -> int:
        version = max(self._versions(), default=0) + 1
        self._own_versions[version] = self._storage.claim(self._folder(version))
        versioned_df = df.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))
        proleptic_writer(versioned_df).mode("append").parquet(self._folder(version))
        return version

    def _seal(self, commit: _Commit, previous: _Commit | None) -> None:
        version = commit.versions[-1]
        path = f"{self._folder(version)}/{_COMMIT_FILE}"
        record = commit._asdict() | {"schema": commit.schema.toNullable().jsonValue()}
        self._storage.write_text(f"{path}.draft", json.dumps(record))
        self._own_versions[version].move(f"{path}.draft", path)

        for expired_version in self._own_versions.keys() - {
            *commit.versions,
            *(previous.versions if previous else ()),
        }:
            self._own_versions.pop(expired_version).remove(
                self._folder(expired_version)
            )

    def _latest_commit(self) -> _Commit | None:
        for version in reversed(self._versions()):
            if self._storage.exists(path := f"{self._folder(version)}/{_COMMIT_FILE}"):
                record = json.loads(self._storage.read_text(path))
                return _Commit(
                    **record | {"schema": StructType.fromJson(record["schema"])}
                )
        return None

    def _versions(self) -> list[int]:
        names = self._storage.names(self._storage.root)
        return sorted(
            int(name.removeprefix(_VERSION_FOLDER_PREFIX))
            for name in names
            if name.startswith(_VERSION_FOLDER_PREFIX)
        )

    def _folder(self, version: int) -> str:
        return f"{self._storage.root}/{_VERSION_FOLDER_PREFIX}{version}"


class _Commit(NamedTuple):
    versions: list[int]
    schema: StructType
    is_combined: bool
