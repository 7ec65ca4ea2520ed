"""Sources for databases exported as a directory of ``<table>.parquet`` files or subdirectories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varve.functions.variants import with_variants_as_text
from varve.runtime.storage import Storage, as_literal_glob, run_requests_concurrently
from varve.sources.base import Source, SourceTable
from varve.sources.catalog import Catalog, discover_tables
from varve.sources.dialects import SQL_SERVER

_SUFFIX = ".parquet"


def read_exported_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(as_literal_glob(f"{folder}/{name}{_SUFFIX}"))


def read_exported_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    return [read_exported_table(spark, folder, name) for name in names]


def read_exported_catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(
        *read_exported_tables(
            spark, folder, "sys_tables", "sys_partitions", "info_columns"
        )
    )


class FileSource(Source):
    """An export without a catalog. Reads ``tables`` (by default, all in ``folder``) using their Parquet schemas."""

    def __init__(self, folder: str, tables: Sequence[str] | None = None):
        self._folder = folder
        self._tables = tables

    def discover(self, spark: SparkSession) -> list[SourceTable]:
        storage = Storage(spark, self._folder)
        names = self._tables
        if names is None:
            if not storage.exists(storage.root):
                raise FileNotFoundError(storage.root)
            names = [
                name.removesuffix(_SUFFIX)
                for name in storage.names(storage.root)
                if name.endswith(_SUFFIX)
            ]

        def describe_table(name: str) -> SourceTable:
            path = f"{storage.root}/{name}{_SUFFIX}"
            return SourceTable(
                name,
                stored_bytes=(
                    storage.usage(path).bytes if storage.exists(path) else None
                ),
            )

        return run_requests_concurrently(describe_table, names)

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        if self._tables is not None and table.name not in self._tables:
            raise LookupError(f"the source does not serve a table named {table.name!r}")
        return read_exported_table(spark, self._folder, table.name)


class CataloguedFileSource(FileSource):
    """A SQL Server export that includes its catalog, which is used for table discovery."""

    def __init__(self, folder: str, database: str, tables: Sequence[str] | None = None):
        super().__init__(folder, tables)
        self._database = database

    def discover(self, spark: SparkSession) -> list[SourceTable]:
        return discover_tables(
            read_exported_catalog(spark, self._folder), self._database
        )

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        variant_cols = {
            name
            for name, dtype in table.column_types.items()
            if dtype in SQL_SERVER.variant_types
        }
        return with_variants_as_text(super().read(spark, table), variant_cols)
