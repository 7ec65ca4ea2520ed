"""Named queries that write exported tables to a new lake and compute their results from the stored data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve import erp
from varve.functions.times import date_literal, format_utc_timestamp
from varve.functions.totals import exact_sum
from varve.lake.erasure import erase
from varve.lake.inventory import list_files, read_snapshot_schemas
from varve.lake.layout import DATE_PARTS, Lake, LakeTable
from varve.lake.paths import SNAPSHOT_KEYS, date_parts, folder_of_file, snapshot_folder
from varve.lake.reader import (
    resolve_history_schema,
    read_as_of,
    read_history,
    read_raw_epoch_days,
)
from varve.lake.writer import FileFormat, write_history, write_snapshot
from varve.operators.timeline import Timeline
from varve.runtime.sessions import run_jobs_concurrently, create_literal_table
from varve.runtime.workspace import Workspace
from varve.sources.files import read_exported_table


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stock ledger through the lake, adding each row's snapshot date and folder."""
    moves = read_exported_table(spark, data_dir, "stock_moves")
    table = erp.create_lake_table(moves, "stock_moves")
    write_snapshot(moves, table, erp.RUN_DATE)
    stored_df = read_history(table, file_column="file")
    return stored_df.withColumn("folder", folder_of_file(F.col("file.file_path"))).drop(
        "file"
    )


def snapshot_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-padded date parts and folder of every snapshot in the run log."""
    date = F.col("snapshot_date")
    snapshots = (
        read_exported_table(spark, data_dir, "ingest_log")
        .select("database_name", "table_name", date)
        .distinct()
    )
    folder = snapshot_folder(F.col("database_name"), F.col("table_name"), date)
    return snapshots.withColumns({**date_parts(date), "folder": folder})


def legacy_calendar_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip partner dates and timestamps through the hybrid calendar, adding the raw stored epoch days."""
    partners = read_exported_table(spark, data_dir, "partners")
    legacy_format = FileFormat(calendar="legacy")
    table = erp.create_lake_table(legacy_format.as_stored(partners), "partners")
    write_snapshot(partners, table, erp.RUN_DATE, legacy_format)
    return (
        read_as_of(table)
        .join(
            read_raw_epoch_days(table, erp.RUN_DATE, "founded_on", keys=["partner_id"]),
            "partner_id",
        )
        .select(
            "partner_id",
            F.col("founded_on").cast("string"),
            format_utc_timestamp(F.col("last_contact_at")).alias("last_contact_at"),
            "stored_day",
        )
    )


def snapshot_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock ledger with three compression settings and report the codec, totals and size of each."""
    moves = read_exported_table(spark, data_dir, "stock_moves")
    formats = {
        "default": FileFormat(),
        "zstd": FileFormat("zstd"),
        "gzip": FileFormat("gzip"),
    }

    def measure_compression(setting: str) -> DataFrame:
        table = erp.create_lake_table(moves, "stock_moves")
        write_result = write_snapshot(moves, table, erp.RUN_DATE, formats[setting])
        return read_as_of(table).agg(
            F.lit(setting).alias("setting"),
            F.lit(write_result and table.snapshot_as_of().codec)
            .cast("string")
            .alias("codec"),
            F.count("*").alias("row_count"),
            F.count("remark").alias("remark_rows"),
            exact_sum("quantity", 3).alias("quantity_total"),
            F.lit(write_result.byte_count if write_result else 0)
            .cast("bigint")
            .alias("byte_count"),
        )

    return reduce(
        DataFrame.union,
        run_jobs_concurrently(spark, measure_compression, formats, len(formats)),
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two tables, rerun the backfill, and report row and distinct key counts per partition."""
    lake = erp.create_scratch_lake(spark)
    sources = {
        "receivables": ("receivable_history", erp.RECEIVABLE_RECORD),
        "partners": ("partner_history", erp.PARTNER_RECORD),
    }

    def backfill_table(name: str) -> DataFrame:
        export_name, record_spec = sources[name]
        history = read_exported_table(spark, data_dir, export_name)
        table = erp.write_history_table(history, name, lake)
        write_history(history, table)
        return (
            read_history(table, file_column="file")
            .groupBy(
                "snapshot_date", folder_of_file(F.col("file.file_path")).alias("folder")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(*record_spec.keys).alias("distinct_ids"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )

    return reduce(
        DataFrame.union,
        run_jobs_concurrently(spark, backfill_table, sources, len(sources)),
    )


def history_date_filter(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2025, 12, 15),
    end_date: dt.date = dt.date(2026, 1, 19),
) -> DataFrame:
    """Return the receivables snapshots from ``start_date`` to ``end_date``, reading only those partitions."""
    history = read_exported_table(spark, data_dir, "receivable_history")
    return read_history(
        erp.write_history_table(history, "receivables"), start_date, end_date
    ).select(history.columns)


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    requested_dates: tuple[str, ...] = (
        "2025-09-03",
        "2025-10-15",
        "2025-11-18",
        "latest",
    ),
) -> DataFrame:
    """Return the partners as of each requested date."""
    history = read_exported_table(spark, data_dir, "partner_history")
    table = erp.write_history_table(history, "partners")

    def read_requested_snapshot(requested_date: str) -> DataFrame:
        as_of_date = (
            None
            if requested_date == "latest"
            else dt.date.fromisoformat(requested_date)
        )
        return read_as_of(table, as_of_date).select(
            F.lit(requested_date).alias("request"), *history.columns
        )

    return reduce(DataFrame.union, map(read_requested_snapshot, requested_dates))


def history_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partner history with a merged schema after the latest snapshot adds and widens columns."""
    history = read_exported_table(spark, data_dir, "partner_history")
    table = erp.write_history_table(history, "partners")
    partners = read_exported_table(spark, data_dir, "partners")
    write_snapshot(partners, table, erp.RUN_DATE)
    # An empty source table produces no snapshot, so union with zero rows to keep its columns in the schema.
    merged_df = read_history(table).unionByName(
        partners.limit(0), allowMissingColumns=True
    )
    return merged_df.select(*history.columns, "row_guid", "discount_rate", "notes")


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of every partner snapshot by listing the lake and reading Parquet footers."""
    table = erp.write_history_table(
        read_exported_table(spark, data_dir, "partner_history"), "partners"
    )
    write_snapshot(
        read_exported_table(spark, data_dir, "partners"), table, erp.RUN_DATE
    )
    return read_snapshot_schemas(table.lake, list_files(table.lake)).select(
        *SNAPSHOT_KEYS, F.inline("stored_columns")
    )


def summarize_latest_ledger(ledger: LakeTable) -> DataFrame:
    """Return one row with the latest stock ledger snapshot's date (if any), row count and distinct ID count."""
    return read_as_of(ledger).agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count("*").alias("row_count"),
        F.count_distinct("move_id").alias("distinct_ids"),
    )
