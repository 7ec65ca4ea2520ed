"""Reports on the lake's file listing. ``files_df`` is the output of ``varve.lake.paths.classify_files``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.lake.paths import COMMIT_MARKER, DATA, SNAPSHOT_KEYS, TABLE
from varve.lake.upkeep import retention_decisions


def summarize_snapshot_folders(
    files_df: DataFrame, small_file_bytes: int = 2**20
) -> DataFrame:
    """Compute ``file_count``, ``byte_count`` and ``small_files`` over the data files in each well-formed folder.

    ``marker_path`` and its timestamp, ``committed_at``, are null without a commit marker. Supports streaming input.
    """
    is_data = F.col("kind") == DATA
    return (
        files_df.filter(F.col("kind").isin(DATA, COMMIT_MARKER))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.max(F.when(~is_data, F.col("modified_at"))).alias("committed_at"),
            F.max(F.when(~is_data, F.col("file_path"))).alias("marker_path"),
            F.count_if(is_data).alias("file_count"),
            F.sum(F.when(is_data, F.col("size_bytes")).otherwise(0)).alias(
                "byte_count"
            ),
            F.count_if(is_data & (F.col("size_bytes") < small_file_bytes)).alias(
                "small_files"
            ),
        )
    )


def get_stored_snapshots(files_df: DataFrame) -> DataFrame:
    """Return the folders from ``summarize_snapshot_folders`` that contain data files."""
    return summarize_snapshot_folders(files_df).filter(F.col("file_count") > 0)


def find_unexpected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that would cause failed or incorrect reads, each with a ``reason``. Nothing is deleted."""
    unexpected_df = files_df.filter(~F.col("kind").isin(DATA, COMMIT_MARKER))
    return unexpected_df.select(
        "file_path", "size_bytes", F.col("kind").alias("reason")
    )


def summarize_storage_growth(files_df: DataFrame) -> DataFrame:
    """Count snapshots, files and bytes per database and month, with cumulative bytes. A null database means all."""
    snapshots_df = get_stored_snapshots(files_df).withColumn(
        "month_start", F.trunc("snapshot_date", "month")
    )
    group_keys = ["database_name", "month_start"]
    totals_df = snapshots_df.groupingSets(
        [group_keys, ["month_start"]], *group_keys
    ).agg(
        F.count("*").alias("snapshot_count"),
        *(
            F.sum(name).alias(name)
            for name in ("file_count", "byte_count", "small_files")
        ),
    )
    database_window = Window.partitionBy("database_name").orderBy("month_start")
    return totals_df.withColumn(
        "bytes_to_date", F.sum("byte_count").over(database_window)
    )


def find_expired_snapshots(files_df: DataFrame, keep_recent: int = 8) -> DataFrame:
    """Return the ``folder`` and size of each snapshot expired by the retention policy, for storage lifecycle tools.

    Only committed snapshots are considered, so a partial write is never retained instead of a complete snapshot.
    """
    committed_df = get_stored_snapshots(files_df).filter(F.isnotnull("committed_at"))
    expired_df = retention_decisions(committed_df, keep_recent).filter(
        F.col("decision") == "removed"
    )
    folder = F.concat(F.substring_index("marker_path", "/", 6), F.lit("/"))
    return expired_df.select(
        *SNAPSHOT_KEYS, folder.alias("folder"), "file_count", "byte_count"
    )


def find_fragmented_snapshots(
    files_df: DataFrame, target_file_bytes: int = 128 * 2**20
) -> DataFrame:
    """Find compaction candidates: snapshots with at least twice the ``files_needed`` at the target file size."""
    files_needed = F.ceil(F.col("byte_count") / target_file_bytes).alias("files_needed")
    snapshots_df = get_stored_snapshots(files_df).select(
        *SNAPSHOT_KEYS, "file_count", "byte_count", files_needed
    )
    return snapshots_df.filter(F.col("file_count") >= 2 * F.col("files_needed"))


def summarize_restore_points(files_df: DataFrame) -> DataFrame:
    """Summarize the snapshots a point-in-time restore would use for each database and snapshot date.

    ``fresh_tables`` counts tables with a snapshot on that date, ``carried_tables`` counts those with only an earlier
    one, and ``oldest_date`` is the date of the oldest snapshot used. To avoid a cross join of tables and dates,
    each date is first aggregated to its counts and the day its last snapshot is superseded. This leaves one row
    per database and date, regardless of the number of tables.
    """
    snapshot_date = F.col("snapshot_date")
    sentinel_date = F.date_add(F.lit(dt.date.max), 1)
    table_window = Window.partitionBy(*TABLE).orderBy(snapshot_date)
    dates_df = (
        get_stored_snapshots(files_df)
        .select(
            "database_name",
            snapshot_date,
            F.lag(snapshot_date).over(table_window).isNull().alias("is_first"),
            F.coalesce(F.lead(snapshot_date).over(table_window), sentinel_date).alias(
                "until"
            ),
        )
        .groupBy("database_name", snapshot_date)
        .agg(
            F.count("*").alias("fresh_tables"),
            F.count_if("is_first").alias("new_tables"),
            F.max("until").alias("until"),
        )
    )

    # A date becomes the oldest in use once all earlier dates are superseded, provided it is still in use itself.
    database_window = Window.partitionBy("database_name").orderBy(snapshot_date)
    prior_valid_until = F.max("until").over(
        database_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dates_df = dates_df.withColumns(
        {
            "carried_tables": F.sum("new_tables").over(database_window)
            - F.col("fresh_tables"),
            "oldest_from": F.coalesce(prior_valid_until, snapshot_date),
        }
    )
    new_oldest_date = F.when(F.col("until") > F.col("oldest_from"), snapshot_date)
    snapshot_and_transition_rows = F.stack(
        F.lit(2),
        *(snapshot_date, "fresh_tables", "carried_tables", F.lit(None)),
        *("oldest_from", F.lit(None), F.lit(None), new_oldest_date),
    )
    columns = ["snapshot_date", "fresh_tables", "carried_tables", "oldest_date"]
    return (
        dates_df.select("database_name", snapshot_and_transition_rows.alias(*columns))
        .withColumn("oldest_date", F.max("oldest_date").over(database_window))
        .filter(F.col("fresh_tables").isNotNull())
    )
