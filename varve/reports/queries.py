"""Named queries over the run log, lake file listing and stored schemas of all source databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve import erp
from varve.lake.paths import classify_files
from varve.reports import drift, listing, runs
from varve.sources.catalog import (
    filter_by_schema,
    get_populated_objects,
    map_column_types,
)
from varve.sources.files import read_exported_table, read_exported_tables


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, row count, throughput and Parquet size of each written snapshot."""
    return runs.compute_snapshot_metrics(
        read_exported_table(spark, data_dir, "ingest_log"),
        _read_lake_files(spark, data_dir),
    )


def ingest_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the written, skipped and failed tables in each run."""
    return runs.summarize_runs(read_exported_table(spark, data_dir, "ingest_log"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed attempts by database and known cause."""
    return runs.summarize_failures_by_cause(
        read_exported_table(spark, data_dir, "ingest_log")
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion duration percentiles per database and overall, for setting timeouts and alerts."""
    return runs.compute_duration_percentiles(
        read_exported_table(spark, data_dir, "ingest_log")
    )


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose row count is less than half or more than double the table's recent median."""
    return runs.detect_row_count_anomalies(
        read_exported_table(spark, data_dir, "ingest_log")
    )


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and row count difference of the latest snapshot for each non-empty source table."""
    tables_df, partitions_df, log_df = read_exported_tables(
        spark, data_dir, "sys_tables", "sys_partitions", "ingest_log"
    )
    return runs.compute_freshness(
        get_populated_objects(filter_by_schema(tables_df), partitions_df),
        log_df,
        erp.RUN_DATE,
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly snapshots missing from the lake, with the latest logged status of each."""
    log_df = read_exported_table(spark, data_dir, "ingest_log")
    files_df = _read_lake_files(spark, data_dir)
    return runs.find_missing_weeks(
        log_df, files_df, erp.FIRST_RUN_DATE, erp.LAST_RUN_DATE
    )


def lake_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log with the lake to find lost, unlogged and uncommitted snapshots."""
    return runs.reconcile(
        read_exported_table(spark, data_dir, "ingest_log"),
        _read_lake_files(spark, data_dir),
    )


def database_restore_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a database can be fully restored from each date's snapshots or would need older ones."""
    return listing.summarize_restore_points(_read_lake_files(spark, data_dir))


def lake_storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly storage growth per database and overall."""
    return listing.summarize_storage_growth(_read_lake_files(spark, data_dir))


def lake_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that do not conform to the lake's layout."""
    return listing.find_unexpected_files(_read_lake_files(spark, data_dir))


def lake_expired_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot folders expired by the retention policy across all tables, with their sizes."""
    return listing.find_expired_snapshots(_read_lake_files(spark, data_dir))


def lake_fragmented_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are candidates for compaction across all tables."""
    return listing.find_fragmented_snapshots(_read_lake_files(spark, data_dir))


def pending_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that the next run will add, drop or retype."""
    columns_df, schemas_df = read_exported_tables(
        spark, data_dir, "info_columns", "snapshot_schemas"
    )
    return drift.detect_pending_changes(map_column_types(columns_df), schemas_df)


def schema_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive snapshots of each table."""
    return drift.detect_schema_drift(
        read_exported_table(spark, data_dir, "snapshot_schemas")
    )


def catalog_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each table's snapshot schemas for catalog registration, flagging columns with conflicting types."""
    return drift.merge_schemas(read_exported_table(spark, data_dir, "snapshot_schemas"))


def _read_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_files(read_exported_table(spark, data_dir, "lake_files"))
