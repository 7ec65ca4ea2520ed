"""Named queries for planning the next ingestion run across all source databases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from varve.plans import dependencies, forecasts, lanes, splits
from varve.runtime.workspace import Workspace
from varve.sources.catalog import filter_by_schema, get_populated_objects
from varve.sources.files import read_exported_table, read_exported_tables

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = dt.date(2026, 1, 19)


def table_load_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's depth in the foreign key graph, so referencing tables can be ingested first."""
    return dependencies.compute_load_levels(
        *read_exported_tables(spark, data_dir, "sys_tables", "sys_foreign_keys")
    )


def table_consistency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of related tables that must be ingested together for their snapshots to be consistent."""
    catalog_dfs = read_exported_tables(
        spark, data_dir, "sys_tables", "sys_foreign_keys", "sys_partitions"
    )
    return dependencies.find_consistency_groups(*catalog_dfs)


def ingest_lane_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance each database's non-empty tables across four connections to reduce its run time."""
    tables_df, partitions_df = read_exported_tables(
        spark, data_dir, "sys_tables", "sys_partitions"
    )
    return lanes.assign_lanes(
        get_populated_objects(filter_by_schema(tables_df), partitions_df), lanes=4
    )


def split_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and cardinality per column of the keyless stock ledger, to choose a split column."""
    return splits.estimate_column_cardinalities(
        read_exported_table(spark, data_dir, "stock_moves")
    )


def balanced_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split points that divide the stock ledger into 16 balanced partitions, by movement or by partner."""
    return splits.compute_split_points(
        read_exported_table(spark, data_dir, "stock_moves"),
        ["move_id", "partner_id"],
        16,
    )


def hot_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the stock ledger that would cause partition skew."""
    candidate_cols = ["move_id", "partner_id", "sku", "warehouse_no"]
    return splits.find_frequent_values(
        read_exported_table(spark, data_dir, "stock_moves"), candidate_cols
    )


def ingest_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual durations for attempts in the holdout period."""
    log_df, columns_df = read_exported_tables(
        spark, data_dir, "ingest_log", "info_columns"
    )
    return forecasts.backtest_duration_model(log_df, columns_df, HOLDOUT_START)


def ingest_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each database's next run duration, both sequentially and with its lane plan."""
    log_df, columns_df = read_exported_tables(
        spark, data_dir, "ingest_log", "info_columns"
    )
    return forecasts.forecast_run_durations(
        Workspace(spark).store(ingest_lane_plan(spark, data_dir)), log_df, columns_df
    )


def ingest_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted failure risk with the actual outcome for attempts in the holdout period."""
    log_df, columns_df = read_exported_tables(
        spark, data_dir, "ingest_log", "info_columns"
    )
    return forecasts.predict_failure_risks(log_df, columns_df, HOLDOUT_START)


def table_growth_forecast(
    spark: SparkSession, data_dir: str, forecast_date: dt.date = dt.date(2026, 6, 1)
) -> DataFrame:
    """Forecast each table's row count on ``forecast_date``, a quarter ahead by default."""
    return forecasts.forecast_row_counts(
        read_exported_table(spark, data_dir, "ingest_log"), forecast_date
    )
