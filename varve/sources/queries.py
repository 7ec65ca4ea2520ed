"""Named queries on source catalogs and tables, for table discovery and pre-ingestion checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve import erp
from varve.sources import audit, catalog
from varve.sources.files import (
    read_exported_catalog,
    read_exported_table,
    read_exported_tables,
)

WAREHOUSE_SUMMARY_SQL = """
    SELECT "warehouse_no", CAST(COUNT(*) AS BIGINT) AS "row_count",
           CAST(COUNT("partner_id") AS BIGINT) AS "partner_rows",
           MIN("move_id") AS "min_move_id", MAX("move_id") AS "max_move_id",
           MAX("recorded_at") AS "last_recorded_at"
    FROM "stock_moves" GROUP BY "warehouse_no"
"""


def populated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty tables in every database, based only on catalog row counts."""
    return catalog.get_populated_table_names(
        *read_exported_tables(spark, data_dir, "sys_tables", "sys_partitions")
    )


def base_partition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heap and clustered index partitions, excluding those of secondary indexes."""
    return catalog.filter_base_partitions(
        read_exported_table(spark, data_dir, "sys_partitions")
    )


def table_partition_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's base partitions, showing how its rows are distributed in the source."""
    return catalog.join_table_partitions(
        *read_exported_tables(spark, data_dir, "sys_tables", "sys_partitions")
    )


def table_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog row count for every table name, including empty tables and those with no estimate."""
    return catalog.row_counts_by_name(
        *read_exported_tables(spark, data_dir, "sys_tables", "sys_partitions")
    )


def populated_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty tables in each schema, showing what a single-schema run would miss."""
    return catalog.get_populated_objects(
        *read_exported_tables(spark, data_dir, "sys_tables", "sys_partitions")
    )


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each served table, for comparison with the catalog estimate."""
    counts = [
        read_exported_table(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in erp.SERVED_TABLES
    ]
    return reduce(DataFrame.union, counts)


def catalog_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column catalog for all tables in the ingested schema."""
    return catalog.filter_by_schema(
        read_exported_table(spark, data_dir, "info_columns")
    )


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested column with its source type and mapped lake type."""
    return catalog.map_column_types(
        read_exported_table(spark, data_dir, "info_columns")
    )


def type_safe_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's select list, which includes all columns and casts variants to text in the source."""
    select_lists = catalog.build_select_lists(
        read_exported_table(spark, data_dir, "info_columns")
    )
    return select_lists.select(
        "database_name", "table_name", "select_list", "column_count", "cast_count"
    )


def ingest_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered tables that would fail, be miscounted or need special handling during ingestion."""
    return catalog.find_preflight_issues(read_exported_catalog(spark, data_dir))


def lossy_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that legacy calendar rebasing or a cast to single-byte text could alter."""
    checks = {
        "partners": [
            ("founded_on", "calendar_gap"),
            ("founded_on", "julian_date"),
            ("last_contact_at", "before_1900"),
        ],
        "stock_moves": [("moved_at", "before_1900")],
        "custom_fields": [
            ("updated_at", "before_1900"),
            ("field_value", "beyond_latin1"),
        ],
    }
    audits = [
        audit.count_values_at_risk(
            read_exported_table(spark, data_dir, name), name, checks[name]
        )
        for name in checks
    ]
    return reduce(DataFrame.union, audits)
