"""Schema drift detection and schema merging across snapshots.

The input has one row per table and snapshot date. ``stored_columns`` is an array of (``column_name``,
``stored_type``) structs, or null if the snapshot was unreadable. Incomplete entries are ignored. Column names
match case-insensitively (ASCII), as in Spark, and the first occurrence of a duplicate name is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.names import ascii_lower
from varve.functions.types import TIMESTAMP_NTZ_SOURCE_TYPES, widest_type_name
from varve.lake.paths import SNAPSHOT_KEYS, TABLE


def detect_schema_drift(schemas_df: DataFrame) -> DataFrame:
    """Return the columns ``added``, ``dropped`` or ``retyped`` since each table's previous readable snapshot.

    Schemas rarely change, so whole arrays are compared first and only those that differ are exploded.
    """
    table_window = Window.partitionBy(*TABLE).orderBy("snapshot_date")
    changed_df = (
        _filter_readable_schemas(schemas_df)
        .select(
            *SNAPSHOT_KEYS,
            F.lag("snapshot_date").over(table_window).alias("previous_date"),
            F.lag("stored_columns").over(table_window).alias("before"),
            F.col("stored_columns").alias("after"),
        )
        .filter(F.col("before") != F.col("after"))
    )
    return _diff_columns(changed_df).select(
        *SNAPSHOT_KEYS,
        "column_name",
        "previous_date",
        "change_type",
        "old_type",
        "new_type",
    )


def merge_schemas(schemas_df: DataFrame) -> DataFrame:
    """Return the ``merged_type`` compatible with all snapshots for each table and column, or null on a conflict.

    Snapshots with identical schemas are aggregated before the column arrays are exploded.
    """
    schema_versions_df = (
        _filter_readable_schemas(schemas_df)
        .groupBy(*TABLE, "stored_columns")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
        )
        .withColumn(
            "table_snapshots", F.sum("snapshots").over(Window.partitionBy(*TABLE))
        )
        .withColumn("entries", _complete_entries(F.col("stored_columns")))
    )
    distinct_types = F.collect_set(_lookup_column_type("entries"))
    return (
        schema_versions_df.withColumn(
            "column_name", F.explode(F.array_distinct("entries.name"))
        )
        .groupBy(*TABLE, "column_name")
        .agg(
            widest_type_name(distinct_types).alias("merged_type"),
            F.size(distinct_types).alias("type_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (F.sum("snapshots") == F.max("table_snapshots")).alias("in_all_snapshots"),
        )
    )


def detect_pending_changes(
    source_columns_df: DataFrame, schemas_df: DataFrame, calendar: str = "legacy"
) -> DataFrame:
    """Return the columns the next run will add, drop or retype, so downstream consumers can be warned in advance.

    Compares each ``lake_type`` in ``source_columns_df`` with the table's latest readable snapshot, dated
    ``last_snapshot``. Tables missing from either side are excluded. Types that Spark cannot map will fail
    ingestion and are reported as ``unmapped``. ``calendar`` is the next run's calendar mode: proleptic preserves
    timezone-naive timestamps as ``timestamp_ntz``, while legacy stores them as instants.
    """
    is_timestamp_ntz = F.lit(calendar == "proleptic") & F.col("data_type").isin(
        *TIMESTAMP_NTZ_SOURCE_TYPES
    )
    pending_type = F.when(is_timestamp_ntz, "timestamp_ntz").otherwise(
        F.coalesce("lake_type", F.lit("unmapped"))
    )
    entry = F.struct("ordinal", "column_name", pending_type.alias("stored_type"))
    pending_schemas_df = source_columns_df.groupBy(*TABLE).agg(
        F.sort_array(F.collect_list(entry)).alias("after")
    )
    latest_schemas_df = (
        _filter_readable_schemas(schemas_df)
        .groupBy(*TABLE)
        .agg(
            F.max("snapshot_date").alias("last_snapshot"),
            F.max_by("stored_columns", "snapshot_date").alias("before"),
        )
    )
    return _diff_columns(latest_schemas_df.join(pending_schemas_df, TABLE))


def _diff_columns(schema_pairs_df: DataFrame) -> DataFrame:
    """Explode the ``before`` and ``after`` arrays into one row per changed column."""
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return (
        schema_pairs_df.withColumns(
            {side: _complete_entries(F.col(side)) for side in ("before", "after")}
        )
        .withColumn(
            "column_name", F.explode(F.array_union("before.name", "after.name"))
        )
        .withColumns(
            {
                "old_type": _lookup_column_type("before"),
                "new_type": _lookup_column_type("after"),
            }
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            *schema_pairs_df.drop("before", "after").columns,
            "column_name",
            change_type.alias("change_type"),
            old_type,
            new_type,
        )
    )


def _filter_readable_schemas(schemas_df: DataFrame) -> DataFrame:
    return schemas_df.filter(F.col("stored_columns").isNotNull())


def _complete_entries(stored_columns: Column) -> Column:
    valid_entries = F.filter(
        stored_columns,
        lambda entry: entry.column_name.isNotNull() & entry.stored_type.isNotNull(),
    )
    return F.transform(
        valid_entries,
        lambda entry: F.struct(
            ascii_lower(entry.column_name).alias("name"),
            entry.stored_type.alias("type"),
        ),
    )


def _lookup_column_type(entries_col: str) -> Column:
    """Return the type of the first entry matching the row's ``column_name``, or null if there is no match."""
    position = F.array_position(f"{entries_col}.name", F.col("column_name"))
    return F.get(entries_col, position.cast("int") - 1)["type"]
