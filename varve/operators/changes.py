"""Change data capture from full snapshots.

Attributes are compared with exact, null-safe equality. A new version number alone does not count as a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import date_literal
from varve.operators.latest import Record
from varve.operators.timeline import Timeline

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def diff(before: DataFrame, after: DataFrame, record: Record) -> DataFrame:
    """Return the records that differ between two DataFrames, each with one row per key.

    ``change_type`` classifies the change. For updates, ``changed_columns`` lists the attributes, comma-separated.
    """
    attributes = F.struct(*record.attribute_columns)
    joined = before.select(*record.key_columns, attributes.alias("before")).join(
        after.select(*record.key_columns, attributes.alias("after")),
        list(record.keys),
        "full",
    )
    old, new = F.col("before"), F.col("after")
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in record.attributes),
    )
    change_type = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(changed_columns != "", UPDATED)
    )
    return joined.select(
        *record.key_columns,
        change_type.alias("change_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    ).filter(F.col("change_type").isNotNull())


def diff_since_last_snapshot(
    history: DataFrame, current: DataFrame, record: Record
) -> DataFrame:
    """Return the ``diff`` from the latest snapshot to the ``current`` source rows, skipping older snapshots."""
    latest_snapshot = history.filter(
        F.col("snapshot_date") == date_literal(Timeline.of(history).as_of())
    )
    return diff(record.once_per_snapshot(latest_snapshot), current, record)


def build_change_feed(history: DataFrame, record: Record) -> DataFrame:
    """Return one row per record and snapshot in which it was inserted, updated or deleted.

    Rows carry the new attribute values, or the last known values for a delete. Replaying them in date order
    rebuilds every snapshot. Instead of joining snapshots to each other, a single window per record, with at
    most one row per snapshot, detects both changes and gaps.
    """
    record_window = Window.partitionBy(*record.key_columns).orderBy("snapshot_date")
    snapshot_date = F.col("snapshot_date")
    attributes = F.col("attributes")
    states = record.once_per_snapshot(history).select(
        *record.key_columns,
        snapshot_date,
        F.struct(*record.attribute_columns).alias("attributes"),
    )
    compared = states.withColumns(
        {
            "seen_before": F.lag(snapshot_date).over(record_window),
            "seen_after": F.lead(snapshot_date).over(record_window),
            "is_changed": attributes != F.lag(attributes).over(record_window),
        }
    )

    was_present = F.col("seen_before") == F.col("previous_date")
    change = F.when(was_present, F.when(F.col("is_changed"), UPDATED)).otherwise(
        INSERTED
    )
    next_change = F.when(~F.col("seen_after").eqNullSafe(F.col("next_date")), DELETED)
    events = F.stack(F.lit(2), snapshot_date, change, "next_date", next_change).alias(
        "snapshot_date", "change_type"
    )
    return (
        Timeline.of(history)
        .with_neighbours(compared)
        .select(
            *record.key_columns,
            events,
            *(attributes[name].alias(name) for name in record.attributes),
        )
        .filter(F.isnotnull("change_type"))
    )


def versions(history: DataFrame, record: Record) -> DataFrame:
    """Build an SCD Type 2 table with one row per contiguous period in which a record was unchanged.

    ``valid_to`` is exclusive, and null for a version still current in the latest snapshot. Each change closes
    the previous version, so this only adds a window to the change feed and needs no extra shuffle.
    """
    record_window = Window.partitionBy(*record.key_columns).orderBy("snapshot_date")
    return (
        build_change_feed(history, record)
        .withColumn("valid_to", F.lead("snapshot_date").over(record_window))
        .filter(F.col("change_type") != DELETED)
        .select(
            *record.key_columns,
            F.row_number().over(record_window).alias("version_no"),
            F.col("snapshot_date").alias("valid_from"),
            "valid_to",
            *record.attribute_columns,
        )
    )
