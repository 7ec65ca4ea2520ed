"""Data quality checks and deduplication for snapshot histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.lake.layout import LakeTable
from varve.lake.writer import write_history
from varve.operators.latest import Record, get_latest_rows
from varve.operators.timeline import Timeline
from varve.runtime.workspace import Workspace

STALE_VERSION = "stale_version"
EXACT_COPY = "exact_copy"
_COPIES = "_varve_copies"
_NEWEST = "_varve_newest"


def deduplicate(
    history: DataFrame,
    record: Record,
    clean_table: LakeTable,
    quarantine_table: LakeTable,
) -> DataFrame:
    """Write one row per record and snapshot to ``clean_table``, and the removed rows to ``quarantine_table``.

    Rows with the same key, snapshot and version are treated as exact duplicates. Each quarantined row has a
    ``reason`` and a ``removed_rows`` count, so it is stored once however many times it was loaded. Returns
    ``stored_rows`` per snapshot, broken down into ``kept_rows``, ``stale_versions`` and ``exact_copies``.
    """
    snapshot_keys = [*record.keys, "snapshot_date"]
    version_keys = [*snapshot_keys, record.version]
    version_counts = get_latest_rows(
        history, version_keys, [], F.count("*").alias(_COPIES)
    )
    latest_versions = history.groupBy(*map(column, snapshot_keys)).agg(
        F.max(column(record.version)).alias(record.version), F.lit(True).alias(_NEWEST)
    )
    # Both sides are unique on the join key, and the wide side is already partitioned by it.
    flagged = Workspace(history.sparkSession).store(
        version_counts.join(latest_versions, version_keys, "left")
    )

    original_columns = [column(name) for name in history.columns]
    is_latest = F.isnotnull(_NEWEST)
    removed_count = F.col(_COPIES) - is_latest.cast("int")
    reason = F.when(is_latest, EXACT_COPY).otherwise(STALE_VERSION)
    quarantined = flagged.filter(removed_count > 0).select(
        *original_columns, reason.alias("reason"), removed_count.alias("removed_rows")
    )
    write_history(quarantined, quarantine_table, rebalance=True)
    write_history(
        flagged.filter(is_latest).select(*original_columns), clean_table, rebalance=True
    )
    return flagged.groupBy("snapshot_date").agg(
        F.sum(_COPIES).alias("stored_rows"),
        F.count_if(is_latest).alias("kept_rows"),
        F.sum(F.when(is_latest, 0).otherwise(removed_count)).alias("stale_versions"),
        F.sum(F.when(is_latest, removed_count).otherwise(0)).alias("exact_copies"),
    )


def profile_columns(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and exact distinct counts, and min and max values as strings, per snapshot and column.

    A single scan counts every (snapshot, column, value), with partial aggregation before the shuffle. Columns
    of the same type are unpivoted into one value column, so values keep their native ordering and shuffled
    rows do not widen with the table.
    """
    types = {name: history.schema[name].dataType for name in columns}
    value_fields = {
        dtype: f"value_{position}"
        for position, dtype in enumerate(dict.fromkeys(types.values()))
    }

    def to_struct(position: int, name: str) -> Column:
        values = {
            field: F.lit(None).cast(dtype) for dtype, field in value_fields.items()
        } | {value_fields[types[name]]: column(name)}
        return F.struct(
            F.lit(position).alias("position"),
            *(value.alias(field) for field, value in values.items()),
        )

    def aggregate_as_string(agg_func) -> Column:
        return F.coalesce(
            *(agg_func(field).cast("string") for field in value_fields.values())
        )

    is_not_null = F.greatest(
        F.lit(False), *(F.col(field).isNotNull() for field in value_fields.values())
    )
    return (
        history.select(
            "snapshot_date",
            F.inline(F.array(*(to_struct(*entry) for entry in enumerate(columns)))),
        )
        .groupBy("snapshot_date", "position", *value_fields.values())
        .count()
        .groupBy(
            "snapshot_date",
            F.get(F.lit(list(columns)), "position").alias("column_name"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_not_null, 0).otherwise(F.col("count"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
        )
    )


def count_unchanged_rows(history: DataFrame) -> DataFrame:
    """Count the rows in each snapshot that match an identical row in the previous snapshot, one to one.

    Whole rows are compared, so no key is needed. ``is_identical`` is true if no rows were added or removed,
    which may indicate that a stale replica was copied. Each row is counted under both its own snapshot date and
    the next, so one aggregation compares all snapshots and combines duplicates before the shuffle.
    """
    timeline = Timeline.of(history)
    data_columns = [column(name) for name in history.columns if name != "snapshot_date"]
    current_count = "_varve_now"
    previous_count = "_varve_before"
    stacked_counts = F.stack(
        F.lit(2), "snapshot_date", F.lit(1), F.lit(0), "next_date", F.lit(0), F.lit(1)
    )
    totals = (
        timeline.with_neighbours(history)
        .select(
            *data_columns,
            stacked_counts.alias("snapshot_date", current_count, previous_count),
        )
        .filter(F.isnotnull("snapshot_date"))
        .groupBy("snapshot_date", *data_columns)
        .agg(
            F.sum(current_count).alias(current_count),
            F.sum(previous_count).alias(previous_count),
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum(current_count).alias("row_count"),
            F.sum(F.least(current_count, previous_count)).alias("carried_rows"),
            F.bool_and(F.col(current_count) == F.col(previous_count)).alias(
                "is_identical"
            ),
        )
    )
    return timeline.with_neighbours(totals).select(
        "snapshot_date", "previous_date", *totals.columns[1:]
    )
