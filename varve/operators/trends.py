"""Aggregate metrics and their trends across snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.functions.sketches import distinct_sketch
from varve.operators.latest import Record
from varve.operators.timeline import Timeline


def aggregate_by_snapshot(
    history: DataFrame,
    record: Record,
    groups: Mapping[str, Column],
    aggregates: Mapping[str, Column],
    changes: Mapping[str, str],
) -> DataFrame:
    """Compute ``aggregates`` per snapshot and group over deduplicated records.

    ``changes`` maps each output column to the aggregate whose delta from the table's previous snapshot it holds.
    A group missing from the previous snapshot is treated as 0. Deltas are null for the first snapshot.
    """
    totals = (
        record.once_per_snapshot(history)
        .groupBy("snapshot_date", *(expr.alias(name) for name, expr in groups.items()))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    group_window = Window.partitionBy(*map(column, groups)).orderBy("snapshot_date")
    was_present = F.lag("snapshot_date").over(group_window) == F.col("previous_date")

    def compute_delta(total: Column) -> Column:
        delta = F.when(was_present, total - F.lag(total).over(group_window)).otherwise(
            total
        )
        return F.when(F.col("previous_date").isNotNull(), delta)

    deltas = [
        compute_delta(column(total)).alias(name) for name, total in changes.items()
    ]
    return (
        Timeline.of(history)
        .with_neighbours(totals)
        .select(*map(column, totals.columns), *deltas)
    )


def build_distinct_sketches(
    history: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return each snapshot's ``row_count`` and a HyperLogLog sketch of each column, under that column's name.

    Distinct counts are not additive across full snapshots, but sketches can be merged. Store these few kilobytes
    when a snapshot is written so that ``rolling_distinct_count`` never has to rescan it.
    """
    sketches = [distinct_sketch(column(name)).alias(name) for name in columns]
    summaries = history.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"), *sketches
    )
    return summaries.select(F.lit(table_name).alias("table_name"), "*")


def rolling_distinct_count(sketch_col: str, days: int | None = None) -> Column:
    """Estimate the distinct count over the trailing ``days`` ending at each snapshot, or cumulatively by default.

    Use on the output of ``build_distinct_sketches``.
    """
    window = (
        Window.partitionBy("table_name")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(
            Window.unboundedPreceding if days is None else 1 - days, Window.currentRow
        )
    )
    return F.hll_sketch_estimate(F.hll_union_agg(column(sketch_col)).over(window))
