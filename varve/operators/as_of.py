"""As-of (point-in-time) joins between tables with different snapshot dates.

Snapshots are always selected per table, not per record. A record missing from the selected snapshot is treated as
absent, even if it exists in an earlier or later one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.functions.times import date_literal
from varve.operators.latest import Record
from varve.operators.skew import salted_lookup
from varve.operators.timeline import Timeline
from varve.runtime.sessions import create_literal_table


def join_attributes_as_of(
    df: DataFrame, as_of_date: Column, history: DataFrame, record: Record
) -> DataFrame:
    """Join the record's attributes as of ``as_of_date`` onto ``df``, which must contain the record's keys.

    Adds ``snapshot_date``, whether the record was ``found`` in that snapshot, and the attributes. Resolving the date
    first makes this an equi-join, and hot keys are kept out of its shuffle.
    """
    with_snapshot_date = Timeline.of(history).with_date_as_of(
        df, as_of_date, "snapshot_date"
    )
    lookup = record.once_per_snapshot(history).withColumn("found", F.lit(True))
    return salted_lookup(
        with_snapshot_date, lookup, [*record.keys, "snapshot_date"]
    ).select(
        *map(column, df.columns),
        "snapshot_date",
        F.col("found").isNotNull().alias("found"),
        *record.attribute_columns,
    )


def aggregate_as_of(
    as_of_dates: Sequence[dt.date],
    facts: DataFrame,
    fact: Record,
    dimensions: DataFrame,
    dimension: Record,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the ``record_count`` and summed ``measures`` of facts by dimension attributes for each of ``as_of_dates``.

    Both histories are resolved as of each date (``facts_date``, ``dimensions_date``), and only those snapshots
    are read. The fact's attributes must include the dimension's keys; unmatched facts are grouped under nulls.
    Facts are pre-aggregated by key, so a hot key contributes a single row to the join.
    """
    fact_timeline = Timeline.of(facts)
    dimension_timeline = Timeline.of(dimensions)
    resolved_dates = [
        (day, fact_timeline.as_of(day), dimension_timeline.as_of(day))
        for day in sorted(set(as_of_dates))
    ]
    date_mapping = create_literal_table(
        facts.sparkSession,
        resolved_dates,
        "as_of date, facts_date date, dimensions_date date",
    )

    def select_snapshots(
        history: DataFrame, record: Record, timeline: Timeline, date_col: str
    ) -> DataFrame:
        dates = [
            date_literal(date)
            for date in sorted({*map(timeline.as_of, as_of_dates)} - {None})
        ]
        snapshots = history.filter(F.col("snapshot_date").isin(dates))
        return record.once_per_snapshot(snapshots).withColumnRenamed(
            "snapshot_date", date_col
        )

    all_measures = {"record_count": F.lit(1), **measures}
    fact_totals = (
        select_snapshots(facts, fact, fact_timeline, "facts_date")
        .groupBy("facts_date", *dimension.key_columns)
        .agg(*(F.sum(value).alias(name) for name, value in all_measures.items()))
        .join(F.broadcast(date_mapping), "facts_date")
    )
    dimension_snapshots = select_snapshots(
        dimensions, dimension, dimension_timeline, "dimensions_date"
    )
    return (
        fact_totals.join(
            dimension_snapshots, ["dimensions_date", *dimension.keys], "left"
        )
        .groupBy("as_of", *dimension.attribute_columns, "facts_date", "dimensions_date")
        .agg(*(F.sum(column(name)).alias(name) for name in all_measures))
    )


def find_orphaned_references(
    children: DataFrame, child: Record, parents: DataFrame, parent: Record
) -> DataFrame:
    """Return the ``record_count`` of children with a missing parent, per child snapshot and parent key.

    Each child snapshot is checked against ``parents_date``, the latest parent snapshot on or before it.
    ``reason`` is the first that applies: there is ``no_snapshot``, the parent was ``removed`` earlier, it
    ``arrives_later``, or it is ``unknown``. Null foreign keys are not treated as orphans.
    """
    references = (
        child.only(*parent.keys)
        .once_per_snapshot(children)
        .groupBy("snapshot_date", *parent.key_columns)
        .agg(F.count("*").alias("record_count"))
    )
    for key in parent.key_columns:
        references = references.filter(key.isNotNull())
    dates_by_parent = parents.groupBy(*parent.key_columns).agg(
        F.collect_set("snapshot_date").alias("held_on")
    )
    parents_date = F.col("parents_date")
    present_dates = F.col("held_on")
    reason = (
        F.when(parents_date.isNull(), "no_snapshot")
        .when(present_dates.isNull(), "unknown")
        .when(F.array_min(present_dates) < parents_date, "removed")
        .otherwise("arrives_later")
    )
    return (
        Timeline.of(parents)
        .with_date_as_of(references, F.col("snapshot_date"), "parents_date")
        .join(dates_by_parent, list(parent.keys), "left")
        .filter(~F.array_contains(present_dates, parents_date).eqNullSafe(True))
        .select(
            "snapshot_date",
            *parent.key_columns,
            parents_date,
            "record_count",
            reason.alias("reason"),
        )
    )
