"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column

_ROW_COL = "_varve_row"


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, with any extra ``aggregates`` appended.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    The remaining columns break ties, which keeps the result deterministic across task retries.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*map(column, [*order_by, *tiebreakers]))).alias(
        _ROW_COL
    )
    aggregated = df.groupBy(*map(column, keys)).agg(latest_row, *aggregates)
    original_columns = [
        column(name) if name in keys else F.col(_ROW_COL)[name].alias(name)
        for name in df.columns
    ]
    return aggregated.select(
        *original_columns, *map(column, aggregated.columns[len(keys) + 1 :])
    )


@dataclass(frozen=True)
class Record:
    """The columns used to identify a table's records and track their changes.

    ``keys`` identify a record and are never null. ``attributes`` are the columns compared for change detection.
    A snapshot may contain duplicates of a record, from an appended rerun or an update during the read; the row
    with the highest ``version`` takes precedence.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    version: str = "row_version"

    @property
    def key_columns(self) -> list[Column]:
        return [column(name) for name in self.keys]

    @property
    def attribute_columns(self) -> list[Column]:
        return [column(name) for name in self.attributes]

    def only(self, *attributes: str) -> Record:
        """Return a copy restricted to ``attributes``, so that the other attribute columns are pruned from reads."""
        return Record(self.keys, attributes, self.version)

    def once_per_snapshot(self, history: DataFrame) -> DataFrame:
        """Deduplicate to one row per record and snapshot, keeping the keys, ``snapshot_date`` and attributes."""
        if not self.attributes:
            return history.select(*self.key_columns, "snapshot_date").distinct()
        df = history.select(
            *self.key_columns,
            "snapshot_date",
            column(self.version),
            *self.attribute_columns,
        )
        return get_latest_rows(df, [*self.keys, "snapshot_date"], [self.version]).drop(
            self.version
        )
