"""Incremental loads for append-only tables that are too large for a weekly full load."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from varve.functions.names import column
from varve.lake.layout import LakeTable, Snapshot
from varve.lake.reader import read_history, read_snapshots
from varve.lake.writer import FileFormat, WriteResult, write_snapshot
from varve.runtime.sessions import create_literal_table


@dataclass(frozen=True)
class IncrementalCopy:
    """Load each source row into ``table`` exactly once, with one increment per run date.

    ``cursor_column`` must never be null, and the source must not insert a row at or below a value that a run
    has already seen. The cursor is saved under ``_cursors/`` in the lake, but the stored rows are the source of
    truth: a cursor that is missing, or that refers to replaced files, is recomputed from them. A run that is
    interrupted at any point can therefore be safely retried or abandoned.
    """

    table: LakeTable
    cursor_column: str
    compression: str = FileFormat.compression

    def run(self, source_df: DataFrame, run_date: dt.date) -> WriteResult | None:
        write_result = self.write_rows(source_df, run_date)
        self.save_cursor(run_date)
        return write_result

    def write_rows(self, source_df: DataFrame, run_date: dt.date) -> WriteResult | None:
        """Write the rows above the cursor from earlier dates. The filter uses a literal for predicate pushdown."""
        latest = self.table.snapshot_as_of()
        if latest and latest.date > run_date:
            raise ValueError(
                f"a run for {run_date} would repeat rows that are stored under {latest.date}"
            )
        cursor = self.cursor(run_date - dt.timedelta(days=1))
        if cursor is not None:
            cursor_type = source_df.schema[self.cursor_column].dataType
            source_df = source_df.filter(
                column(self.cursor_column) > F.lit(cursor).cast(cursor_type)
            )
        return write_snapshot(
            source_df, self.table, run_date, FileFormat(self.compression)
        )

    def save_cursor(self, run_date: dt.date) -> None:
        for increment in self.table.snapshots(run_date, run_date):
            record = {
                "data_file": increment.sample_file,
                "cursor": self._greatest_stored(increment),
            }
            self.table.lake.storage.write_text(
                self._cursor_path(run_date), json.dumps(record), overwrite=True
            )

    def cursor(self, as_of_date: dt.date | None = None) -> str | None:
        """Return the maximum cursor value stored on or before ``as_of_date`` as a string, or ``None`` if empty."""
        increment = self.table.snapshot_as_of(as_of_date)
        return increment and (
            self._saved_cursor(increment) or self._greatest_stored(increment)
        )

    def summary(self, run_dates: Sequence[dt.date], event_column: str) -> DataFrame:
        """Return ``row_count``, ``back_dated_rows`` and ``cursor_after`` for each run date.

        A row is back-dated (late-arriving) if its ``event_column`` is at or below the run's starting cursor. A
        cursor on that column would have missed it, and it changes the figures for earlier periods.
        """
        history_df = read_history(self.table, date_column="run_date")
        cursor_type = history_df.schema[self.cursor_column].dataType
        cursors = [
            (day, self.cursor(day - dt.timedelta(days=1)), self.cursor(day))
            for day in run_dates
        ]
        runs_df = create_literal_table(
            history_df.sparkSession,
            cursors,
            "run_date date, cursor_before string, cursor_after string",
        )
        is_back_dated = column(event_column) <= F.col("cursor_before").cast(cursor_type)
        counts_df = (
            history_df.join(F.broadcast(runs_df), "run_date")
            .groupBy("run_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_back_dated).alias("back_dated_rows"),
            )
        )
        summary_df = runs_df.join(counts_df, "run_date", "left").fillna(0)
        return summary_df.select(
            *counts_df.columns, F.col("cursor_after").cast(cursor_type)
        )

    def _saved_cursor(self, increment: Snapshot) -> str | None:
        storage = self.table.lake.storage
        path = self._cursor_path(increment.date)
        try:
            record = (
                json.loads(storage.read_text(path)) if storage.exists(path) else None
            )
        except json.JSONDecodeError:
            return None
        return (
            record["cursor"] if record and storage.exists(record["data_file"]) else None
        )

    def _greatest_stored(self, increment: Snapshot) -> str:
        max_cursor = F.max(column(self.cursor_column))
        return (
            read_snapshots(self.table, [increment])
            .agg(self._as_text(max_cursor, increment))
            .first()[0]
        )

    def _as_text(self, value: Column, increment: Snapshot) -> Column:
        """Serialize a cursor value. Timestamps keep their UTC offset so they parse the same in any time zone."""
        if isinstance(increment.schema[self.cursor_column].dataType, TimestampType):
            return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        return value.cast("string")

    def _cursor_path(self, run_date: dt.date) -> str:
        lake = self.table.lake
        return f"{lake.root}/_cursors/{lake.layer}/{self.table.database}/{self.table.name}/{run_date}.json"
