"""Previous, next and as-of lookups on a table's snapshot dates."""

from __future__ import annotations

import bisect
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.runtime.sessions import create_literal_table

_DAY_COL = "_varve_day"


@dataclass(frozen=True)
class Timeline:
    """Snapshot dates in ascending order.

    There is at most one per calendar day regardless of table size, so the dates are safe to collect and
    broadcast. Previous-snapshot and as-of lookups therefore need neither a range join nor a shuffle of
    the rows.
    """

    dates: tuple[dt.date, ...]

    @classmethod
    def of(cls, history: DataFrame) -> Timeline:
        dates = history.select("snapshot_date").distinct().collect()
        return cls(tuple(sorted(row.snapshot_date for row in dates)))

    def as_of(self, as_of_date: dt.date = dt.date.max) -> dt.date | None:
        """Return the latest snapshot date on or before ``as_of_date``, or the latest overall by default."""
        index = bisect.bisect_right(self.dates, as_of_date)
        return self.dates[index - 1] if index else None

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Add the ``previous_date`` and ``next_date`` of each row's ``snapshot_date``."""
        return df.join(F.broadcast(self._steps(df.sparkSession)), "snapshot_date")

    def with_date_as_of(
        self, df: DataFrame, as_of_date: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the latest snapshot date on or before each row's ``as_of_date``, or null if none."""
        start = F.col("snapshot_date")
        end = F.date_sub("next_date", 1)
        date_lookup = self._steps(df.sparkSession).select(
            F.explode(F.sequence(start, F.coalesce(end, start))).alias(_DAY_COL),
            start.alias(output_col),
        )
        latest_date = F.lit(self.as_of()).cast("date")
        clamped = df.withColumn(
            _DAY_COL,
            F.when(as_of_date > latest_date, latest_date).otherwise(as_of_date),
        )
        return clamped.join(F.broadcast(date_lookup), _DAY_COL, "left").drop(_DAY_COL)

    def _steps(self, spark: SparkSession) -> DataFrame:
        adjacent_dates = zip(self.dates, (None, *self.dates), (*self.dates[1:], None))
        return create_literal_table(
            spark,
            adjacent_dates,
            "snapshot_date date, previous_date date, next_date date",
        )
