"""Current-state tables with one row per record ever seen. Soft deletes keep deleted records recoverable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.functions.times import date_literal
from varve.lake.keyed import VERSION_COLUMN, KeyedTable
from varve.operators.latest import Record, get_latest_rows


def get_last_known_records(history: DataFrame, record: Record) -> DataFrame:
    """Return each record's latest version and attributes, with its ``first_seen`` and ``last_seen`` dates."""
    snapshot_date = F.col("snapshot_date")
    observations = history.select(
        *record.key_columns,
        column(record.version),
        *record.attribute_columns,
        snapshot_date.alias("first_seen"),
        snapshot_date.alias("last_seen"),
    )
    return _merge_observations(observations, record)


def _merge_observations(observations: DataFrame, record: Record) -> DataFrame:
    order_by = ["last_seen", record.version]
    min_first_seen = F.min("first_seen").alias("earliest")
    latest = get_latest_rows(observations, record.keys, order_by, min_first_seen)
    return latest.withColumn("first_seen", F.col("earliest")).drop("earliest")


class CurrentState:
    """A current-state table updated from full snapshots, in date order.

    Deletes can be inferred from a full snapshot, so ``is_deleted`` is stored with each row.
    """

    def __init__(self, spark: SparkSession, root: str, record: Record):
        self._record = record
        self._table = KeyedTable(spark, root)

    def seed(self, history: DataFrame) -> None:
        """Initialize the table from the snapshots already in the lake."""
        last_known = get_last_known_records(history, self._record).drop(
            self._record.version
        )
        latest_date = history.agg(F.max("snapshot_date")).scalar()
        self._table.replace(
            last_known.withColumn("is_deleted", F.col("last_seen") < latest_date)
        )

    def merge(
        self, snapshot: DataFrame, snapshot_date: dt.date, *, allow_older: bool = False
    ) -> None:
        """Idempotently apply inserts, updates and soft deletes from a ``snapshot`` with one row per key.

        A snapshot older than the latest stored date would overwrite newer values, so it is rejected unless
        ``allow_older`` is set.
        """
        if (
            not allow_older
            and not self.read()
            .filter(F.col("last_seen") > date_literal(snapshot_date))
            .isEmpty()
        ):
            raise ValueError(
                f"the table already holds values from after {snapshot_date}"
            )
        record = self._record
        incoming = snapshot.select(
            *record.key_columns, F.struct(*record.attribute_columns).alias("incoming")
        )
        new = F.col("incoming")
        is_present = F.col("incoming").isNotNull()
        merged = (
            self.read()
            .join(incoming, list(record.keys), "full")
            .select(
                *record.key_columns,
                *(
                    F.when(is_present, new[name]).otherwise(column(name)).alias(name)
                    for name in record.attributes
                ),
                F.coalesce("first_seen", date_literal(snapshot_date)).alias(
                    "first_seen"
                ),
                F.when(is_present, date_literal(snapshot_date))
                .otherwise(F.col("last_seen"))
                .alias("last_seen"),
                (~is_present).alias("is_deleted"),
            )
        )
        self._table.replace(merged)

    def read(self) -> DataFrame:
        return self._table.read()


class LastKnownValues:
    """A current-state table updated from partial snapshots, which may arrive out of order or more than once.

    Deletes cannot be inferred from a partial snapshot. ``is_deleted`` is therefore computed at read time from
    the latest date seen so far, and an upsert writes only one row per incoming key.
    """

    def __init__(self, spark: SparkSession, root: str, record: Record):
        self._record = record
        self._table = KeyedTable(
            spark, root, lambda df: _merge_observations(df.drop(VERSION_COLUMN), record)
        )

    def upsert(self, history: DataFrame) -> None:
        self._table.upsert(get_last_known_records(history, self._record))

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        last_known = self._table.read()
        return last_known.withColumn(
            "is_deleted",
            F.col("last_seen") < last_known.agg(F.max("last_seen")).scalar(),
        )
