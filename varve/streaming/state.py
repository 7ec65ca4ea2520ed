"""Tables maintained by streaming queries. Each is up to date after every micro-batch, and replays are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.functions.times import truncate_to_hour
from varve.functions.totals import sum_or_zero
from varve.ingest.runlog import ATTEMPT_ORDER, FAILED, WRITTEN
from varve.lake.keyed import VERSION_COLUMN, KeyedTable
from varve.lake.paths import SNAPSHOT_KEYS, TABLE
from varve.operators.latest import get_latest_rows
from varve.operators.skew import with_key_aggregates
from varve.reports.attempts import has_status
from varve.reports.listing import summarize_snapshot_folders
from varve.runtime.sessions import bind_to_session, create_literal_table, clone_session

# State never expires without a watermark, so use RocksDB to store it on executor disks instead of the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_each_batch(
    stream_df: DataFrame,
    upsert: Callable[[DataFrame], None],
    compact: Callable[[], None] | None = None,
    compact_every: int = 200,
) -> DataStreamWriter:
    """Return a stream writer that calls ``upsert`` on each micro-batch.

    An empty batch is upserted immediately so that the table exists for readers. A running stream is the
    table's only writer, so it also calls ``compact``, if given, every ``compact_every`` batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(batch_df)
        if compact and (batch_id + 1) % compact_every == 0:
            compact()

    upsert(create_literal_table(stream_df.sparkSession, [], stream_df.schema))
    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


class _StreamingAggregateTable:
    """Base class for tables that persist the result of a streaming aggregation.

    Spark keeps the aggregates in its state store and emits those updated by each micro-batch. They are
    cumulative totals rather than deltas, so upserting them is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self._table = KeyedTable(
            spark,
            root,
            lambda totals_df: get_latest_rows(totals_df, keys, [VERSION_COLUMN]),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        self._table.compact()

    def _follow(self, totals_df: DataFrame) -> DataStreamWriter:
        rocksdb_backed_df = bind_to_session(
            totals_df, clone_session(totals_df.sparkSession, _ROCKSDB_STATE_CONF)
        )
        return upsert_each_batch(rocksdb_backed_df, self._table.upsert, self.compact)


class PartitionRegister(_StreamingAggregateTable):
    """Tracks complete snapshot folders: those with data files and a commit marker, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SNAPSHOT_KEYS)

    def follow(self, files_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts complete snapshot folders.

        ``files_df`` is a stream of file notifications as returned by ``classify_files``, one row per file.
        """
        complete_df = summarize_snapshot_folders(files_df).filter(
            (F.col("file_count") > 0) & F.isnotnull("committed_at")
        )
        return self._follow(
            complete_df.select(
                *SNAPSHOT_KEYS, "committed_at", "file_count", "byte_count"
            )
        )


class HourlyLoad(_StreamingAggregateTable):
    """Tracks attempts, failures, rows written and busy time per database and clock hour."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["database_name", "hour_start"])

    def follow(self, log_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that deduplicates attempts and upserts hourly totals.

        Duplicates can arrive arbitrarily late, so every attempt ID is retained in the state store.
        """
        totals_df = (
            log_df.select(
                "attempt_id",
                "database_name",
                "started_at",
                "status",
                "row_count",
                "duration_ms",
            )
            .dropDuplicates(["attempt_id"])
            .groupBy(
                "database_name",
                truncate_to_hour(F.col("started_at")).alias("hour_start"),
            )
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(has_status(FAILED)).alias("failures"),
                sum_or_zero(F.when(has_status(WRITTEN), F.col("row_count"))).alias(
                    "rows_written"
                ),
                sum_or_zero("duration_ms").alias("busy_ms"),
            )
        )
        return self._follow(totals_df)


class TableHealth:
    """Tracks each table's latest status and consecutive failures, ordered by start time rather than arrival time.

    A late-arriving success can split a failure streak at any point, so a counter alone is not enough. The
    state holds each table's latest non-failed attempt plus one row for each subsequent failure.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, _drop_recovered_failures)

    def follow(self, log_df: DataFrame) -> DataStreamWriter:
        return upsert_each_batch(log_df, self.upsert, self.compact)

    def upsert(self, log_df: DataFrame) -> None:
        last_written = F.when(has_status(WRITTEN), F.col("snapshot_date")).alias(
            "last_written"
        )
        self._table.upsert(
            _collapse_non_failures(
                log_df.select(*TABLE, *ATTEMPT_ORDER, "status", last_written)
            )
        )

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        failure_streak = F.count_if(has_status(FAILED))
        return (
            self._table.read()
            .groupBy(*TABLE)
            .agg(
                F.when(failure_streak > 0, FAILED)
                .otherwise(F.max("status"))
                .alias("last_status"),
                F.max("last_written").alias("last_written"),
                failure_streak.alias("failure_streak"),
                F.min(F.when(has_status(FAILED), F.col("started_at"))).alias(
                    "failing_since"
                ),
            )
        )


def _collapse_non_failures(attempts: DataFrame) -> DataFrame:
    """Collapse each table's non-failed attempts into a single row, keeping one row per failed attempt."""
    keyed_df = attempts.withColumn(
        "failure_id", F.when(has_status(FAILED), F.col("attempt_id"))
    )
    latest_df = get_latest_rows(
        keyed_df,
        [*TABLE, "failure_id"],
        ATTEMPT_ORDER,
        F.max("last_written").alias("ever_written"),
    )
    return latest_df.select(
        *TABLE, *ATTEMPT_ORDER, "status", F.col("ever_written").alias("last_written")
    )


def _drop_recovered_failures(attempts: DataFrame) -> DataFrame:
    """Collapse non-failed attempts and drop failures that precede each table's latest non-failed attempt."""
    sort_key = F.struct(*ATTEMPT_ORDER)
    recovery_key = F.max(F.when(~has_status(FAILED), sort_key)).alias("recovery")
    with_recovery_df = with_key_aggregates(
        _collapse_non_failures(attempts), TABLE, [recovery_key]
    )
    return with_recovery_df.filter(
        F.isnull("recovery") | (sort_key >= F.col("recovery"))
    ).drop("recovery")
