"""Named queries that replay an exported table through a streaming job and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve import erp
from varve.functions.totals import exact_sum
from varve.lake.paths import classify_files
from varve.operators.current import LastKnownValues
from varve.runtime.workspace import Workspace
from varve.sources.files import read_exported_table
from varve.streaming.landing import write_daily_partitions
from varve.streaming.replay import replay
from varve.streaming.state import (
    HourlyLoad,
    PartitionRegister,
    TableHealth,
    upsert_each_batch,
)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable's last known values, from snapshots that arrive split across batches and out of order."""
    state = LastKnownValues(
        spark, Workspace(spark).path("receivables"), erp.RECEIVABLE_RECORD
    )
    history = read_exported_table(spark, data_dir, "receivable_history")
    replay(
        history, lambda stream: upsert_each_batch(stream, state.upsert, state.compact)
    )
    return state.read()


def stream_partition_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot partitions that are complete according to file notifications."""
    register = PartitionRegister(spark, Workspace(spark).path("register"))
    replay(
        read_exported_table(spark, data_dir, "lake_files"),
        lambda stream: register.follow(classify_files(stream)),
    )
    return register.read()


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt, failure and row counts per database and hour, from a log with at-least-once delivery."""
    load = HourlyLoad(spark, Workspace(spark).path("load"))
    replay(read_exported_table(spark, data_dir, "ingest_log"), load.follow)
    return load.read()


def stream_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest status and consecutive failure count, for alerting."""
    health = TableHealth(spark, Workspace(spark).path("health"))
    replay(read_exported_table(spark, data_dir, "ingest_log"), health.follow)
    return health.read()
