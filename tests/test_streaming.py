"""Tests for streaming jobs with a restart after every input batch, late-arriving rows and retried batches."""

from __future__ import annotations

import datetime as dt
import shutil
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import to_multiset, local_path, collect_row_counts
from varve import Record, read_history, write_snapshot
from varve.lake.keyed import KeyedTable
from varve.lake.paths import classify_files
from varve.operators.current import LastKnownValues
from varve.streaming.landing import write_daily_partitions
from varve.streaming.replay import run_available_now, replay
from varve.streaming.state import (
    HourlyLoad,
    PartitionRegister,
    TableHealth,
    upsert_each_batch,
)

DAY = dt.date(2026, 3, 2)
NEXT_DAY = dt.date(2026, 3, 3)
RUN_LOG_SCHEMA = (
    "attempt_id bigint, database_name string, table_name string, snapshot_date date, started_at timestamp_ntz, "
    "status string, row_count bigint, duration_ms bigint"
)


def at(hour: int, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def make_attempt_row(attempt_id: int, hour: int, status: str) -> tuple:
    return attempt_id, "erp", "t", DAY, at(hour), status, 10, None


@pytest.fixture
def deliver(spark, tmp_path, frame):
    """Append rows to the source directory, then resume the job from its checkpoint and process all available data."""

    def run(job, schema: str, *rows: tuple) -> None:
        source_dir = str(tmp_path / "inbox")
        frame(schema, *rows).coalesce(1).write.mode("append").parquet(source_dir)
        run_available_now(
            job(spark.readStream.schema(schema).parquet(source_dir)),
            str(tmp_path / "progress"),
        )

    return run


@pytest.fixture
def deliver_twice(deliver):
    """Like ``deliver``, but fail between writing the batch and committing the checkpoint, then restart the job."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, batch_df):
        original_upsert(table, batch_df)
        if batch_df.count():
            raise OSError("power cut")

    def run(job, schema: str, *rows: tuple) -> None:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            deliver(job, schema, *rows)
        deliver(job, schema)

    return run


def test_landing_appends_late_rows_and_ignores_orphaned_files(spark, lake, deliver):
    table = lake.table("erp", "t")
    schema = "id int, at timestamp_ntz"
    deliver(
        lambda stream_df: write_daily_partitions(stream_df, table, "at"),
        schema,
        (1, at(23)),
        (1, at(23)),
        (2, at(0, NEXT_DAY)),
    )
    [committed_file] = local_path(table.path(DAY)).glob("part-*")
    shutil.copy(committed_file, committed_file.with_name("part-of-a-lost-task.parquet"))
    deliver(
        lambda stream_df: write_daily_partitions(stream_df, table, "at"),
        schema,
        (3, at(1)),
    )

    assert collect_row_counts(
        read_history(table), "id", "snapshot_date"
    ) == to_multiset((1, DAY), (1, DAY), (3, DAY), (2, NEXT_DAY))
    assert collect_row_counts(read_history(table, NEXT_DAY), "id") == to_multiset((2,))
    with pytest.raises(ValueError, match="stream"):
        write_snapshot(spark.range(1), table, DAY)


def test_upsert_does_not_overwrite_newer_row_with_older_row(
    spark, tmp_path, deliver, deliver_twice
):
    state = LastKnownValues(spark, str(tmp_path / "state"), Record(("id",), ("value",)))
    schema = "id int, snapshot_date date, row_version int, value string"

    def build_writer(stream_df):
        return upsert_each_batch(stream_df, state.upsert)

    deliver(build_writer, schema, (1, NEXT_DAY, 1, None))
    deliver_twice(build_writer, schema, (1, DAY, 9, "old"), (2, DAY, 1, "gone"))

    assert collect_row_counts(state.read()) == to_multiset(
        (1, 1, None, DAY, NEXT_DAY, False), (2, 1, "gone", DAY, DAY, True)
    )


def test_partition_registration_requires_data_and_success_marker(
    spark, tmp_path, deliver, deliver_twice
):
    register = PartitionRegister(spark, str(tmp_path / "register"))
    schema = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
    folder = "bronze/erp/t/year=2026/month=03/day=02"

    def build_writer(stream_df):
        return register.follow(classify_files(stream_df))

    deliver(
        build_writer,
        schema,
        (f"{folder}/_SUCCESS", 0, at(9)),
        (f"{folder}/part-0.parquet", 0, at(8)),
    )
    assert register.read().count() == 0

    deliver(build_writer, schema, (f"{folder}/part-1.parquet", 5, at(8)))
    assert collect_row_counts(register.read()) == to_multiset(
        ("erp", "t", DAY, at(9), 1, 5)
    )

    deliver_twice(build_writer, schema, (f"{folder}/part-2.parquet", 7, at(10)))
    assert collect_row_counts(register.read()) == to_multiset(
        ("erp", "t", DAY, at(9), 2, 12)
    )


def test_hourly_load_deduplicates_late_arriving_records(
    spark, tmp_path, deliver, deliver_twice
):
    load = HourlyLoad(spark, str(tmp_path / "load"))
    deliver(
        load.follow,
        RUN_LOG_SCHEMA,
        make_attempt_row(1, 1, "written"),
        make_attempt_row(2, 23, "written"),
    )
    deliver_twice(
        load.follow,
        RUN_LOG_SCHEMA,
        make_attempt_row(1, 1, "written"),
        make_attempt_row(3, 1, "failed"),
    )

    assert collect_row_counts(load.read()) == to_multiset(
        ("erp", at(1), 2, 1, 10, 0), ("erp", at(23), 1, 0, 10, 0)
    )


def test_late_arriving_success_reduces_consecutive_failure_count(
    spark, tmp_path, deliver, deliver_twice
):
    health = TableHealth(spark, str(tmp_path / "health"))
    deliver_twice(
        health.follow,
        RUN_LOG_SCHEMA,
        *(make_attempt_row(hour, hour, "failed") for hour in (1, 3, 5)),
    )
    assert collect_row_counts(health.read()) == to_multiset(
        ("erp", "t", "failed", None, 3, at(1))
    )

    deliver(
        health.follow,
        RUN_LOG_SCHEMA,
        make_attempt_row(2, 2, "written"),
        make_attempt_row(1, 1, "failed"),
    )
    assert collect_row_counts(health.read()) == to_multiset(
        ("erp", "t", "failed", DAY, 2, at(3))
    )

    deliver(health.follow, RUN_LOG_SCHEMA, make_attempt_row(6, 5, "skipped_empty"))
    assert collect_row_counts(health.read()) == to_multiset(
        ("erp", "t", "skipped_empty", DAY, 0, None)
    )


def test_replay_processes_all_rows_across_batches_and_restarts(spark):
    batch_sizes, start_batch_ids = {}, []

    def build_writer(stream_df):
        start_batch_ids.append(len(batch_sizes))
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: batch_sizes.update({batch_id: batch_df.count()})
        )

    replay(spark.range(100, numPartitions=1), build_writer)
    assert (batch_sizes, start_batch_ids) == ({0: 25, 1: 25, 2: 25, 3: 25}, [0, 2])
