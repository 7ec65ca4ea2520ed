from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    read_file_contents,
    local_path,
    collect_row_counts,
)
from varve import (
    FileFormat,
    Lake,
    read_as_of,
    read_history,
    write_history,
    write_snapshot,
)
from varve.functions.times import format_utc_timestamp
from varve.functions.types import SchemaConflictError
from varve.lake.paths import folder_of_file
from varve.lake.reader import read_raw_epoch_days

MONDAY = dt.date(2025, 9, 1)
NEXT_MONDAY = dt.date(2025, 9, 8)


def open_data_files(path: str) -> list[pq.ParquetFile]:
    return [pq.ParquetFile(file) for file in local_path(path).glob("part-*.parquet")]


def test_snapshot_has_zero_padded_path_success_marker_and_source_columns(spark, lake):
    result = write_snapshot(
        spark.range(10, numPartitions=2), lake.table("erp", "t"), MONDAY
    )

    assert result.folder == "bronze/erp/t/year=2025/month=09/day=01/"
    assert (local_path(result.path) / "_SUCCESS").read_bytes() == b""
    assert [file.schema_arrow.names for file in open_data_files(result.path)] == [
        ["id"],
        ["id"],
    ]
    total_bytes = sum(
        file.stat().st_size for file in local_path(result.path).glob("part-*")
    )
    assert (
        result.row_count,
        result.column_count,
        result.file_count,
        result.byte_count,
    ) == (10, 1, 2, total_bytes)


def test_write_snapshot_reads_input_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(range(5), 2).map(
        lambda value: (rows_read.add(1) or value,)
    )
    write_snapshot(
        spark.createDataFrame(counting_rdd, "id int"), lake.table("erp", "t"), MONDAY
    )
    assert rows_read.value == 5


def test_task_retries_do_not_duplicate_rows(spark, lake):
    def fail_on_first_attempt(rows):
        yield from rows
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_rdd = spark.sparkContext.parallelize(zip(range(4000)), 2).mapPartitions(
        fail_on_first_attempt
    )
    flaky_df = spark.createDataFrame(flaky_rdd, "id int")
    table = lake.table("erp", "t")
    for mode, expected_copies in (("overwrite", 1), ("overwrite", 1), ("append", 2)):
        assert write_snapshot(flaky_df, table, MONDAY, mode=mode).row_count == 4000
        assert collect_row_counts(read_as_of(table), "id") == to_multiset(
            *list(zip(range(4000))) * expected_copies
        )


def test_rerun_overwrites_only_target_partition(spark, lake):
    table = lake.table("erp", "t")
    same_day_of_month = write_snapshot(spark.range(3), table, dt.date(2025, 10, 1))
    unaffected_files = read_file_contents(same_day_of_month.path)
    write_snapshot(spark.range(5), table, MONDAY)
    write_snapshot(spark.range(7, 8), table, MONDAY)

    assert collect_row_counts(read_as_of(table, MONDAY)) == to_multiset((7, MONDAY))
    assert read_file_contents(same_day_of_month.path) == unaffected_files


@pytest.mark.parametrize("like_object_store", [False, True])
@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_empty_and_failed_writes_leave_table_unchanged(
    spark, lake, mode, like_object_store
):
    lake.storage.renames_by_copying = like_object_store
    table = lake.table("erp", "t")
    files_before = read_file_contents(
        write_snapshot(spark.range(5), table, MONDAY).path
    )

    for day in (MONDAY, NEXT_MONDAY):
        assert (
            write_snapshot(spark.range(5).filter("id < 0"), table, day, mode=mode)
            is None
        )
        with pytest.raises(PySparkException):
            write_snapshot(
                spark.range(999).filter(F.assert_true(F.col("id") < 998).isNull()),
                table,
                day,
                mode=mode,
            )

    assert read_file_contents(table.path(MONDAY)) == files_before
    assert not local_path(table.path(NEXT_MONDAY)).exists()


def test_object_store_snapshot_requires_success_marker(spark, lake):
    lake.storage.renames_by_copying = True
    table = lake.table("erp", "t")
    write_snapshot(spark.range(1), table, MONDAY)
    FileFormat().writer(spark.range(5, 7)).save(table.path(NEXT_MONDAY))
    with pytest.raises(ValueError, match="no marker"):
        write_snapshot(spark.range(1), table, NEXT_MONDAY, mode="append")
    assert collect_row_counts(read_as_of(table)) == to_multiset((0, MONDAY))

    write_snapshot(spark.range(9, 10), table, NEXT_MONDAY)
    assert collect_row_counts(read_as_of(table)) == to_multiset((9, NEXT_MONDAY))


def test_object_store_reruns_avoid_dynamic_partition_overwrite(
    spark, tmp_path, frame, monkeypatch
):
    original_save = DataFrameWriter.save

    def reject_dynamic_overwrite(writer, *args, **options):
        assert "partitionOverwriteMode" not in options
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", reject_dynamic_overwrite)
    table = Lake(spark, str(tmp_path), object_store=True).table("erp", "t")
    for value in (1, 2):
        write_history(
            frame("id int, snapshot_date date", (value, MONDAY), (value, NEXT_MONDAY)),
            table,
        )
    write_snapshot(frame("id int", (3,)), table, MONDAY, FileFormat("gzip", "legacy"))
    write_snapshot(frame("id int", (4,)), table, NEXT_MONDAY, mode="append")

    assert collect_row_counts(read_history(table)) == to_multiset(
        (3, MONDAY), (2, NEXT_MONDAY), (4, NEXT_MONDAY)
    )
    assert FileFormat.of(table.snapshots()[0]) == FileFormat("gzip", "legacy")
    assert table.lake.storage.names(table.root) == ["year=2025"]


def test_append_keeps_duplicates_and_existing_files(spark, lake):
    table = lake.table("erp", "t")
    files_before = read_file_contents(
        write_snapshot(spark.range(2), table, MONDAY).path
    )
    assert (
        write_snapshot(spark.range(1, 3), table, MONDAY, mode="append").row_count == 2
    )

    assert collect_row_counts(read_as_of(table), "id") == to_multiset(
        (0,), (1,), (1,), (2,)
    )
    assert files_before.items() <= read_file_contents(table.path(MONDAY)).items()
    with pytest.raises(SchemaConflictError):
        write_snapshot(
            spark.range(1).withColumn("extra", F.lit(1)), table, MONDAY, mode="append"
        )


def test_legacy_calendar_rebase_does_not_affect_other_writes(spark, lake, frame):
    days = ["1000-01-01", "1582-10-04", "1582-10-10", "1582-10-15"]
    ancient_dates_df = frame("text string", *zip(days)).withColumns(
        {
            "on": F.col("text").cast("date"),
            "at": F.concat("text", F.lit(" 23:59:59.5")).cast("timestamp_ntz"),
        }
    )
    table = lake.table("erp", "t")
    conf_before = spark.conf.getAll
    legacy_snapshot = write_snapshot(
        ancient_dates_df, table, MONDAY, FileFormat(calendar="legacy")
    )
    write_snapshot(ancient_dates_df, table, NEXT_MONDAY)

    assert spark.conf.getAll == conf_before
    assert {
        file.schema.column(2).physical_type
        for file in open_data_files(legacy_snapshot.path)
    } == {"INT96"}
    epoch_days = dict(read_raw_epoch_days(table, MONDAY, "on", ["text"]).collect())
    assert [epoch_days[day] for day in days] == [-354280, -141428, -141427, -141427]
    calendar_gap_df = read_as_of(table, MONDAY).filter("text = '1582-10-10'")
    assert collect_row_counts(
        calendar_gap_df.select(format_utc_timestamp(F.col("at")))
    ) == to_multiset(("1582-10-15 23:59:59.500000",))
    assert collect_row_counts(
        read_as_of(table, NEXT_MONDAY).drop("snapshot_date")
    ) == collect_row_counts(ancient_dates_df)


def test_partition_columns_do_not_collide_with_source_columns(spark, lake, frame):
    table = lake.table("erp", "t")
    result = write_snapshot(
        frame("YEAR int, day string", (1999, "Friday")), table, MONDAY
    )

    assert result.folder.endswith(
        "/snapshot_year=2025/snapshot_month=09/snapshot_day=01/"
    )
    assert collect_row_counts(read_history(table)) == to_multiset(
        (1999, "Friday", MONDAY)
    )
    assert collect_row_counts(spark.read.parquet(table.root)) == to_multiset(
        (1999, "Friday", 2025, 9, 1)
    )


def test_new_snapshot_can_add_column_named_like_partition_column(lake, frame):
    table = lake.table("erp", "t")
    write_snapshot(frame("id int", (1,)), table, MONDAY)
    evolved_df = frame("id int, month int", (2, 12))
    write_snapshot(evolved_df, table, NEXT_MONDAY)

    assert collect_row_counts(read_history(table)) == to_multiset(
        (1, None, MONDAY), (2, 12, NEXT_MONDAY)
    )
    with pytest.raises(SchemaConflictError):
        write_snapshot(evolved_df, table, MONDAY)
    with pytest.raises(SchemaConflictError):
        write_history(evolved_df.withColumn("snapshot_date", F.lit(MONDAY)), table)


@pytest.mark.parametrize(
    "name",
    ["partner list", "a[1]{b,c}*?", "50%+x", "_hidden", ".dot", "k=v", "a:b", "it's"],
)
def test_preserves_special_characters_in_table_names(spark, lake, name):
    table = lake.table("erp", name)
    result = write_snapshot(spark.range(1), table, MONDAY)
    stored_df = read_history(table, file_column="file").select(
        "id", folder_of_file(F.col("file.file_path"))
    )

    assert result.folder == f"bronze/erp/{name}/year=2025/month=09/day=01/"
    assert collect_row_counts(stored_df) == to_multiset((0, result.folder))


@pytest.mark.parametrize("name", ["", ".", "..", "../x", "a/b", "a\\b"])
def test_rejects_names_that_allow_path_traversal(lake, name):
    with pytest.raises(ValueError):
        lake.table("erp", name)
    with pytest.raises(ValueError):
        lake.table(name, "t")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(" .`]['\"é,;=(*%$ab", min_size=1, max_size=6),
        min_size=1,
        max_size=6,
        unique=True,
    )
)
def test_preserves_special_characters_in_column_names(spark, tmp_path_factory, names):
    table = Lake(spark, str(tmp_path_factory.mktemp("lake"))).table("erp", "t")
    df = spark.range(1).select(
        *(F.lit(index).alias(name) for index, name in enumerate(names))
    )
    write_snapshot(df, table, MONDAY)

    stored_df = read_as_of(table).drop("snapshot_date")
    assert (stored_df.columns, collect_row_counts(stored_df)) == (
        names,
        to_multiset(tuple(range(len(names)))),
    )


def test_backfill_overwrites_only_dates_in_input(lake, frame):
    table = lake.table("erp", "t")
    schema = "id int, snapshot_date date"
    assert write_history(
        frame(schema, (1, MONDAY), (1, MONDAY), (2, NEXT_MONDAY)), table
    ) == [MONDAY, NEXT_MONDAY]
    unaffected_files = read_file_contents(table.path(MONDAY))
    write_history(frame(schema, (None, NEXT_MONDAY)), table)

    assert (
        "_SUCCESS" in unaffected_files
        and read_file_contents(table.path(MONDAY)) == unaffected_files
    )
    assert collect_row_counts(read_history(table)) == to_multiset(
        (1, MONDAY), (1, MONDAY), (None, NEXT_MONDAY)
    )
    with pytest.raises(PySparkException, match="must not be null"):
        write_history(frame(schema, (3, None)), table)
