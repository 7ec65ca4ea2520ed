from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    read_file_contents,
    get_physical_plan,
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
from varve.lake.erasure import IncompleteErasureError, erase
from varve.lake.keyed import KeyedTable
from varve.runtime.workspace import Workspace

MONDAYS = [dt.date(2024, 12, 23) + dt.timedelta(weeks=week) for week in range(8)]


def test_erase_rewrites_only_snapshots_with_matching_ids(lake, frame):
    table = lake.table("erp", "t")
    schema = "note string, id int"
    write_snapshot(
        frame(schema, ("a", 1), ("b", 1), ("c", 2), ("c", 2), ("d", None)),
        table,
        MONDAYS[0],
        FileFormat("gzip"),
    )
    unaffected_files = read_file_contents(
        write_snapshot(frame(schema, ("e", 2)), table, MONDAYS[1]).path
    )
    ids_df = frame("id int", (1,), (1,), (None,), (5,))

    assert erase(table, ids_df) == {MONDAYS[0]: 1}
    assert collect_row_counts(
        read_as_of(table, MONDAYS[0]).drop("snapshot_date")
    ) == to_multiset(("c", 2), ("c", 2), ("d", None))
    assert (
        table.snapshots()[0].codec == "gzip"
        and read_file_contents(table.path(MONDAYS[1])) == unaffected_files
    )
    files_after_erase = read_file_contents(table.root)
    assert (
        erase(table, ids_df) == {}
        and read_file_contents(table.root) == files_after_erase
    )


def test_erase_reports_unowned_folders_it_cannot_delete(spark, frame):
    workspace = Workspace(spark)
    table = Lake(spark, workspace.path("lake")).table("erp", "t")
    write_history(
        frame(
            "id int, snapshot_date date",
            (1, MONDAYS[0]),
            (1, MONDAYS[1]),
            (2, MONDAYS[1]),
        ),
        table,
    )
    ids_df = frame("id int", (1,))
    staging_path = f"{table.root}/_staging-of-a-killed-write"
    ids_df.write.parquet(staging_path)

    for owner, expected_folders in (
        (None, [staging_path, table.path(MONDAYS[0])]),
        (workspace.folder, [staging_path]),
    ):
        with pytest.raises(IncompleteErasureError) as exc_info:
            erase(table, ids_df, owner)
        assert exc_info.value.folders == expected_folders
    assert collect_row_counts(read_history(table)) == to_multiset((2, MONDAYS[1]))


def keep_greatest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def test_upsert_writes_only_incoming_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), keep_greatest)
    table.upsert(spark.range(100_000).withColumn("value", F.lit(1)))
    files_before = read_file_contents(str(tmp_path))
    table.upsert(spark.range(40).withColumn("value", F.lit(2**40)))

    assert files_before.items() < read_file_contents(str(tmp_path)).items()
    assert spark.read.parquet(str(tmp_path / "version=2")).count() == 40
    reopened_table = KeyedTable(spark, str(tmp_path), keep_greatest)
    assert collect_row_counts(
        reopened_table.read().groupBy("value").count()
    ) == to_multiset((1, 99_960), (2**40, 40))


def test_compaction_preserves_rows_and_removes_old_batches(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), keep_greatest)
    for value in range(4):
        table.upsert(frame("id int, value int", (1, value)))
    table.compact()
    assert collect_row_counts(table.read()) == to_multiset(
        (1, 3)
    ) and "Exchange" not in get_physical_plan(table.read())

    table.upsert(frame("id int, value int", (1, 2), (2, 2)))
    assert collect_row_counts(table.read()) == to_multiset((1, 3), (2, 2))
    assert len(list(tmp_path.glob("version=*"))) == 2


def test_read_ignores_uncommitted_versions(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), keep_greatest)
    table.upsert(frame("id int, value int", (1, 1)))
    with pytest.raises(PySparkException):
        table.upsert(
            frame("id int, value int", (1, 2))
            .repartition(2)
            .filter(F.assert_true(F.col("id") < 0).isNull())
        )
    frame("id int, value int", (1, 3)).write.parquet(str(tmp_path / "version=9"))
    assert collect_row_counts(table.read()) == to_multiset((1, 1))

    reopened_table = KeyedTable(spark, str(tmp_path), keep_greatest)
    reopened_table.upsert(frame("id int, value int", (2, 1)))
    assert collect_row_counts(reopened_table.read()) == to_multiset((1, 1), (2, 1))
    assert [folder.rpartition("/")[2] for folder in reopened_table.superseded()] == [
        "version=2",
        "version=9",
    ]
