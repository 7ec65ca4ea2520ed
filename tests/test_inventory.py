"""Test reports built from the lake's file listing, Parquet footers and run log."""

from __future__ import annotations

import datetime as dt

from tests.support import to_multiset, local_path, collect_row_counts
from varve import Lake, write_snapshot
from varve.lake.inventory import list_files, read_snapshot_schemas
from varve.reports.drift import detect_schema_drift
from varve.reports.listing import find_expired_snapshots, find_unexpected_files

DAYS = [dt.date(2026, 2, 9), dt.date(2026, 2, 16), dt.date(2026, 2, 23)]


def test_lists_all_files_recursively(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake 100%"))
    snapshot = write_snapshot(
        spark.range(3, numPartitions=1), lake.table("erp", "partner list"), DAYS[0]
    )
    unexpected_files = {
        "bronze/readme": "outside_layout",
        f"{snapshot.folder}_temporary/0/part-1.parquet": "temporary",
    }
    for path in unexpected_files:
        lake.storage.write_text(f"{lake.root}/{path}")

    files_df = list_files(lake)

    assert collect_row_counts(
        find_unexpected_files(files_df), "file_path", "reason"
    ) == to_multiset(*unexpected_files.items())
    assert collect_row_counts(
        files_df.filter("kind IN ('data', 'marker')"), "size_bytes"
    ) == to_multiset((snapshot.byte_count,), (0,))
    for file in files_df.collect():
        expected_mtime = local_path(f"{lake.root}/{file.file_path}").stat().st_mtime
        assert (
            abs(file.modified_at.replace(tzinfo=dt.UTC).timestamp() - expected_mtime)
            < 1
        )


def test_empty_lake_has_no_snapshot_schemas(lake):
    assert read_snapshot_schemas(lake, list_files(lake)).isEmpty()


def test_detects_schema_drift_from_footers_and_skips_unreadable_snapshot(lake, frame):
    table = lake.table("erp", "t")
    write_snapshot(frame("id int, gone string", (1, "x")), table, DAYS[0])
    # Write invalid Parquet to make this snapshot unreadable.
    lake.storage.write_text(f"{table.path(DAYS[1])}/part-0.parquet", "junk")
    write_snapshot(frame("id bigint, year int", (1, 1999)), table, DAYS[2])

    drift_df = detect_schema_drift(read_snapshot_schemas(lake, list_files(lake)))

    assert collect_row_counts(
        drift_df, "previous_date", "column_name", "change_type", "new_type"
    ) == to_multiset(
        (DAYS[0], "id", "retyped", "bigint"),
        (DAYS[0], "gone", "dropped", None),
        (DAYS[0], "year", "added", "int"),
    )


def test_reports_expired_snapshot_path_without_deleting_it(lake, frame):
    table = lake.table("erp", "t")
    snapshots = [
        write_snapshot(frame("day int", (1,)), table, snapshot_date)
        for snapshot_date in DAYS
    ]
    assert collect_row_counts(
        find_expired_snapshots(list_files(lake), keep_recent=2), "folder"
    ) == to_multiset((snapshots[0].folder,))
    assert len(table.snapshots()) == 3
