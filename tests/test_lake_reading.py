from __future__ import annotations

import datetime as dt
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_multiset, local_path, get_physical_plan, collect_row_counts
from varve import read_as_of, read_history, write_history, write_snapshot
from varve.functions.times import format_utc_timestamp
from varve.functions.types import SchemaConflictError

DATES = [
    dt.date(2025, 11, 30),
    dt.date(2025, 12, 29),
    dt.date(2026, 1, 5),
    dt.date(2026, 2, 1),
]


@pytest.fixture
def table(lake, frame):
    table = lake.table("erp", "t")
    write_history(frame("id int, snapshot_date date", *enumerate(DATES)), table)
    return table


def test_date_range_across_year_boundary_reads_only_matching_partitions(table):
    df = read_history(table, DATES[1], DATES[2])
    assert collect_row_counts(df) == to_multiset((1, DATES[1]), (2, DATES[2]))
    assert len(df.inputFiles()) == 2


def test_snapshot_date_filter_prunes_partitions(table):
    df = read_history(table).filter(F.col("snapshot_date") == DATES[1])
    assert re.search(r"PartitionFilters: \[[^\]]*make_date", get_physical_plan(df))


def test_read_as_of_returns_latest_snapshot_on_or_before_date(table):
    assert collect_row_counts(read_as_of(table, dt.date(2026, 1, 4))) == to_multiset(
        (1, DATES[1])
    )
    assert collect_row_counts(read_as_of(table, DATES[2])) == to_multiset((2, DATES[2]))
    assert collect_row_counts(read_as_of(table)) == to_multiset((3, DATES[3]))


def test_returns_empty_dataframe_with_columns_when_no_snapshot_matches(table):
    for df in (
        read_as_of(table, dt.date(2020, 1, 1)),
        read_history(table, dt.date(2030, 1, 1)),
    ):
        assert (df.columns, df.count()) == (["id", "snapshot_date"], 0)


def test_unknown_table_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError):
        read_history(lake.table("erp", "misspelt"))


def test_ignores_unexpected_files_and_directories(table):
    # Simulate files left behind by other tools; none of them is valid Parquet.
    for relative_path in (
        "year=2026/month=02/day=01/notes.txt",
        "year=2026/month=02/day=01/_temporary/0/part-0.parquet",
        "year=2026/month=02/day=30/part-0.parquet",
        "year=2026/month=3/day=02/part-0.parquet",
        "year=2026/month=04/day=06/_SUCCESS",
    ):
        table.lake.storage.write_text(f"{table.root}/{relative_path}", "junk")
    table.lake.storage.write_text(f"{table.path(DATES[0])}/part-empty.parquet")

    assert collect_row_counts(read_history(table)) == to_multiset(*enumerate(DATES))


def test_reads_snapshots_from_external_writers(table):
    partition_dir = local_path(table.path(dt.date(2026, 3, 2)))
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table({"ID": [2**40]}), partition_dir / "part-0.parquet")
    assert collect_row_counts(read_history(table, DATES[3]), "id") == to_multiset(
        (3,), (2**40,)
    )


def test_type_conflict_requires_explicit_schema(table, frame):
    write_snapshot(frame("id string", ("x",)), table, DATES[3])
    with pytest.raises(SchemaConflictError):
        read_history(table)
    string_df = read_history(table, DATES[2], schema=StructType.fromDDL("id string"))
    assert collect_row_counts(string_df, "id") == to_multiset(("2",), ("x",))


def test_source_snapshot_date_column_is_not_shadowed(lake, frame):
    table = lake.table("erp", "t")
    write_snapshot(frame("Snapshot_Date string", ("own",)), table, DATES[0])
    with pytest.raises(ValueError, match="own column"):
        read_history(table)
    assert collect_row_counts(
        read_history(table, date_column="taken_on")
    ) == to_multiset(("own", DATES[0]))


@pytest.fixture
def database() -> str:
    return f"raw_{uuid.uuid4().hex}"
