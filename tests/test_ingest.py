from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_row_counts
from varve import (
    FileFormat,
    IncrementalCopy,
    read_history,
    verify_snapshot,
    write_snapshot,
)
from varve.reports.runs import summarize_failures_by_cause, summarize_runs

DAYS = [dt.date(2026, 2, 16), dt.date(2026, 2, 23), dt.date(2026, 3, 2)]
DAY = DAYS[0]


def create_failing_df(spark) -> DataFrame:
    return spark.range(999).filter(
        F.assert_true(F.col("id") < 998, "link closed").isNull()
    )


@pytest.mark.parametrize("kind", ["bigint", "timestamp"])
def test_incremental_copy_loads_rows_exactly_once_after_interrupted_runs(
    spark, lake, kind
):
    def create_ledger_df(end: int) -> DataFrame:
        return (
            spark.range(end)
            .union(spark.range(end))
            .select(F.col("id").cast(kind).alias("at"))
        )

    incremental_copy = IncrementalCopy(lake.table("erp", "t"), "at")
    incremental_copy.run(create_ledger_df(2), DAYS[0])
    incremental_copy.write_rows(create_ledger_df(9), DAYS[0])
    incremental_copy.write_rows(create_ledger_df(11), DAYS[1])
    assert incremental_copy.run(create_ledger_df(12), DAYS[2]).row_count == 2
    assert incremental_copy.run(create_ledger_df(12), dt.date(2026, 3, 9)) is None

    assert collect_row_counts(
        read_history(incremental_copy.table), "at"
    ) == collect_row_counts(create_ledger_df(12))
    with pytest.raises(ValueError, match="would repeat"):
        incremental_copy.run(create_ledger_df(12), DAYS[1])


def test_verification_compares_rows_as_multisets(lake, frame, tmp_path):
    table = lake.table("erp", "t")
    schema = "`a.b` string, n int"
    source_df = frame(schema, ("x", 1), ("x", 1), ("x ", 2), (None, None))
    write_snapshot(frame(schema, ("x", 1), ("x", 2), (None, None)), table, DAY)

    verification = verify_snapshot(source_df, table, DAY, str(tmp_path / "differences"))

    assert collect_row_counts(verification.summary) == to_multiset((4, 3, 2, 1, False))
    assert collect_row_counts(verification.differences) == to_multiset(
        ("x", 1, 2, 1), ("x ", 2, 1, 0), ("x", 2, 0, 1)
    )
    missing_snapshot_result = verify_snapshot(
        source_df, table, DAYS[1], str(tmp_path / "absent")
    )
    assert collect_row_counts(missing_snapshot_result.summary) == to_multiset(
        (4, 0, 4, 0, False)
    )


def test_verification_supports_legacy_calendar_and_detects_altered_dates(
    lake, frame, tmp_path
):
    table = lake.table("erp", "t")
    noon = dt.datetime(1753, 1, 1, 12)
    source_df = frame(
        "on date, at timestamp_ntz",
        (dt.date(1000, 1, 1), noon),
        (dt.date(1582, 10, 10), noon),
    )
    write_snapshot(source_df, table, DAY, FileFormat(calendar="legacy"))
    assert collect_row_counts(
        verify_snapshot(source_df, table, DAY, str(tmp_path / "out")).summary
    ) == to_multiset((2, 2, 1, 1, False))
