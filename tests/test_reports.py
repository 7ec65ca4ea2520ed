from __future__ import annotations

import datetime as dt

import pytest

from tests.support import to_multiset, collect_row_counts
from varve.reports.drift import detect_pending_changes
from varve.reports.runs import compute_duration_percentiles


def test_percentiles_return_observed_durations_beyond_double_precision(frame):
    duration = 2**53 + 3
    log_df = frame(
        "attempt_id int, database_name string, status string, duration_ms bigint",
        (1, "erp", "written", duration),
    )
    assert collect_row_counts(compute_duration_percentiles(log_df)) == to_multiset(
        *((name, 1, *[duration] * 4) for name in ("erp", None))
    )


@pytest.mark.parametrize(
    "calendar, retyped", [("proleptic", []), ("legacy", [("at",)])]
)
def test_timestamp_ntz_column_changes_type_only_with_legacy_calendar(
    frame, calendar, retyped
):
    key_schema = "database_name string, table_name string"
    columns_df = frame(
        f"{key_schema}, ordinal int, column_name string, data_type string, lake_type string",
        ("erp", "t", 1, "at", "datetime2", "timestamp"),
        ("erp", "t", 2, "instant", "datetimeoffset", "timestamp"),
    )
    schemas_df = frame(
        f"{key_schema}, snapshot_date date, stored_columns array<struct<column_name: string, stored_type: string>>",
        (
            "erp",
            "t",
            dt.date(2026, 3, 2),
            [("at", "timestamp_ntz"), ("instant", "timestamp")],
        ),
    )
    assert collect_row_counts(
        detect_pending_changes(columns_df, schemas_df, calendar), "column_name"
    ) == to_multiset(*retyped)
