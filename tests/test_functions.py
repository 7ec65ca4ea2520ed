from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_multiset, collect_row_counts
from varve.functions import times
from varve.functions.types import SchemaConflictError, merge_schemas


def test_preserves_timestamp_in_session_timezone_dst_gap(frame):
    ntz_timestamp = F.col("time")
    utc_timestamp = F.concat(ntz_timestamp.cast("string"), F.lit("Z")).cast("timestamp")
    result_df = frame(
        "time timestamp_ntz", (dt.datetime(2025, 3, 9, 2, 30, 5, 120),), (None,)
    ).select(
        times.format_compact_timestamp(ntz_timestamp),
        times.truncate_to_hour(ntz_timestamp),
        times.format_utc_timestamp(utc_timestamp),
    )
    expected = (
        "20250309_023005",
        dt.datetime(2025, 3, 9, 2),
        "2025-03-09 02:30:05.000120",
    )
    assert collect_row_counts(result_df) == to_multiset(expected, (None, None, None))


@pytest.mark.parametrize(
    "older, newer, merged",
    [
        ("a smallint, b string", "a bigint, c date", "a bigint, b string, c date"),
        ("a double", "A float", "A double"),
        ("a decimal(9,2)", "a decimal(6,4)", "a decimal(11,4)"),
    ],
)
def test_merge_schemas_widens_types(spark, older, newer, merged):
    assert merge_schemas(map(StructType.fromDDL, [older, newer])) == StructType.fromDDL(
        merged
    )


@pytest.mark.parametrize(
    "types",
    [("int", "string"), ("bigint", "double"), ("decimal(38,0)", "decimal(3,1)")],
)
def test_merge_schemas_rejects_lossy_conversions(spark, types):
    with pytest.raises(SchemaConflictError, match="'a'"):
        merge_schemas(StructType.fromDDL(f"a {dtype}") for dtype in types)
