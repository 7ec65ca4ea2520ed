"""Tests for predicate pushdown and column pruning in Parquet scans, and for expected shuffle counts."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from varve.operators import queries as operators
from varve.plans import queries as plans
from varve.reports import queries as reports
from varve.sources import queries as sources


@pytest.fixture(scope="module")
def plan(spark, test_data):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda query: get_physical_plan(query(session, str(test_data / "sf0.001")))


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (sources.populated_tables, "In(index_id, [0,1])", "partition_number"),
        (sources.column_catalog, "EqualTo(schema_name,dbo)", "max_length"),
        (sources.lossy_value_audit, "struct<as_text:string>", "remark"),
        (operators.snapshot_diff, "EqualTo(snapshot_date,", "notes"),
        (operators.database_as_of_report, "In(snapshot_date, [", "trade_name"),
        (
            plans.balanced_split_bounds,
            "struct<move_id:bigint,partner_id:bigint>",
            "remark",
        ),
        (reports.ingest_metrics, "EqualTo(status,written)", "error_message"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(plan, query, pushed, unread):
    scans = "\n".join(re.findall(r"FileScan .*", plan(query)))
    assert pushed in scans and unread not in scans


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (sources.column_catalog, 0),
        (reports.lake_stray_files, 0),
        (reports.schema_drift_events, 1),
        (reports.ingest_metrics, 2),
        (operators.history_change_feed, 2),
        (operators.history_versions, 2),
    ],
)
def test_number_of_shuffles(plan, query, shuffles):
    assert plan(query).count("Exchange hashpartitioning") == shuffles


def test_lane_plan_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit \[database_name.*Partial", plan(plans.ingest_lane_plan)
    )


def test_lane_plan_uses_materialized_table_sizes(plan):
    assert plan(plans.ingest_lane_plan).count("Exchange hashpartitioning") <= 15


def test_point_in_time_lookup_scans_stock_moves_twice_and_wide_columns_once(
    spark, test_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = operators.point_in_time_lookup(session, str(test_data / "sf0.1"))
    result_df.toArrow()
    scans = re.findall(
        r"FileScan .*stock_moves.*",
        get_physical_plan(result_df).partition("== Initial Plan ==")[0],
    )
    assert sorted("move_id" in scan for scan in scans) == [False, True]
