"""Check that approximate named queries stay within their bounds, using exact brute-force results as the reference."""

from __future__ import annotations

import bisect
import math
import statistics
from collections import Counter, defaultdict

import pytest

from tests.support import collect_row_counts, connect_duckdb
from varve.lake.queries import snapshot_compression
from varve.operators.queries import history_distinct_counts
from varve.plans import queries as plans
from varve.reports.queries import duration_percentiles


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_approx_quantile(value: int, sorted_values: list[int], quantile: float) -> bool:
    lower_rank = bisect.bisect_left(sorted_values, value)
    upper_rank = bisect.bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    return (
        lower_rank < upper_rank
        and lower_rank - tolerance
        <= quantile * len(sorted_values)
        <= upper_rank + tolerance
    )


def query_values(data_dir: str, sql: str) -> list:
    return [row[0] for row in connect_duckdb(data_dir).sql(sql).fetchall()]


def test_split_bounds_are_approximate_quantiles(spark, estate):
    bounds = plans.balanced_split_bounds(spark, estate).collect()
    for column in ("move_id", "partner_id"):
        sorted_values = query_values(
            estate,
            f"SELECT {column} FROM stock_moves WHERE {column} IS NOT NULL ORDER BY 1",
        )
        column_bounds = sorted(bound for bound in bounds if bound.column_name == column)
        assert [bound.cut_no for bound in column_bounds] == (
            list(range(1, 16)) if sorted_values else []
        )
        assert [bound.cut_value for bound in column_bounds] == sorted(
            bound.cut_value for bound in column_bounds
        )
        for bound in column_bounds:
            assert bound.filled_rows == len(sorted_values)
            assert is_approx_quantile(bound.cut_value, sorted_values, bound.cut_no / 16)


def test_cardinality_estimates_are_within_tolerance(spark, estate):
    profile = plans.split_column_profile(spark, estate).collect()
    assert [row.column_name for row in profile] == connect_duckdb(estate).sql(
        "FROM stock_moves"
    ).columns
    for row in profile:
        values = query_values(estate, f"SELECT {row.column_name} FROM stock_moves")
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert is_within_tolerance(row.distinct_estimate, len(set(values) - {None}))


def test_hot_key_counts_are_exact(spark, estate):
    expected = Counter()
    for column in ("move_id", "partner_id", "sku", "warehouse_no"):
        counts = Counter(
            query_values(estate, f"SELECT {column}::VARCHAR FROM stock_moves")
        )
        total = counts.total()
        hot_keys = {
            value: count for value, count in counts.items() if count * 50 >= total
        }
        expected.update(
            (column, value, count)
            for value, count in hot_keys.items()
            if value is not None
        )
    assert collect_row_counts(plans.hot_split_keys(spark, estate)) == expected


def test_duration_percentiles_are_within_tolerance(spark, estate):
    durations = defaultdict(list)
    durations_sql = """SELECT DISTINCT duration_ms, database_name, attempt_id FROM ingest_log
               WHERE status = 'written' AND duration_ms IS NOT NULL ORDER BY 1"""
    for duration, database, _ in connect_duckdb(estate).sql(durations_sql).fetchall():
        durations[database].append(duration)
        durations[None].append(duration)
    result = duration_percentiles(spark, estate).collect()
    assert Counter(row.database_name for row in result) == Counter(durations.keys())
    for row in result:
        sorted_durations = durations[row.database_name]
        assert (row.attempts, row.max_ms) == (
            len(sorted_durations),
            sorted_durations[-1],
        )
        assert all(
            is_approx_quantile(
                row[f"p{percentile}_ms"], sorted_durations, percentile / 100
            )
            for percentile in (50, 90, 99)
        )


def test_cumulative_and_rolling_distinct_counts_are_within_tolerance(spark, estate):
    result = history_distinct_counts(spark, estate).collect()
    history_rows = (
        connect_duckdb(estate)
        .sql("SELECT snapshot_date, receivable_id, partner_id FROM receivable_history")
        .fetchall()
    )
    assert {row.snapshot_date: row.row_count for row in result} == Counter(
        snapshot_date for snapshot_date, _, _ in history_rows
    )
    for row in result:
        cumulative_rows = [
            record for record in history_rows if record[0] <= row.snapshot_date
        ]
        window_rows = [
            record
            for record in cumulative_rows
            if (row.snapshot_date - record[0]).days <= 27
        ]
        assert is_within_tolerance(
            row.receivables_to_date, len({record[1] for record in cumulative_rows})
        )
        assert is_within_tolerance(
            row.partners_to_date,
            len({record[2] for record in cumulative_rows} - {None}),
        )
        assert is_within_tolerance(
            row.partners_28_days, len({record[2] for record in window_rows} - {None})
        )


def test_lane_plan_satisfies_load_balancing_bound(spark, estate):
    plan = plans.ingest_lane_plan(spark, estate).collect()
    table_sizes = (
        connect_duckdb(estate)
        .sql(
            """
        SELECT database_name, table_name, sum(row_estimate) FROM sys_tables JOIN sys_partitions USING (object_id)
        WHERE schema_name = 'dbo' AND index_id IN (0, 1) GROUP BY ALL HAVING sum(row_estimate) > 0"""
        )
        .fetchall()
    )
    assert Counter(row[:3] for row in plan) == Counter(table_sizes)
    for row in plan:
        database_tables = [
            table for table in plan if table.database_name == row.database_name
        ]
        sizes_desc = (
            sorted((table.catalog_rows for table in database_tables), reverse=True)
            + [0] * 4
        )
        assert row.lane in (1, 2, 3, 4)
        assert row.lane_rows == sum(
            table.catalog_rows for table in database_tables if table.lane == row.lane
        )
        assert 4 * row.lane_rows <= max(
            4 * sizes_desc[0], sum(sizes_desc) + 4 * sizes_desc[4]
        )


def test_every_codec_preserves_rows(spark, estate):
    totals = (
        connect_duckdb(estate)
        .sql("SELECT count(*), count(remark), sum(quantity) FROM stock_moves")
        .fetchall()[0]
    )
    codecs = {"default": "snappy", "zstd": "zstd", "gzip": "gzip"}
    result = snapshot_compression(spark, estate).collect()
    assert [row.setting for row in result] == list(codecs)
    for row in result:
        assert (row.row_count, row.remark_rows, row.quantity_total) == totals
        assert (row.codec, row.byte_count > 0) == (
            (codecs[row.setting], True) if row.row_count else (None, False)
        )


def test_predicts_duration_for_every_successful_holdout_attempt(spark, estate):
    holdout_sql = """SELECT DISTINCT attempt_id, duration_ms FROM ingest_log
               WHERE status = 'written' AND duration_ms > 0 AND row_count > 0 AND snapshot_date >= '2026-01-19'"""
    result = plans.ingest_duration_model(spark, estate).collect()
    assert Counter(row[:2] for row in result) == Counter(
        connect_duckdb(estate).sql(holdout_sql).fetchall()
    )
    assert all(0 < row.predicted_ms < math.inf for row in result)


def test_forecasts_ingest_window_for_every_database(spark, estate):
    expected_table_counts = Counter(
        row.database_name for row in plans.ingest_lane_plan(spark, estate).collect()
    )
    result = plans.ingest_window_forecast(spark, estate).collect()
    assert {
        row.database_name: row.table_count for row in result
    } == expected_table_counts
    assert all(
        0.2499 * row.sequential_ms <= row.planned_ms <= row.sequential_ms < math.inf
        for row in result
    )


def test_predicts_failure_risk_for_every_holdout_attempt(spark, estate):
    holdout_sql = "SELECT DISTINCT attempt_id, status = 'failed' FROM ingest_log WHERE started_at >= '2026-01-19'"
    result = plans.ingest_failure_risk(spark, estate).collect()
    assert Counter(row[:2] for row in result) == Counter(
        connect_duckdb(estate).sql(holdout_sql).fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_beats_median_baseline_on_holdout(spark, test_data, scale):
    data_dir = str(test_data / scale)
    [median] = query_values(
        data_dir,
        """
        SELECT median(duration_ms) FROM (SELECT DISTINCT * FROM ingest_log)
        WHERE status = 'written' AND duration_ms > 0 AND row_count > 0 AND snapshot_date < '2026-01-19'""",
    )
    result = plans.ingest_duration_model(spark, data_dir).collect()
    mean_abs_log_error = statistics.mean(
        abs(math.log(row.predicted_ms / row.duration_ms)) for row in result
    )
    assert mean_abs_log_error <= 0.5 * statistics.mean(
        abs(math.log(median / row.duration_ms)) for row in result
    )


def test_failure_model_meets_auc_threshold_on_holdout(spark, test_data):
    result = plans.ingest_failure_risk(spark, str(test_data / "sf0.1")).collect()
    negative_scores = sorted(row.risk for row in result if not row.failed)
    concordant_counts = [
        (
            bisect.bisect_left(negative_scores, row.risk)
            + bisect.bisect_right(negative_scores, row.risk)
        )
        / 2
        for row in result
        if row.failed
    ]
    assert statistics.mean(concordant_counts) / len(negative_scores) >= 0.7
