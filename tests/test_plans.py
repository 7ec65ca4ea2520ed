from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_row_counts
from varve.functions.times import timestamp_ntz_literal
from varve.plans.forecasts import (
    predict_failure_risks,
    backtest_duration_model,
    forecast_run_durations,
)
from varve.plans.lanes import assign_lanes
from varve.plans.splits import compute_split_points, find_frequent_values
from varve.sources.files import read_exported_tables

CUTOFF = dt.date(2026, 1, 19)


@pytest.fixture(scope="module")
def log_and_columns(spark, test_data):
    return read_exported_tables(
        spark, str(test_data / "sf0.01"), "ingest_log", "info_columns"
    )


@pytest.mark.parametrize("lanes", [1, 2, 4, 7])
def test_lane_load_is_bounded_for_random_table_sizes(frame, lanes):
    rng = random.Random(lanes)
    table_sizes = {
        f"db{index}": [
            rng.randint(1, rng.choice([1, 3, 10, 10**15]))
            for _ in range(rng.randint(1, 30))
        ]
        for index in range(150)
    }
    tables_df = frame(
        "database_name string, table_name string, catalog_rows bigint",
        *(
            (database, f"t{index}", row_count)
            for database in table_sizes
            for index, row_count in enumerate(table_sizes[database])
        ),
    )
    assignments = collect_row_counts(assign_lanes(tables_df, lanes, buckets=3))

    assert assignments == collect_row_counts(
        assign_lanes(tables_df.repartition(5), lanes, buckets=3)
    )
    assert Counter(row[:3] for row in assignments) == collect_row_counts(tables_df)
    for database, _, _, lane, lane_rows in assignments:
        sizes_desc = sorted(table_sizes[database], reverse=True) + [0] * lanes
        assert 1 <= lane <= lanes
        assert lanes * lane_rows <= max(
            lanes * sizes_desc[0], sum(sizes_desc) + lanes * sizes_desc[lanes]
        )


def test_split_points_are_exact_beyond_double_precision(spark):
    first_id, row_count = 2**62, 1000
    split_points = compute_split_points(
        spark.range(first_id, first_id + row_count), ["id"], 4
    ).collect()
    assert [point.cut_value - first_id for point in split_points] == [249, 499, 749]


def test_finds_frequent_value_in_high_cardinality_column(spark):
    value = F.when(F.col("id") % 50 == 0, -1).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=7).select(value.alias("a.b"))
    assert find_frequent_values(df, ["a.b"]).collect() == [("a.b", "-1", 2000)]


def test_future_durations_do_not_leak_into_predictions(log_and_columns):
    log_df, columns_df = log_and_columns
    slowdown = F.when(F.col("snapshot_date") < CUTOFF, 1).otherwise(9)
    perturbed_df = log_df.withColumn("duration_ms", F.col("duration_ms") * slowdown)
    baseline_predictions, perturbed_predictions = (
        dict(
            backtest_duration_model(df, columns_df, CUTOFF)
            .drop("duration_ms")
            .collect()
        )
        for df in (log_df, perturbed_df)
    )
    assert perturbed_predictions == pytest.approx(baseline_predictions)


def test_current_and_future_outcomes_do_not_leak_into_failure_risk(log_and_columns):
    log_df, columns_df = log_and_columns
    split_time = (
        log_df.filter("status = 'written' AND snapshot_date = '2026-02-09'")
        .agg(F.max("started_at"))
        .first()[0]
    )
    is_earlier = F.col("started_at") < timestamp_ntz_literal(split_time)
    perturbed_df = log_df.withColumns(
        {
            "status": F.when(is_earlier, F.col("status")).otherwise("failed"),
            "row_count": F.when(is_earlier, F.col("row_count")),
        }
    )
    started_attempts_df = log_df.filter(
        F.col("started_at") <= timestamp_ntz_literal(split_time)
    )
    baseline_risks, perturbed_risks = (
        dict(
            predict_failure_risks(df, columns_df, CUTOFF)
            .join(started_attempts_df, "attempt_id", "semi")
            .drop("failed")
            .collect()
        )
        for df in (log_df, perturbed_df)
    )
    assert perturbed_risks == pytest.approx(baseline_risks)


def test_run_duration_forecast_is_within_tolerance_on_holdout_week(log_and_columns):
    log_df, columns_df = log_and_columns
    holdout_df = log_df.filter(
        "snapshot_date >= '2026-02-23' AND duration_ms > 0 AND row_count > 0"
    ).distinct()
    single_lane_df = holdout_df.withColumnRenamed(
        "row_count", "catalog_rows"
    ).withColumn("lane", F.lit(1))
    actual_durations = dict(
        holdout_df.groupBy("database_name").sum("duration_ms").collect()
    )

    forecast_df = forecast_run_durations(
        single_lane_df.drop("duration_ms"),
        log_df.filter("snapshot_date < '2026-02-23'"),
        columns_df,
    )

    assert dict(
        forecast_df.select("database_name", "planned_ms").collect()
    ) == pytest.approx(actual_durations, rel=0.5)


def test_models_fall_back_to_defaults_without_training_data(log_and_columns):
    early_cutoff = dt.date(2000, 1, 1)
    assert set(
        collect_row_counts(
            backtest_duration_model(*log_and_columns, early_cutoff), "predicted_ms"
        )
    ) == {(1000.0,)}
    assert set(
        collect_row_counts(
            predict_failure_risks(*log_and_columns, early_cutoff), "risk"
        )
    ) == {(0.0,)}
