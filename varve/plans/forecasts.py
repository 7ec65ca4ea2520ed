"""Models trained on the run log to predict ingestion duration, failure risk and table growth."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import date_literal
from varve.ingest.runlog import FAILED, WRITTEN
from varve.lake.paths import TABLE
from varve.operators.skew import with_key_aggregates
from varve.reports.attempts import distinct_attempts, has_status, row_count_series
from varve.runtime.workspace import Workspace
from varve.sources.catalog import filter_by_schema
from varve.sources.dialects import SQL_SERVER

# SQL Server types stored off-row, in addition to those declared with unlimited length.
_LARGE_OBJECT_TYPES = ("text", "ntext", "image", "xml")

_DEFAULT_DURATION_MS = 1000.0
_MAX_DURATION_MS = 2.0**63
_OVERHEAD_EQUIVALENT_ROWS = 10_000

# Smooth each table's failure rate with a prior of successful days, so one early failure does not dominate it.
_PRIOR_SUCCESS_DAYS = 5
_RECENT_DAYS = 4
_LARGE_TABLE_ROWS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights keyed by feature column. Scoring is a native column expression, so it benefits from codegen."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Predictor, training_df: DataFrame, feature_cols: Collection[str]
    ) -> LinearModel:
        """Fit on ``training_df``, which must contain ``feature_cols`` and the estimator's label and weight columns."""
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(F.array(*feature_cols)))
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients.toArray()))),
        )

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def forecast_row_counts(
    log_df: DataFrame, forecast_date: dt.date, min_points: int = 3
) -> DataFrame:
    """Forecast each table's row count on ``forecast_date`` by linear regression. ``forecast_rows`` is at least 1."""
    predicted_rows = F.regr_intercept(
        "row_count", F.datediff("snapshot_date", date_literal(forecast_date))
    )
    return (
        row_count_series(log_df)
        .groupBy(*TABLE)
        .agg(
            F.count("*").alias("points"),
            F.max_by("row_count", "snapshot_date").alias("last_rows"),
            F.greatest(predicted_rows, F.lit(1.0)).alias("forecast_rows"),
        )
        .filter(F.col("points") >= min_points)
    )


def with_predicted_durations(
    tables_df: DataFrame, log_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Train on ``log_df`` and add ``predicted_ms`` to ``tables_df``, whose ``row_count`` must be positive.

    Fixed overhead dominates for small tables, while large tables have a per-row cost that depends on their width.
    The model is therefore piecewise linear in log duration and log row count, with schema features weighted
    more heavily as the row count grows. Tables with past attempts are then adjusted using their residuals.
    """
    log_rows = F.log10("row_count")
    volume_weight = 1 / (1 + _OVERHEAD_EQUIVALENT_ROWS / F.col("row_count"))
    features = {
        f"size_above_{knot}": F.greatest(log_rows - knot, F.lit(0.0))
        for knot in (0, 2, 3, 4, 5, 6)
    }
    features |= {
        f"bulk_{name}": volume_weight * value
        for name, value in _shape_features().items()
    }
    schema_stats_df = _table_shapes(columns_df)

    def with_features(df: DataFrame, stats_df: DataFrame) -> DataFrame:
        table_aggs = [
            F.max(name).alias(name) for name in stats_df.columns if name not in TABLE
        ]
        return with_key_aggregates(df, TABLE, table_aggs, facts=stats_df).withColumns(
            features
        )

    training_df = with_features(_timed_attempts(log_df), schema_stats_df).select(
        *TABLE, F.log("duration_ms").alias("label"), *features
    )
    training_df = Workspace(log_df.sparkSession).store(training_df)
    if training_df.isEmpty():
        return tables_df.withColumn("predicted_ms", F.lit(_DEFAULT_DURATION_MS))
    base_score = LinearModel.fit(
        LinearRegression(solver="normal", regParam=0.001), training_df, features
    ).score()
    residuals_df = training_df.groupBy(*TABLE).agg(
        (F.sum(F.col("label") - base_score) / (F.count("*") + 1)).alias("pace")
    )

    predicted_ms = F.exp(base_score + F.coalesce("pace", F.lit(0.0)))
    clamped_ms = F.least(F.greatest(predicted_ms, F.lit(1.0)), F.lit(_MAX_DURATION_MS))
    table_stats_df = schema_stats_df.unionByName(residuals_df, allowMissingColumns=True)
    return with_features(tables_df, table_stats_df).select(
        *tables_df.columns, clamped_ms.alias("predicted_ms")
    )


def backtest_duration_model(
    log_df: DataFrame, columns_df: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on attempts with a snapshot date before ``cutoff`` and predict durations for the held-out attempts."""
    is_training = F.col("snapshot_date") < date_literal(cutoff)
    predictions_df = with_predicted_durations(
        _timed_attempts(log_df.filter(~is_training)),
        log_df.filter(is_training),
        columns_df,
    )
    return predictions_df.select("attempt_id", "duration_ms", "predicted_ms")


def forecast_run_durations(
    lane_plan_df: DataFrame, log_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Forecast each database's next run duration: ``sequential_ms`` serially and ``planned_ms`` in parallel lanes."""
    predictions_df = with_predicted_durations(
        lane_plan_df.withColumnRenamed("catalog_rows", "row_count"), log_df, columns_df
    )
    return (
        predictions_df.groupBy("database_name", "lane")
        .agg(F.count("*").alias("tables"), F.sum("predicted_ms").alias("lane_ms"))
        .groupBy("database_name")
        .agg(
            F.sum("tables").alias("table_count"),
            F.sum("lane_ms").alias("sequential_ms"),
            F.max("lane_ms").alias("planned_ms"),
        )
    )


def predict_failure_risks(
    log_df: DataFrame, columns_df: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on attempts started before ``cutoff`` and predict the failure ``risk`` of each held-out attempt.

    The logistic regression uses the table's schema plus its size and failures on earlier days, so every risk is
    known before the day's run starts. It trains on one weighted example per table, day and outcome, so repeated
    retries do not inflate the training set. ``failed`` is the actual outcome.
    """
    daily_keys = [*TABLE, "day"]
    is_training = F.col("day") < date_literal(cutoff)
    day = F.to_date("started_at").alias("day")
    failed = has_status(FAILED).alias("failed")
    attempts_df = distinct_attempts(log_df, *TABLE, day, failed, "row_count")
    daily_df = attempts_df.groupBy(*daily_keys).agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("others"),
        F.max("row_count").alias("row_count"),
    )
    features = _shape_features() | _failure_history_features()
    features_df = (
        daily_df.join(_table_shapes(columns_df), TABLE, "left")
        .withColumns(features)
        .fillna(0)
    )
    features_df = Workspace(log_df.sparkSession).store(
        features_df.select(*daily_keys, "failures", "others", *features)
    )

    failure_count, non_failure_count = (
        features_df.filter(is_training).agg(F.sum("failures"), F.sum("others")).first()
    )
    risk = F.lit(1.0 if failure_count else 0.0)
    if failure_count and non_failure_count:
        weighted_labels = F.stack(
            F.lit(2), F.lit(1), "failures", F.lit(0), "others"
        ).alias("label", "weight")
        training_df = (
            features_df.filter(is_training)
            .select(*features, weighted_labels)
            .filter(F.col("weight") > 0)
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.005, maxIter=25, tol=1e-4
        )
        risk = 1 / (
            1 + F.exp(-LinearModel.fit(estimator, training_df, features).score())
        )

    risks_df = features_df.filter(~is_training).select(*daily_keys, risk.alias("risk"))
    scored_df = with_key_aggregates(
        attempts_df.filter(~is_training),
        daily_keys,
        [F.max("risk").alias("risk")],
        facts=risks_df,
    )
    return scored_df.select("attempt_id", "failed", "risk")


def _timed_attempts(log_df: DataFrame) -> DataFrame:
    timed_df = log_df.filter(
        has_status(WRITTEN) & (F.col("duration_ms") > 0) & (F.col("row_count") > 0)
    )
    return distinct_attempts(timed_df, *TABLE, "duration_ms", "row_count")


def _table_shapes(columns_df: DataFrame) -> DataFrame:
    data_type = F.col("data_type")
    return (
        filter_by_schema(columns_df)
        .groupBy(*TABLE)
        .agg(
            F.count("*").alias("column_count"),
            F.count_if(
                data_type.isin(*_LARGE_OBJECT_TYPES) | (F.col("max_length") == -1)
            ).alias("large_columns"),
            F.count_if(data_type.isin(*SQL_SERVER.variant_types)).alias(
                "variant_columns"
            ),
        )
    )


def _shape_features() -> dict[str, Column]:
    """Return schema feature expressions for a DataFrame left-joined to ``_table_shapes``."""
    column_count, large_object_count, variant_count = (
        F.coalesce(name, F.lit(0))
        for name in ("column_count", "large_columns", "variant_columns")
    )
    return {
        "width": F.log1p(column_count),
        "large_objects": F.log1p(large_object_count),
        "has_variant": (variant_count > 0).cast("double"),
        "uncatalogued": (column_count == 0).cast("double"),
    }


def _failure_history_features() -> dict[str, Column]:
    """Return failure rate and size features over preceding days. Expects one row per table and day."""
    table_window = Window.partitionBy(*TABLE).orderBy("day")
    history_window = table_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_rate = F.col("failures") / (F.col("failures") + F.col("others"))
    return {
        "last_failure_rate": F.lag(daily_rate).over(table_window),
        "recent_failure_rate": F.avg(daily_rate).over(
            table_window.rowsBetween(-_RECENT_DAYS, -1)
        ),
        "failure_rate": F.sum(daily_rate).over(history_window)
        / (F.count("*").over(history_window) + _PRIOR_SUCCESS_DAYS),
        "large_size": F.greatest(
            F.log10(F.max("row_count").over(history_window) / _LARGE_TABLE_ROWS),
            F.lit(0.0),
        ),
    }
