"""Ingestion run metrics and reconciliation of the run log with the lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.names import ascii_lower
from varve.functions.sketches import quantile_sketch
from varve.functions.times import date_literal, format_compact_timestamp
from varve.functions.totals import sum_or_zero
from varve.ingest.runlog import (
    ATTEMPT_ORDER,
    CORRUPT_RECORD_MESSAGE,
    FAILED,
    SKIPPED_EMPTY,
    WRITTEN,
)
from varve.lake.paths import SNAPSHOT_KEYS, TABLE
from varve.operators.latest import get_latest_rows
from varve.reports.attempts import (
    distinct_attempts,
    has_status,
    latest_attempts,
    row_count_series,
)
from varve.reports.listing import get_stored_snapshots

# Maps error message substrings to known failure causes. The first match takes precedence.
KNOWN_CAUSES = {
    "driver not found": "missing_driver",
    "sql_variant": "variant_type",
    "permission denied": "permission",
    CORRUPT_RECORD_MESSAGE: "damaged_record",
}


def compute_snapshot_metrics(log_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return duration, row count and throughput for each snapshot's latest write, with file and byte counts."""
    duration = F.col("duration_ms")
    return (
        latest_attempts(
            log_df.filter(has_status(WRITTEN)),
            SNAPSHOT_KEYS,
            "duration_ms",
            "row_count",
        )
        .join(get_stored_snapshots(files_df), SNAPSHOT_KEYS, "left")
        .select(
            *SNAPSHOT_KEYS,
            format_compact_timestamp(F.col("started_at")).alias("run_stamp"),
            duration,
            "row_count",
            F.when(duration > 0, F.col("row_count") * 1000.0 / duration).alias(
                "rows_per_second"
            ),
            "file_count",
            "byte_count",
        )
        .fillna(0, ["file_count", "byte_count"])
    )


def summarize_runs(log_df: DataFrame) -> DataFrame:
    """Return each run's table counts by status, success rate (excluding skips) and whether it spans multiple dates."""
    written_count = F.count_if(has_status(WRITTEN))
    failed_count = F.count_if(has_status(FAILED))
    return (
        distinct_attempts(
            log_df,
            "database_name",
            "run_id",
            "status",
            "row_count",
            "started_at",
            "snapshot_date",
        )
        .groupBy("database_name", "run_id")
        .agg(
            written_count.alias("written"),
            F.count_if(has_status(SKIPPED_EMPTY)).alias("skipped"),
            failed_count.alias("failed"),
            F.try_divide(written_count, written_count + failed_count).alias(
                "success_rate"
            ),
            sum_or_zero(F.when(has_status(WRITTEN), F.col("row_count"))).alias(
                "rows_written"
            ),
            F.min("started_at").alias("started_at"),
            (F.min("snapshot_date") != F.max("snapshot_date")).alias(
                "split_over_dates"
            ),
        )
    )


def summarize_failures_by_cause(log_df: DataFrame) -> DataFrame:
    """Aggregate failed attempts, affected tables and runs, and time lost by database and cause."""
    message = ascii_lower("error_message")
    matches = [
        F.when(message.contains(phrase), cause)
        for phrase, cause in KNOWN_CAUSES.items()
    ]
    cause = F.coalesce(*matches, F.lit("other")).alias("cause")
    return (
        distinct_attempts(
            log_df.filter(has_status(FAILED)),
            *TABLE,
            "run_id",
            "duration_ms",
            "started_at",
            cause,
        )
        .groupBy("database_name", "cause")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("table_name").alias("table_count"),
            F.count_distinct("run_id").alias("run_count"),
            sum_or_zero("duration_ms").alias("lost_ms"),
            F.max("started_at").alias("last_failed_at"),
        )
    )


def compute_duration_percentiles(
    log_df: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentile (0.1% rank error) and maximum durations of successful writes. A null database means all."""
    timed_df = log_df.filter(has_status(WRITTEN) & F.isnotnull("duration_ms"))
    ranks = F.lit([percent / 100 for percent in percents])
    percentiles = F.kll_sketch_get_quantile_bigint(
        quantile_sketch(F.col("duration_ms")), ranks
    )
    return (
        distinct_attempts(timed_df, "database_name", "duration_ms")
        .rollup("database_name")
        .agg(
            F.count("*").alias("attempts"),
            *(
                percentiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def detect_row_count_anomalies(
    log_df: DataFrame, lookback: int = 5, factor: int = 2
) -> DataFrame:
    """Find snapshots with over ``factor`` times more or fewer rows than the median of the previous ``lookback``.

    This detects duplicated or truncated loads. Using the median avoids a false positive the week after a bad load.
    """
    lookback_window = (
        Window.partitionBy(*TABLE).orderBy("snapshot_date").rowsBetween(-lookback, -1)
    )
    recent_counts = F.col("recent")
    row_count, baseline = (
        F.col(name).cast("decimal(20,0)") for name in ("row_count", "baseline_rows")
    )
    direction = F.when(row_count > baseline * factor, "jump").when(
        row_count * factor < baseline, "drop"
    )
    return (
        row_count_series(log_df)
        .withColumn("recent", F.collect_list("row_count").over(lookback_window))
        .filter(F.size(recent_counts) == lookback)
        .select(
            *SNAPSHOT_KEYS,
            "row_count",
            F.get(F.sort_array(recent_counts), lookback // 2).alias("baseline_rows"),
        )
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def compute_freshness(
    tables_df: DataFrame, log_df: DataFrame, as_of_date: dt.date, max_age_days: int = 7
) -> DataFrame:
    """Compute the age of each table's latest snapshot and its row count difference from ``catalog_rows``."""
    written_df = log_df.filter(
        has_status(WRITTEN) & (F.col("snapshot_date") <= date_literal(as_of_date))
    )
    latest_df = get_latest_rows(
        written_df.select(*SNAPSHOT_KEYS, *ATTEMPT_ORDER, "row_count"),
        TABLE,
        ["snapshot_date", *ATTEMPT_ORDER],
    )
    age = F.datediff(date_literal(as_of_date), "snapshot_date")
    return tables_df.join(latest_df, TABLE, "left").select(
        *TABLE,
        "catalog_rows",
        F.col("snapshot_date").alias("last_snapshot"),
        F.col("row_count").alias("snapshot_rows"),
        age.alias("age_days"),
        (F.col("catalog_rows") - F.col("row_count")).alias("row_gap"),
        F.when(age.isNull(), "never")
        .when(age > max_age_days, "stale")
        .otherwise("fresh")
        .alias("freshness"),
    )


def find_missing_weeks(
    log_df: DataFrame, files_df: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Find the weeks from ``start_date`` to ``end_date``, inclusive, in which a logged table has no data in the lake.

    A table is expected from the week it first appears in the log. ``last_status`` explains each missing week:
    the table was empty, its ingestion failed, it was ``not_run``, or it was ``written`` and then lost.
    """
    week_keys = [*TABLE, "week_start"]
    week_start = F.trunc("snapshot_date", "week")
    attempts_df = latest_attempts(
        log_df.withColumn("week_start", week_start), week_keys, "status"
    )
    stored_weeks_df = get_stored_snapshots(files_df).select(
        *TABLE, week_start.alias("week_start")
    )

    first_week = F.col("first_due")
    last_week = F.trunc(date_literal(end_date), "week")
    return (
        log_df.groupBy(*TABLE)
        .agg(
            F.trunc(
                F.greatest(F.min("snapshot_date"), date_literal(start_date)), "week"
            ).alias("first_due")
        )
        .filter(first_week <= last_week)
        .select(
            *TABLE,
            F.explode(
                F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))
            ).alias("week_start"),
        )
        .join(stored_weeks_df, week_keys, "anti")
        .join(attempts_df, week_keys, "left")
        .select(*week_keys, F.coalesce("status", F.lit("not_run")).alias("last_status"))
    )


def reconcile(log_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Compare the log with the lake to find ``lost``, ``unlogged`` and ``uncommitted`` (no commit marker) snapshots."""
    attempt_count = F.count_distinct("attempt_id").alias("written_attempts")
    logged_df = (
        log_df.filter(has_status(WRITTEN)).groupBy(*SNAPSHOT_KEYS).agg(attempt_count)
    )
    count_cols = ["written_attempts", "file_count", "byte_count"]
    finding = (
        F.when(F.isnull("file_count"), "lost")
        .when(F.isnull("written_attempts"), "unlogged")
        .when(F.isnull("committed_at"), "uncommitted")
    )
    return (
        logged_df.join(get_stored_snapshots(files_df), SNAPSHOT_KEYS, "full")
        .select(*SNAPSHOT_KEYS, finding.alias("finding"), *count_cols)
        .filter(F.col("finding").isNotNull())
        .fillna(0, count_cols)
    )
