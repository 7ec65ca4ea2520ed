"""Run log views shared across reports.

The log has one record per table ingestion attempt (see ``varve.ingest.runlog.LOG_SCHEMA``). Records may
arrive late or more than once; records with the same ``attempt_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.ingest.runlog import ATTEMPT_ORDER, WRITTEN
from varve.lake.paths import SNAPSHOT_KEYS
from varve.operators.latest import get_latest_rows


def has_status(status: str) -> Column:
    return F.col("status") == status


def distinct_attempts(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate attempts, selecting only ``attempt_id`` and ``columns`` to avoid shuffling long error messages."""
    return log_df.select("attempt_id", *columns).distinct()


def latest_attempts(log_df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Return ``columns`` from the most recently started attempt for each key."""
    return get_latest_rows(
        log_df.select(*keys, *ATTEMPT_ORDER, *columns), keys, ATTEMPT_ORDER
    )


def row_count_series(log_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``row_count`` from a successful write for each table and snapshot date."""
    written_df = log_df.filter(has_status(WRITTEN) & F.col("row_count").isNotNull())
    return latest_attempts(written_df, SNAPSHOT_KEYS, "row_count").drop(*ATTEMPT_ORDER)
