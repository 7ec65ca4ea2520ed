"""Named queries over the head office's partner and receivable snapshot histories."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve import erp
from varve.functions.names import ascii_lower
from varve.functions.totals import exact_sum
from varve.lake.layout import Lake
from varve.lake.reader import read_as_of
from varve.lake.writer import write_snapshot
from varve.operators import as_of, changes, quality, recovery, trends
from varve.operators.current import CurrentState
from varve.runtime.workspace import Workspace
from varve.sources.files import read_exported_table, read_exported_tables

MONTH_ENDS = (
    dt.date(2025, 8, 31),
    dt.date(2025, 9, 30),
    dt.date(2025, 10, 31),
    dt.date(2025, 11, 30),
    dt.date(2025, 12, 31),
    dt.date(2026, 1, 31),
    dt.date(2026, 2, 28),
)


def snapshot_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receivable counts and totals per snapshot and status, with the change since the previous snapshot."""
    return trends.aggregate_by_snapshot(
        read_exported_table(spark, data_dir, "receivable_history"),
        erp.RECEIVABLE_RECORD.only("status", "amount", "paid_amount"),
        groups={"status": ascii_lower(F.trim("status"))},
        aggregates={
            "receivable_count": F.count("*"),
            "amount_total": exact_sum(_coalesce_zero("amount"), 4),
            "paid_total": exact_sum(_coalesce_zero("paid_amount"), 4),
        },
        changes={"amount_change": "amount_total"},
    )


def database_as_of_report(
    spark: SparkSession, data_dir: str, days: tuple[dt.date, ...] = MONTH_ENDS
) -> DataFrame:
    """Return the outstanding balance per region, using receivables and partners as of each date in ``days``."""
    receivables, partners = read_exported_tables(
        spark, data_dir, "receivable_history", "partner_history"
    )
    balance = (_coalesce_zero("amount") - _coalesce_zero("paid_amount")).cast(
        "decimal(38,4)"
    )
    return as_of.aggregate_as_of(
        days,
        receivables,
        erp.RECEIVABLE_RECORD.only("partner_id", "amount", "paid_amount"),
        partners,
        erp.PARTNER_RECORD.only("region_code"),
        measures={"balance_total": balance},
    ).withColumnsRenamed(
        {
            "facts_date": "receivables_date",
            "dimensions_date": "partners_date",
            "record_count": "receivable_count",
        }
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock movement to its partner's segment and credit limit from the snapshot as of that date."""
    moves, partners = read_exported_tables(
        spark, data_dir, "stock_moves", "partner_history"
    )
    return as_of.join_attributes_as_of(
        moves.select("move_id", "partner_id", "moved_at"),
        F.to_date("moved_at"),
        partners,
        erp.PARTNER_RECORD.only("segment", "credit_limit"),
    ).withColumnRenamed("found", "partner_found")


def snapshot_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receivables whose debtor is missing from the as-of partner snapshot, with the reason."""
    receivables, partners = read_exported_tables(
        spark, data_dir, "receivable_history", "partner_history"
    )
    orphans = as_of.find_orphaned_references(
        receivables, erp.RECEIVABLE_RECORD, partners, erp.PARTNER_RECORD
    )
    return orphans.withColumnsRenamed(
        {"parents_date": "partners_date", "record_count": "receivable_count"}
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners that changed in the source since the latest snapshot, with their changed columns."""
    history, partners = read_exported_tables(
        spark, data_dir, "partner_history", "partners"
    )
    return changes.diff_since_last_snapshot(history, partners, erp.PARTNER_RECORD)


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive receivable snapshots."""
    return changes.build_change_feed(
        read_exported_table(spark, data_dir, "receivable_history"),
        erp.RECEIVABLE_RECORD,
    )


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per partner version with its validity period (SCD Type 2)."""
    return changes.versions(
        read_exported_table(spark, data_dir, "partner_history"), erp.PARTNER_RECORD
    )


def current_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every partner ever seen, after merging this week's snapshot and rerunning the merge."""
    history, partners = read_exported_tables(
        spark, data_dir, "partner_history", "partners"
    )
    state = CurrentState(spark, Workspace(spark).path("partners"), erp.PARTNER_RECORD)
    state.seed(history)
    for _ in range(2):
        # Current source data takes precedence over any snapshot dated after the run.
        state.merge(partners, erp.RUN_DATE, allow_older=True)
    return state.read()


def snapshot_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the receivable snapshots deduplicated by id, quarantine the duplicates, and return counts of both."""
    root = Workspace(spark).path("lake")
    clean_table, quarantine_table = (
        Lake(spark, root, layer).table(erp.HEAD_OFFICE_DATABASE, "receivables")
        for layer in ("clean", "quarantine")
    )
    history = read_exported_table(spark, data_dir, "receivable_history")
    return quality.deduplicate(
        history, erp.RECEIVABLE_RECORD, clean_table, quarantine_table
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of each business column per receivable snapshot."""
    history = read_exported_table(spark, data_dir, "receivable_history")
    return quality.profile_columns(
        history, [*erp.RECEIVABLE_RECORD.keys, *erp.RECEIVABLE_RECORD.attributes]
    )


def unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each partner and receivable snapshot that are unchanged from the previous snapshot."""
    unchanged_counts = [
        quality.count_unchanged_rows(read_exported_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("partner_history", "receivable_history")
    ]
    return reduce(DataFrame.union, unchanged_counts)


def history_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receivable and debtor counts over windows of snapshots, using only stored sketches."""
    history = read_exported_table(spark, data_dir, "receivable_history")
    sketches = trends.build_distinct_sketches(
        history, "receivables", ["receivable_id", "partner_id"]
    )
    return (
        Workspace(spark)
        .store(sketches)
        .select(
            "snapshot_date",
            "row_count",
            trends.rolling_distinct_count("receivable_id").alias("receivables_to_date"),
            trends.rolling_distinct_count("partner_id").alias("partners_to_date"),
            trends.rolling_distinct_count("partner_id", days=28).alias(
                "partners_28_days"
            ),
        )
    )


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))
