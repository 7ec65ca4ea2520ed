"""Constants and helpers for the ERP deployment that the named queries (each package's ``queries`` module) target.

The head office and each branch have a database that is copied every Monday. A named query takes a SparkSession
and the directory of exported ERP tables; the rest of the library does not depend on these names and dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from varve.lake.layout import Lake, LakeTable
from varve.lake.writer import write_history
from varve.operators.latest import Record
from varve.runtime.workspace import Workspace

HEAD_OFFICE_DATABASE = "erp_main"
SERVED_TABLES = ("custom_fields", "partners", "stock_moves")

FIRST_RUN_DATE = dt.date(2025, 9, 1)
LAST_RUN_DATE = dt.date(2026, 2, 23)
RUN_DATE = dt.date(2026, 3, 2)

PARTNER_RECORD = Record(
    keys=("partner_id",),
    attributes=(
        "trade_name",
        "region_code",
        "segment",
        "credit_limit",
        "is_active",
        "payment_days",
    ),
)
RECEIVABLE_RECORD = Record(
    keys=("receivable_id",),
    attributes=("partner_id", "status", "amount", "paid_amount", "due_on"),
)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on shared storage. Named queries write only to scratch lakes."""
    return Lake(spark, Workspace(spark).path("lake"))


def create_lake_table(df: DataFrame, name: str, lake: Lake | None = None) -> LakeTable:
    """Return the head office table ``name`` with its schema taken from ``df``, in a new scratch lake by default."""
    return (lake or create_scratch_lake(df.sparkSession)).table(
        HEAD_OFFICE_DATABASE, name, df.drop("snapshot_date").schema
    )


def write_history_table(
    history_df: DataFrame, name: str, lake: Lake | None = None
) -> LakeTable:
    """Write an exported history to the head office table ``name``, one folder per snapshot date."""
    table = create_lake_table(history_df, name, lake)
    write_history(history_df, table)
    return table
