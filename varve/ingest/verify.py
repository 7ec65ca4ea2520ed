"""Row-level verification of a stored snapshot against its source. No primary key is required."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.functions.totals import sum_or_zero
from varve.lake.layout import LakeTable
from varve.lake.reader import read_snapshots
from varve.lake.writer import FileFormat
from varve.runtime.sessions import proleptic_writer
from varve.runtime.storage import as_literal_glob

_SOURCE = "source_copies"
_LAKE = "lake_copies"
_DATE = "_varve_date"


@dataclass(frozen=True)
class VerificationResult:
    """``differences`` lists rows with mismatched occurrence counts; ``summary`` is one row of totals and ``passed``."""

    differences: DataFrame
    summary: DataFrame


def count_row_occurrences(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on both sides, as ``source_copies`` and ``lake_copies``.

    The comparison is null-safe and uses full rows rather than hashes. It takes a single shuffle, with duplicate
    rows combined map-side.
    """
    union_df = source_df.withColumns({_SOURCE: F.lit(1), _LAKE: F.lit(0)}).unionByName(
        lake_df.withColumns({_SOURCE: F.lit(0), _LAKE: F.lit(1)})
    )
    return union_df.groupBy(*map(column, source_df.columns)).agg(
        F.sum(_SOURCE).alias(_SOURCE), F.sum(_LAKE).alias(_LAKE)
    )


def verify_snapshot(
    source_df: DataFrame,
    table: LakeTable,
    snapshot_date: dt.date,
    differences_path: str,
) -> VerificationResult:
    """Compare the snapshot for ``snapshot_date`` with ``source_df`` and write mismatched rows to a new folder.

    After matching equal rows one to one, ``missing_rows`` counts unmatched source rows and ``extra_rows`` counts
    unmatched snapshot rows. A missing snapshot is treated as empty; one with different columns raises an error.
    """
    snapshots = table.snapshots(snapshot_date, snapshot_date)
    file_format = FileFormat.of(snapshots[0]) if snapshots else FileFormat()
    source_df = file_format.as_stored(source_df)
    schema = None if snapshots else source_df.schema
    lake_df = read_snapshots(table, snapshots, schema=schema, date_column=_DATE).drop(
        _DATE
    )

    mismatched_df = count_row_occurrences(source_df, lake_df).filter(
        F.col(_SOURCE) != F.col(_LAKE)
    )
    proleptic_writer(mismatched_df).parquet(differences_path)
    differences_df = source_df.sparkSession.read.schema(mismatched_df.schema).parquet(
        as_literal_glob(differences_path)
    )

    count_diff = F.col(_SOURCE) - F.col(_LAKE)
    missing = F.col("missing_rows")
    extra = F.col("extra_rows")
    lake_rows = F.col("lake_rows")
    summary_df = (
        differences_df.select(count_diff.alias("surplus"))
        .unionByName(
            lake_df.agg(F.count("*").alias("stored")), allowMissingColumns=True
        )
        .agg(
            sum_or_zero("stored").alias("lake_rows"),
            sum_or_zero(F.greatest("surplus", F.lit(0))).alias("missing_rows"),
            sum_or_zero(F.greatest(-F.col("surplus"), F.lit(0))).alias("extra_rows"),
        )
        .select(
            (lake_rows + missing - extra).alias("source_rows"),
            "*",
            (missing + extra == 0).alias("passed"),
        )
    )
    return VerificationResult(differences_df, summary_df)
