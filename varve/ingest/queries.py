"""Named queries that run the ingest jobs against a new lake and report on its run log and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve import erp
from varve.functions.times import timestamp_ntz_literal
from varve.functions.totals import exact_sum
from varve.ingest.manifest import Manifest
from varve.ingest.runlog import read_run_log
from varve.lake.layout import LakeTable
from varve.lake.writer import FileFormat
from varve.runtime.sessions import create_literal_table
from varve.runtime.workspace import Workspace
from varve.sources.files import CataloguedFileSource, FileSource, read_exported_table

SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest after upserting the full run log in out-of-order batches, one of which is replayed."""
    log_df = read_exported_table(spark, data_dir, "ingest_log")
    is_recent = F.col("started_at") >= timestamp_ntz_literal(dt.date(2026, 1, 1))
    is_early = F.col("started_at") < timestamp_ntz_literal(
        dt.datetime(2025, 11, 3, 12, 5)
    )
    manifest = Manifest(spark, Workspace(spark).path("manifest"))
    for batch_filter in (is_recent, is_early, ~is_recent & ~is_early, is_early):
        manifest.upsert(log_df.filter(batch_filter))
    return manifest.read()
