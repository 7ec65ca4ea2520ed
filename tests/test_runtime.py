from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import to_multiset, local_path, get_physical_plan, collect_row_counts
from varve.lake.queries import legacy_calendar_write
from varve.runtime.sessions import run_jobs_concurrently, bind_to_session, clone_session
from varve.runtime.storage import Storage
from varve.runtime.workspace import Workspace
from varve.streaming.queries import stream_hourly_load


def test_workspace_is_created_in_shared_checkpoint_dir(spark):
    assert local_path(Workspace(spark).folder.root).parent == local_path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_preserves_ancient_dates_in_legacy_rebase_mode(spark):
    session = clone_session(
        spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY"}
    )
    calendar_gap_df = session.sql("SELECT DATE '1582-10-10' AS day")
    assert collect_row_counts(
        Workspace(session).store(calendar_gap_df)
    ) == collect_row_counts(calendar_gap_df)


def test_deletes_are_restricted_to_newly_created_folder(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    (tmp_path / "mine-not").mkdir()
    with pytest.raises(FileExistsError):
        storage.claim(f"{tmp_path}/mine-not")

    owned_folder = storage.claim(f"{tmp_path}/mine")
    for path in (f"{tmp_path}/mine-not", f"{tmp_path}/mine/../mine-not", str(tmp_path)):
        with pytest.raises(PermissionError):
            owned_folder.remove(path)
    assert (tmp_path / "mine-not").exists()


def test_iterate_retains_only_final_iteration_output(spark):
    workspace = Workspace(spark)
    result_df = workspace.iterate(
        spark.range(2),
        lambda df: df.withColumn("id", F.col("id") + 1),
        F.max("id") == 4,
    )
    assert collect_row_counts(result_df) == to_multiset((3,), (4,))
    assert len(workspace.storage.names(workspace.folder.root)) == 1


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    SparkSession.builder.config("spark.executor.memory", "1g").getOrCreate()
    assert clone_session(spark, {"spark.sql.session.timeZone": "UTC"}) is not spark

    parent = spark.newSession()
    parent.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    child = clone_session(parent, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert child.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert parent.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_bind_to_session_preserves_cache(spark):
    cached_df = spark.range(11).cache()
    try:
        bound_df = bind_to_session(cached_df, spark.newSession())
        assert (
            cached_df.storageLevel.useMemory
            and "InMemoryTableScan" in get_physical_plan(bound_df)
        )
    finally:
        cached_df.unpersist()


def test_concurrent_jobs_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "ingest")
    try:
        results = run_jobs_concurrently(
            spark,
            lambda item: (item, sc.getLocalProperty("spark.scheduler.pool")),
            range(5),
            3,
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [(item, "ingest") for item in range(5)]


@pytest.mark.parametrize("query", [legacy_calendar_write, stream_hourly_load])
def test_job_config_overrides_do_not_affect_active_session(spark, test_data, query):
    spark.createDataFrame([("makes this session the active one",)])
    conf_before = SparkSession.active().conf.getAll
    query(spark, str(test_data / "sf0.001")).collect()
    assert SparkSession.active().conf.getAll == conf_before
