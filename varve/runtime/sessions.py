"""``SparkSession`` helpers for isolated configuration, small literal DataFrames and concurrent jobs."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, SparkNoSuchElementException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Disable calendar rebasing so that even very old dates and timestamps are written to Parquet unchanged.
PROLEPTIC_WRITES = {
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a session with the config of ``spark`` plus ``overrides``, without affecting other jobs on ``spark``."""
    with contextlib.suppress(SparkNoSuchElementException):
        if all(spark.conf.get(key) == value for key, value in overrides.items()):
            return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A session may list configs that were set too late to apply to the running application. Spark rejects those.
        with contextlib.suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan as ``df`` that runs with the config of ``session``."""
    if df.sparkSession is session:
        return df
    view = f"varve_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to keep the view's plan distinct from the caller's.
    df.where("true").createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def proleptic_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for internal tables that preserves dates and timestamps under any cluster rebase mode."""
    return bind_to_session(df, clone_session(df.sparkSession, PROLEPTIC_WRITES)).write


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return (
            spark.range(0)
            .select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in struct
                )
            )
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_jobs_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Run ``func``, which submits Spark jobs, on up to ``max_workers`` items at a time, in the given order.

    The jobs inherit the caller's job group, tags and scheduler pool.
    """
    if max_workers == 1:
        return [func(item) for item in items]
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
