"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import io
import itertools
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from varve.runtime.sessions import proleptic_writer, bind_to_session, clone_session
from varve.runtime.storage import Storage, as_literal_glob

# Shuffle files are not read again once a DataFrame is materialized, so cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each Arrow batch sent to Python is held twice in the executor's off-heap memory, and once more by the worker.
_BATCH_BYTES = 8_000_000

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varve-"))
    return sc.getCheckpointDir()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        workspace = Workspace(spark)
        path = workspace.path(f"{workspace.name}.zip")
        workspace.storage.write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


class Workspace:
    """A new, private scratch directory under the shared checkpoint directory.

    While ``store`` materializes a DataFrame, Python UDFs receive Arrow batches of about ``batch_bytes``.
    """

    def __init__(self, spark: SparkSession, batch_bytes: int = _BATCH_BYTES):
        self.spark = spark
        self.name = f"varve_{uuid.uuid4().hex}"
        self.storage = Storage(spark, get_checkpoint_dir(spark))
        self.folder = self.storage.claim(f"{self.storage.root}/{self.name}")
        self._numbers = itertools.count(1)
        self._small_batches = {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)
        }

    def path(self, name: str) -> str:
        return f"{self.folder.root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` to shared storage and read it back, truncating its lineage."""
        return self._write(bind_to_session(df, self._storing_session))[1]

    def close(self) -> None:
        """Delete the workspace directory. Its tables, and plans that depend on them, can no longer be read."""
        self.folder.remove(self.folder.root)

    def iterate(
        self,
        state: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        until: Column | Callable[[DataFrame], bool],
        retire: Column | None = None,
    ) -> DataFrame:
        """Apply ``step`` repeatedly until its result satisfies ``until``, a boolean aggregate or predicate function.

        Each iteration is materialized, so plans stay short and executor loss recomputes only part of one iteration.
        An aggregate is observed during the write, avoiding an extra scan. Rows matching ``retire`` are included in
        the result but excluded from later iterations, so they are written only once.
        """
        prev_paths: list[str] = []
        while True:
            observation, state = Observation(), step(state)
            path, state = self._write(
                state
                if callable(until)
                else state.observe(observation, until.alias("done"))
            )
            if retire is None and prev_paths:
                self.folder.remove(prev_paths.pop())
            if until(state) if callable(until) else observation.get["done"]:
                break
            prev_paths.append(path)
            state = state if retire is None else state.filter(~retire)
        if not prev_paths:
            return state
        return state.union(
            self.spark.read.schema(state.schema)
            .parquet(*map(as_literal_glob, prev_paths))
            .filter(retire)
        )

    @cached_property
    def _storing_session(self) -> SparkSession:
        return clone_session(self.spark, _SHUFFLE_CLEANUP_CONF | self._small_batches)

    def _write(self, df: DataFrame) -> tuple[str, DataFrame]:
        path = self.path(f"table-{next(self._numbers)}")
        proleptic_writer(df).parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(as_literal_glob(path))
