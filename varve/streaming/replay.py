"""Replay a stored table through a streaming job to check its output on historical data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.runtime.sessions import proleptic_writer
from varve.runtime.storage import as_literal_glob
from varve.runtime.workspace import Workspace

_BATCH_COL = "replay_batch"


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data available since the offsets saved in ``checkpoint_dir``, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    *,
    runs: int = 2,
    batches_per_run: int = 2,
) -> None:
    """Replay ``df`` as a file stream through ``job``, which stops after each run and restarts from its checkpoint.

    Rows are assigned to batches round-robin, so duplicates are split across batches and data arrives out of order.
    """
    workspace = Workspace(df.sparkSession)
    storage = workspace.storage
    staging = workspace.path("pending")
    input_dir = workspace.path("inbox")
    batched_df = df.withColumn(
        _BATCH_COL,
        F.pmod(F.monotonically_increasing_id(), F.lit(runs * batches_per_run)),
    )
    proleptic_writer(batched_df).partitionBy(_BATCH_COL).parquet(staging)
    file_counts = {
        name: storage.usage(f"{staging}/{name}").files
        for name in storage.names(staging)
        if name.startswith(_BATCH_COL)
    }
    storage.make_folder(input_dir)

    for run in range(runs):
        batch_dirs = list(file_counts)[run::runs]
        for name in batch_dirs:
            workspace.folder.move(f"{staging}/{name}", f"{input_dir}/{name}")
        files_per_batch = (
            math.ceil(sum(map(file_counts.get, batch_dirs)) / batches_per_run) or 1
        )
        stream = (
            df.sparkSession.readStream.schema(df.schema)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
            .parquet(as_literal_glob(input_dir))
        )
        run_available_now(job(stream), workspace.path("progress"))
