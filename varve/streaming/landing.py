"""Streaming ingestion of an append-only table into date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.functions.names import column
from varve.lake.layout import LakeTable
from varve.lake.paths import date_parts


def write_daily_partitions(
    stream: DataFrame,
    table: LakeTable,
    time_column: str,
    compression: str = "snappy",
    files_per_day: int = 8,
) -> DataStreamWriter:
    """Return a writer that appends each row to the date partition for its ``time_column``, however late it arrives.

    Spark's file sink logs the files of every committed batch, which gives exactly-once semantics across restarts.
    The lake reader uses that log, so orphaned files from a lost executor are never read.

    Each micro-batch adds at most ``files_per_day`` files per date partition, regardless of row order, and a skewed
    date is split across that many tasks. Rows are salted by content hash, so a retried task receives the same rows.
    """
    event_date = F.coalesce(
        column(time_column).cast("date"),
        F.raise_error(f"{time_column} must not be null"),
    )
    partition_cols = date_parts(event_date, table.folder_prefix(stream.columns))
    row_hash = F.xxhash64(
        *(column(name) for name, dtype in stream.dtypes if "map<" not in dtype)
    )
    salted_df = stream.withColumns(partition_cols).repartition(
        *partition_cols, F.pmod(row_hash, F.lit(files_per_day))
    )
    writer = salted_df.writeStream.format("parquet").partitionBy(*partition_cols)
    return writer.options(path=table.root, compression=compression)
