"""Tiled all-pairs comparison within buckets, with bounded task size and without materialising the pairs.

Each bucket is hash-partitioned into blocks. A tile pairs two blocks, or a block with itself, and bounds how much a task
holds in memory at a time. A tile emits only edges between matching rows, and no more edges than it has rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import map_batches

TILE_KEYS = ("bucket", "low", "high")


def replicate_to_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with the first ``partners`` blocks of its ``bucket``."""
    replicated = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partners - 1))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")


def map_tiles(
    df: DataFrame, kernel: Callable[[TileBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Repartition by tile and apply ``kernel`` to complete tiles, batching small tiles together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = _tile_start_offsets(rows)[-1]
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield from kernel(TileBatch(rows[:last_tile_start]))
        if pending:
            yield from kernel(TileBatch(pending[0]))

    return map_batches(
        df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block", "id"),
        process_partition,
        schema,
    )


class TileBatch:
    """A batch of ``rows`` containing one or more complete tiles."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)

    def sides(self) -> Iterator[tuple[range, range]]:
        """Yield the row ranges of each tile's two blocks. A pair is a row of the first and a later row of the second."""
        starts = _tile_start_offsets(self.rows)
        ends = np.append(starts[1:], len(self.rows))
        low_counts = np.add.reduceat(self["block"] == self["low"], starts)
        high_counts = np.add.reduceat(self["block"] == self["high"], starts)
        for start, end, n_low, n_high in zip(
            starts.tolist(), ends.tolist(), low_counts.tolist(), high_counts.tolist()
        ):
            if n_low and n_high and end - start > 1:
                yield range(start, start + n_low), range(end - n_high, end)


def _tile_start_offsets(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([rows[name].to_numpy() for name in TILE_KEYS])
    return np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
