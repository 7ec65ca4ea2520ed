"""Running vectorised code on Arrow batches in bounded memory, and the ragged arrays that such code works on."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.runtime.workspace import ship_library

SLICE_SIZE = 2**21


def sanitize_text(name: str = "text") -> Column:
    """The column as valid UTF-8, and empty where it is null."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def temp_column_name() -> str:
    """A name for a working column that no input can have."""
    return f"_varve_{uuid.uuid4().hex}"


def make_vectorised_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_SIZE,
    rows: int = 2**14,
) -> Callable[[Column | str], Column]:
    """A column function that hands ``kernel`` its texts or lists in `slices` and joins up the answers."""
    ship_library(spark)

    def run(values: pa.Array) -> pa.Array:
        answers = pa.concat_arrays(
            [kernel(values[part]) for part in iter_slices(values, size, rows)]
        )
        # Workers outlive their tasks. What NumPy has freed is held by the system's allocator, not by Arrow's.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return answers

    run.__name__ = kernel.__name__
    return F.arrow_udf(run, returns)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a kernel of this package."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(kernel, schema)


def expand_struct(rows: DataFrame, result: Column) -> DataFrame:
    """``rows`` with the fields of the struct ``result`` as columns, replacing any of the same names."""
    name = temp_column_name()
    # Behind a generator, a later filter on a field cannot make Spark compute the struct a second time.
    rows = rows.withColumn(name, F.explode(F.array(result)))
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def iter_slices(
    values: pa.Array, size: int = SLICE_SIZE, rows: int = 2**14
) -> Iterator[slice]:
    """Consecutive runs of about ``size`` bytes or list items, and about ``rows`` values at most.

    A value that is longer than ``size`` stands alone.
    """
    lengths = get_value_lengths(values)
    filled = np.cumsum(np.maximum(lengths, size // rows)) // size
    cuts = np.flatnonzero((np.diff(filled) > 0) | (lengths[:-1] > size)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *cuts.tolist(), len(values)])
    )


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each text or the items of each list; 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def get_byte_view(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, end to end, without copying them."""
    texts = texts.cast(pa.binary())
    _, bounds, data = texts.buffers()
    first, last = np.frombuffer(bounds, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``data`` as binary values, each from one of ``starts`` up to the next."""
    bounds = np.append(starts, data.nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive runs of these ``lengths`` starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, its position in its run."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive runs of ``values``; 0 for an empty run. Booleans are counted."""
    filled = lengths > 0
    found = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    sums = np.zeros(len(lengths), found.dtype)
    sums[filled] = found
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.Array:
    """Consecutive runs of ``values`` as an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
