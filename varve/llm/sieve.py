"""A bitmap pre-filter (single-hash Bloom filter) that keeps non-matching rows out of a join's shuffle.

Cleaning a corpus changes a minority of its documents, but joining the results back would shuffle every text. A bitmap
of hashed keys rules out most unaffected rows at scan time. It only routes rows: the exact join handles false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 64


def might_contain(value: Column, keys: DataFrame, max_bytes: int = 2**25) -> Column:
    """Test whether ``value`` may be in the single column of ``keys``, with a false positive rate of about 1/64.

    There are no false negatives and the result is never null. Null is treated as a regular key. ``keys`` is evaluated
    eagerly, twice. The collected and broadcast bitmap is capped at ``max_bytes``: beyond one key per 8 bytes the false
    positive rate rises, reaching about 50% at six keys per byte.
    """
    (key_field,) = keys.schema
    n_words = max(min(keys.count() * _BITS_PER_KEY // 64, max_bytes // 8), 1)

    def to_bit_index(key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast(key_field.dataType)), F.lit(64 * n_words))

    bit_index = F.col("place")
    nonzero_words = (
        keys.select(to_bit_index(keys[0]).alias("place"))
        .groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
                )
            ).alias("bits")
        )
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def is_bit_set(bit_indices: pa.Array) -> pa.Array:
        indices = bit_indices.to_numpy()
        return pa.array(
            (broadcast_bitmap.value[indices >> 6] >> (indices & 63) & 1).astype(bool)
        )

    return F.arrow_udf(is_bit_set, "boolean")(to_bit_index(value))
