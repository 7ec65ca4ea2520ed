"""Fixed-size, mergeable sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Sketch sizes. Distinct counts have a standard error of about 0.6%, and quantiles a rank error below 0.1%.
_DISTINCT_SKETCH_BITS = 15
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_GROUPS = 1000


def group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Bucket rows by partition id for a two-stage aggregation, so no single task has to merge every sketch."""
    return df.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("task_group"))


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first to support every data type and to count empty strings, which the sketch would skip.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
    )


def quantile_sketch(number: Column) -> Column:
    """Build a KLL sketch of an integer column, or null if it has no non-null values.

    ``percentile_approx`` is unsuitable because it uses doubles, which lose precision for ids above 2^53.
    """
    return F.when(
        F.count(number) > 0, F.kll_sketch_agg_bigint(number, _QUANTILE_SKETCH_SIZE)
    )


def merge_quantile_boundaries(sketch_column: str, num_buckets: int) -> Column:
    """Merge KLL sketches into ``num_buckets - 1`` approximate quantile boundaries, or null if there are no sketches."""
    if num_buckets < 2:
        raise ValueError("cuts need at least two parts")
    ranks = F.lit([i / num_buckets for i in range(1, num_buckets)])
    return F.when(
        F.count(sketch_column) > 0,
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint(sketch_column), ranks),
    )
