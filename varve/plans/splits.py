"""Choose the partition column and split points for a parallel read, usually from the table's latest snapshot.

All functions use fixed-size sketches, so input rows are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.functions.sketches import (
    distinct_sketch,
    group_by_partition_bucket,
    merge_quantile_boundaries,
    quantile_sketch,
)
from varve.functions.totals import aggregate_into_rows, sum_or_zero


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count`` and an approximate ``distinct_estimate`` for each column."""

    def build_profile_aggs(index: int, name: str) -> list[Column]:
        return [
            F.lit(name).alias("column_name"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(F.col("rows") - F.col(f"filled_{index}")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}")).alias(
                "distinct_estimate"
            ),
        ]

    sketches_df = _build_partial_sketches(df, df.columns, distinct_sketch)
    return aggregate_into_rows(
        sketches_df, (build_profile_aggs(*entry) for entry in enumerate(df.columns))
    )


def compute_split_points(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return ``num_partitions - 1`` split points that divide each integer column's non-null rows about equally.

    Every split point is a value from the column, and a frequent value may appear as several split points.
    """

    def build_quantile_aggs(index: int, name: str) -> list[Column]:
        return [
            F.lit(name).alias("column_name"),
            merge_quantile_boundaries(f"sketch_{index}", num_partitions).alias("cuts"),
            F.sum(f"filled_{index}").alias("filled_rows"),
        ]

    sketches_df = _build_partial_sketches(df, columns, quantile_sketch)
    return (
        aggregate_into_rows(
            sketches_df, (build_quantile_aggs(*entry) for entry in enumerate(columns))
        )
        .select(
            "column_name",
            F.posexplode("cuts").alias("cut_no", "cut_value"),
            "filled_rows",
        )
        .withColumn("cut_no", F.col("cut_no") + 1)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.02
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_support`` of all rows, as strings with row counts.

    The first pass keeps ``2 / min_support`` candidates per column, which are guaranteed to include every such value
    (Misra and Gries, 1982). The second pass counts each candidate exactly and groups all other rows together.
    """
    aliases = {name: f"value_{index}" for index, name in enumerate(columns)}
    values_df = df.select(
        *(column(name).alias(alias) for name, alias in aliases.items())
    )
    freq_items_df = values_df.stat.freqItems(list(aliases.values()), min_support / 2)
    candidates = freq_items_df.select(
        *(F.array_compact(name).cast("array<string>") for name in freq_items_df.columns)
    ).first()

    def build_candidate_struct(name: str, candidate_values: list[str]) -> Column:
        value = F.col(aliases[name]).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(value.isin(candidate_values), value).alias("key_value"),
        )

    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        values_df.select(
            F.inline(F.array(*map(build_candidate_struct, columns, candidates)))
        )
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("share", F.col("estimated_rows") / total_rows)
        .filter(F.isnotnull("key_value") & (F.col("share") >= min_support))
        .drop("share")
    )


def _build_partial_sketches(
    df: DataFrame, columns: Sequence[str], sketch_fn: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate each partition bucket into ``rows`` and, for column n, ``filled_n`` (non-null count) and ``sketch_n``."""
    return group_by_partition_bucket(df).agg(
        F.count("*").alias("rows"),
        *(
            F.count(column(name)).alias(f"filled_{index}")
            for index, name in enumerate(columns)
        ),
        *(
            sketch_fn(column(name)).alias(f"sketch_{index}")
            for index, name in enumerate(columns)
        ),
    )
