"""Load-balance each database's tables across a fixed number of connections (lanes)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.skew import with_key_aggregates
from varve.runtime.workspace import Workspace

_BUCKET_KEYS = ["database_name", "bucket"]


def assign_lanes(
    table_sizes_df: DataFrame, lanes: int = 4, buckets: int = 256
) -> DataFrame:
    """Add a ``lane`` and its total ``lane_rows`` to each (``database_name``, ``table_name``, ``catalog_rows``) row.

    Each lane is seeded with one of the database's largest tables. The remaining tables are assigned by their
    cumulative starting row offset, filling each lane to a common target load. A lane therefore holds only its
    seed table, or at most an even share plus one non-seed table. This matches the guarantee of greedy
    longest-processing-time (LPT) scheduling without its sequential pass.

    Running sums are computed over ``buckets`` hash buckets per database, so no database has to fit in one task.
    """
    row_count = F.col("catalog_rows")
    bucket = F.pmod(F.xxhash64("table_name"), F.lit(buckets)).alias("bucket")
    tables_df = Workspace(table_sizes_df.sparkSession).store(
        table_sizes_df.select("database_name", "table_name", row_count, bucket)
    )

    seed_lane = F.nullif(
        F.array_position("opener_names", F.col("table_name")), F.lit(0)
    ).cast("int")
    non_seed_rows = F.when(F.isnull("opens"), row_count).otherwise(0)
    bucket_window = Window.partitionBy(*_BUCKET_KEYS).orderBy("table_name")
    start_offset = (
        F.col("bucket_start") + F.sum(non_seed_rows).over(bucket_window) - non_seed_rows
    )
    offset_lane = F.lit(lanes) - F.size(
        F.filter("lane_ends", lambda end_offset: end_offset <= F.col("start"))
    )
    assigned_df = (
        tables_df.join(_compute_lane_boundaries(tables_df, lanes), _BUCKET_KEYS)
        .withColumn("opens", seed_lane)
        .withColumn("start", start_offset)
        .select(
            *_BUCKET_KEYS,
            "table_name",
            row_count,
            F.coalesce("opens", offset_lane).alias("lane"),
        )
    )
    assigned_df = with_key_aggregates(
        assigned_df,
        ["database_name", "lane"],
        [F.sum(row_count).alias("lane_rows")],
        salts=buckets,
    )
    return assigned_df.select(
        "database_name", "table_name", row_count, "lane", "lane_rows"
    )


def _compute_lane_boundaries(tables_df: DataFrame, lanes: int) -> DataFrame:
    """Return each bucket's starting row offset, along with its database's seed tables and the end offsets of all
    lanes but the last.

    Lanes are filled in ascending order of seed table size.
    """
    database_window = Window.partitionBy("database_name")
    seeds_df = (
        tables_df.withColumn(
            "rank",
            F.row_number().over(
                database_window.orderBy(F.desc("catalog_rows"), "table_name")
            ),
        )
        .filter(F.col("rank") <= lanes)
        .groupBy("database_name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "table_name", "catalog_rows", "bucket"))
            ).alias("largest")
        )
    )
    bucket_seeds = F.filter("largest", lambda table: table["bucket"] == F.col("bucket"))
    bucket_totals_df = (
        tables_df.groupBy(*_BUCKET_KEYS)
        .agg(F.sum("catalog_rows").alias("rows"))
        .join(seeds_df, "database_name")
        .withColumn(
            "poured",
            F.aggregate(
                bucket_seeds,
                F.col("rows"),
                lambda acc, table: acc - table["catalog_rows"],
            ),
        )
    )
    offsets_df = bucket_totals_df.select(
        *_BUCKET_KEYS,
        (
            F.sum("poured").over(database_window.orderBy("bucket")) - F.col("poured")
        ).alias("bucket_start"),
        F.sum("poured").over(database_window).alias("all_poured"),
        F.col("largest.table_name").alias("opener_names"),
        F.reverse("largest.catalog_rows").alias("openers"),
    )
    seed_sizes = [F.get("openers", index) for index in range(lanes)]

    # The target load is the minimum average load, rounded up, from filling only the first 1, 2, ... lanes.
    cumulative_rows = itertools.accumulate(seed_sizes, initial=F.col("all_poured"))
    candidate_loads = [
        F.call_function("div", total + (count - 1), F.lit(count))
        for count, total in enumerate(cumulative_rows)
        if count
    ]
    capacities = [
        F.greatest(F.col("level") - seed_size, F.lit(0))
        for seed_size in seed_sizes[:-1]
    ]
    lane_ends = F.array(*itertools.accumulate(capacities)).cast("array<bigint>")
    return offsets_df.withColumn(
        "level", F.array_min(F.array(*candidate_loads))
    ).select(
        *_BUCKET_KEYS, "opener_names", "bucket_start", lane_ends.alias("lane_ends")
    )
