"""Table load order and consistency groups derived from foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.totals import sum_or_zero
from varve.operators.graphs import connected_components, longest_path_lengths
from varve.operators.skew import with_key_aggregates
from varve.runtime.workspace import Workspace
from varve.sources.catalog import row_counts_by_object


def get_foreign_key_edges(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of enabled foreign keys.

    Self-references and edges with an endpoint missing from ``tables`` are excluded.
    """
    edges = (
        foreign_keys.filter(
            ~F.col("is_disabled")
            & (F.col("object_id") != F.col("referenced_object_id"))
        )
        .select(
            F.col("object_id").alias("source"),
            F.col("referenced_object_id").alias("target"),
        )
        .distinct()
    )
    # Look up both endpoints in one salted join, since either may be a hot key.
    endpoints = edges.select(
        "*", F.explode(F.array("source", "target")).alias("object_id")
    )
    known_tables = tables.select("object_id", F.lit(True).alias("is_known"))
    is_known = F.bool_or("is_known").alias("is_known")
    return (
        with_key_aggregates(endpoints, ["object_id"], [is_known], facts=known_tables)
        .groupBy("source", "target")
        .agg(F.count("is_known").alias("known_ends"))
        .filter(F.col("known_ends") == 2)
        .drop("known_ends")
    )


def compute_load_levels(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return each table's ``load_level`` (longest foreign key path) and its number of ``referenced_tables``.

    Copying the highest levels first reads parents after their children, so the referenced rows exist. The level
    is null for a table that reaches a cycle, since no such order is possible.
    """
    edges = Workspace(tables.sparkSession).store(
        get_foreign_key_edges(tables, foreign_keys)
    )
    out_degrees = edges.groupBy(F.col("source").alias("object_id")).agg(
        F.count("*").alias("referenced_tables")
    )
    path_lengths = longest_path_lengths(edges).withColumnRenamed("node", "object_id")
    return tables.join(
        out_degrees.join(path_lengths, "object_id"), "object_id", "left"
    ).select(
        "object_id",
        "database_name",
        "schema_name",
        "table_name",
        F.when(F.isnull("referenced_tables"), 0)
        .otherwise(F.col("length"))
        .alias("load_level"),
        F.coalesce("referenced_tables", F.lit(0)).alias("referenced_tables"),
    )


def find_consistency_groups(
    tables: DataFrame, foreign_keys: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Assign each table to a group of tables connected by foreign keys, with the group's table and row counts.

    A group's snapshots are consistent only if all its tables are copied at the same point in time.
    """
    edges = Workspace(tables.sparkSession).store(
        get_foreign_key_edges(tables, foreign_keys)
    )
    members = (
        tables.join(
            connected_components(edges).withColumnRenamed("node", "object_id"),
            "object_id",
            "left",
        )
        .join(row_counts_by_object(partitions), "object_id", "left")
        .select(
            "object_id",
            F.coalesce("root", "object_id").alias("group_id"),
            "catalog_rows",
        )
    )
    aggregates = [
        F.count("*").alias("group_tables"),
        sum_or_zero("catalog_rows").alias("group_rows"),
    ]
    with_group_sizes = with_key_aggregates(members, ["group_id"], aggregates)
    return with_group_sizes.select(
        "object_id", "group_id", "group_tables", "group_rows"
    )
