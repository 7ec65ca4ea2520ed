"""Graph algorithms over an edge table of ``source`` and ``target`` ids.

Both algorithms iterate until the result is exact, never hold more rows than edges plus nodes, and salt their
joins, so they handle both long chains and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.skew import with_key_aggregates
from varve.runtime.workspace import Workspace

# Walks around a cycle double in length every iteration. They are eventually discarded, so capping the length is safe.
_MAX_WALK_LENGTH = 2**31 - 1


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` from each ``node`` with an outgoing edge, or null if it reaches a cycle.

    The state is a set of walks (source, target, length), where a null target marks a completed walk. Each
    iteration extends every walk whose target has at most one open walk of its own. This completes walks into
    resolved nodes and doubles those along linear chains (pointer jumping), without adding open walks. The
    iteration count is logarithmic in the length of a linear chain, and at most the graph's depth. If an
    iteration completes no walk, every unresolved node points to another unresolved node and so reaches a cycle.

    A resolved node is removed from the state once no open walk points to it, so later iterations process only
    the deep parts of the graph.
    """
    walks = edges.select("source", "target", F.lit(1).cast("bigint").alias("length"))
    converged = (F.count("target") == 0) | (F.count_if("just_closed") == 0)
    walks = Workspace(edges.sparkSession).iterate(
        walks, _extend_walks, until=converged, retire=~F.col("is_needed")
    )
    length = F.when(F.count("target") == 0, F.max("length").cast("int"))
    return walks.groupBy(F.col("source").alias("node")).agg(length.alias("length"))


def _extend_walks(walks: DataFrame) -> DataFrame:
    is_open = F.col("target").isNotNull()
    next_walks = walks.select(
        F.col("source").alias("target"),
        F.col("target").alias("next_target"),
        F.when(is_open, F.col("length")).alias("open_length"),
        F.when(~is_open, F.col("length")).alias("ended_length"),
    )
    aggregates = [
        (F.count("next_target") <= 1).alias("can_extend"),
        F.max("next_target").alias("next_target"),
        F.coalesce(F.max("open_length"), F.lit(0)).alias("open_length"),
        F.coalesce(F.max("ended_length"), F.lit(0)).alias("ended_length"),
    ]
    joined = with_key_aggregates(
        walks.filter(is_open), ["target"], aggregates, facts=next_walks
    )

    can_extend = F.col("can_extend")
    length = F.col("length")
    source = F.col("source")
    target = F.when(can_extend, F.col("next_target")).otherwise(F.col("target"))
    extended = (
        source,
        target,
        F.when(can_extend, length + F.col("open_length")).otherwise(length),
    )
    completed = source, F.lit(None), length + F.col("ended_length")
    # A row with a null length only marks the target node's result as still needed.
    marker = F.coalesce(target, source), F.lit(None), F.lit(None)
    flags = {"just_closed": F.isnull("next_target"), "is_needed": target.isNotNull()}
    return (
        joined.withColumns(flags)
        .select(
            F.stack(F.lit(3), *extended, *completed, *marker).alias(
                "source", "target", "length"
            ),
            *flags,
        )
        .unionByName(
            walks.filter(~is_open).withColumns(dict.fromkeys(flags, F.lit(False)))
        )
        .groupBy("source", "target")
        .agg(
            F.max("length").alias("length"),
            *(F.bool_or(name).alias(name) for name in flags),
        )
        .filter(length.isNotNull())
        .withColumn("length", F.least(length, F.lit(_MAX_WALK_LENGTH)))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` (smallest id) of every connected ``node``, excluding the roots themselves.

    Edges are treated as undirected. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until the graph is a star forest.
    """
    pairs = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("root"),
    )
    workspace = Workspace(edges.sparkSession)
    return workspace.iterate(
        pairs.distinct(), lambda df: _small_star(_large_star(df)), until=_is_star_forest
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    smaller_neighbours = edges.select(
        F.col("node").alias("root"), F.col("root").alias("smaller")
    )
    joined = with_key_aggregates(
        edges, ["root"], [F.min("smaller").alias("smaller")], facts=smaller_neighbours
    )
    return joined.select("node", F.coalesce("smaller", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = with_key_aggregates(edges, ["node"], [F.min("root").alias("smallest")])
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge.

    This check costs one shuffle, whereas another iteration would cost several.
    """
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    has_extra_edges = (F.max("has_root") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
