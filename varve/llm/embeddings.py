"""Near-duplicate vector detection with randomly rotated binary codes (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and quantised to the signs of its components, plus one correction factor: the
cosine between the vector and its code. The code gives an unbiased estimate of the inner product with any other
vector, along with a confidence bound. Only pairs whose bound reaches the threshold are verified exactly.

Exact duplicates are collapsed first. Each label's vectors are then bucketed by random-hyperplane LSH. The number of
hyperplanes depends on the vector count, and enough hash tables are used to keep the probability of missing a matching
pair below ``miss``. Buckets are compared in tiles, which emit a count and one edge per vector instead of all pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    get_byte_view,
    get_value_lengths,
    map_batches,
    to_struct_array,
    make_vectorised_udf,
    expand_struct,
)
from varve.llm.tiles import TileBatch, replicate_to_tiles, map_tiles
from varve.llm.words import extend
from varve.operators.graphs import connected_components
from varve.operators.skew import salted_join
from varve.runtime.workspace import Workspace

_QUERY_BATCH_SIZE = 256
_MAX_HYPERPLANES = 32


@dataclass(frozen=True)
class CosineSearch:
    """Similarity search settings. Vectors match at a cosine similarity of ``threshold`` or more, and never below it.

    ``miss`` is the probability that a pair at the threshold shares no bucket. Such a pair is pruned only if its
    estimate is ``confidence`` standard deviations too low. More similar pairs are missed even less often.
    ``block_rows`` is the approximate number of vectors per block.
    """

    threshold: float = 0.93
    miss: float = 1e-4
    confidence: float = 6.0
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError("threshold and miss must lie between 0 and 1")

    def tables(self, n_planes: int) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def planes(self, n_vectors: int) -> int:
        """Return the number of hyperplanes per hash table that minimises the number of tiles per vector."""
        return min(
            range(_MAX_HYPERPLANES),
            key=lambda n: self.tables(n)
            * math.ceil(n_vectors / 2**n / self.block_rows),
        )

    def margins(self, factors: np.ndarray, dimensions: int) -> np.ndarray:
        """Return how far a matching pair's estimate may fall below the threshold, given each code's correction factor.

        The error is the product of the code's quantisation residual, the other vector's orthogonal component, and the
        cosine between the two. After rotation, that cosine is distributed like the cosine between random directions.
        """
        quantisation_error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        cosine_bound = min(1.0, self.confidence / math.sqrt(max(dimensions - 1, 1)))
        return (
            quantisation_error * math.sqrt(1 - self.threshold**2) * cosine_bound + 1e-4
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (number of other matching rows), ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that vector is the one kept. Rows are compared
    only if they have the same ``label`` and ``embedding`` length. A row has no matches and is kept if its id, label or
    vector is null, or if the vector is zero or has a null or non-finite component. The threshold is inclusive.
    A duplicate row counts as an additional copy and gets the same result as the first.
    """
    spark = vectors.sparkSession
    workspace = Workspace(vectors.sparkSession)
    is_finite = F.forall("embedding", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    hash_key = F.struct(
        F.xxhash64("label", "embedding").alias("one"),
        F.xxhash64("embedding", "label").alias("other"),
    )
    keyed_df = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    # Key invalid rows by their ids to avoid skew on a single null join key.
    fallback_key = F.struct(
        F.col("vec_id").alias("one"), F.lit(None).cast("bigint").alias("other")
    )
    keyed_df = keyed_df.withColumn(
        "content", F.when(is_valid, hash_key).otherwise(fallback_key)
    )

    def quantise(embeddings: pa.Array) -> pa.Array:
        codes = np.empty(len(embeddings), object)
        factors = np.empty(len(embeddings))
        for indices in _group_indices_by_key(get_value_lengths(embeddings)):
            rotated = _normalise_and_rotate(
                _to_scaled_matrix(embeddings.take(indices)), search.seed
            )
            codes[indices] = [
                signs.tobytes() for signs in np.packbits(rotated < 0, axis=1)
            ]
            factors[indices] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return to_struct_array(code=pa.array(codes, pa.binary()), factor=factors)

    distinct_df = (
        keyed_df.filter(is_valid)
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("count"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("space"),
            F.first("embedding").alias("embedding"),
        )
    )
    quantise_udf = make_vectorised_udf(spark, quantise, "code binary, factor double")
    quantised_df = workspace.store(
        expand_struct(distinct_df, quantise_udf("embedding"))
    )

    def compare_tiles(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        return (
            _compare_tile_vectors(
                tiles.rows[low.start : high.stop], len(low), len(high), search
            )
            for low, high in tiles.sides()
        )

    tiled_df = _assign_vectors_to_tiles(quantised_df, search, workspace).join(
        quantised_df.drop("content", "space"), "id"
    )
    edges_df = workspace.store(
        map_tiles(
            tiled_df, compare_tiles, "source bigint, target bigint, n_links bigint"
        )
    )
    degrees_df = edges_df.groupBy(F.col("source").alias("id")).agg(
        F.sum("n_links").alias("n_links")
    )
    results_df = (
        quantised_df.join(degrees_df, "id", "left")
        .join(connected_components(edges_df), F.col("id") == F.col("node"), "left")
        .select(
            "content",
            (F.coalesce("n_links", F.lit(0)) + F.col("count") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    component_id = F.coalesce("root", "vec_id")
    return salted_join(
        keyed_df.select("vec_id", "content"), results_df, ["content"], quantised_df
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_vectors_to_tiles(
    quantised_df: DataFrame, search: CosineSearch, workspace: Workspace
) -> DataFrame:
    """Return one row per vector ``id`` and tile, with the ``table`` and ``planes`` that produced its LSH bucket."""
    spaces_df = workspace.store(
        quantised_df.groupBy("space")
        .agg(F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    planes_lookup = F.lit([search.planes(2**power) for power in range(63)])
    planes_df = spaces_df.select(
        "space",
        planes_lookup[F.ceil(F.log2("count")).cast("int")]
        .cast("bigint")
        .alias("planes"),
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in map(
                batch.take,
                _group_indices_by_key(
                    get_value_lengths(batch["embedding"]) << 8
                    | batch["planes"].to_numpy()
                ),
            ):
                n_planes = rows["planes"][0].as_py()
                matrix = _to_scaled_matrix(rows["embedding"])
                for table in range(search.tables(n_planes)):
                    lsh_keys = table << _MAX_HYPERPLANES | _compute_lsh_buckets(
                        matrix, n_planes, table, search.seed
                    )
                    buckets = extend(
                        rows["space"].to_numpy(), lsh_keys.astype(np.uint64)
                    ).view(np.int64)
                    columns = [
                        rows["id"],
                        rows["planes"],
                        np.full(len(rows), table),
                        buckets,
                    ]
                    yield pa.record_batch(columns, ["id", "planes", "table", "bucket"])

    lsh_input_df = salted_join(
        quantised_df.select("id", "space", "embedding"),
        planes_df,
        ["space"],
        spaces_df,
        "inner",
    )
    bucketed_df = workspace.store(
        map_batches(
            lsh_input_df,
            assign_buckets,
            "id bigint, planes bigint, table bigint, bucket bigint",
        )
    )
    bucket_sizes_df = workspace.store(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    n_blocks = F.ceil(F.col("count") / search.block_rows)
    bucketed_df = salted_join(
        bucketed_df, bucket_sizes_df, ["bucket"], bucket_sizes_df, "inner"
    )
    return replicate_to_tiles(
        bucketed_df, F.pmod(F.xxhash64("id"), n_blocks), n_blocks
    ).drop("count")


def _compare_tile_vectors(
    tile: pa.RecordBatch, n_low: int, n_high: int, search: CosineSearch
) -> pa.RecordBatch:
    """Return the number of matching rows and the smallest connected id for each matched vector in a tile.

    A pair that shares a bucket in several hash tables is counted only in the first.
    """
    ids = tile["id"].to_numpy()
    row_counts = tile["count"].to_numpy()
    matrix = _to_scaled_matrix(tile["embedding"])
    dimensions = matrix.shape[1]
    high_start = len(tile) - n_high
    queries = _normalise_and_rotate(matrix[:n_low], search.seed).astype(np.float32)
    factors = tile["factor"][high_start:].to_numpy()
    bits = np.unpackbits(
        get_byte_view(tile["code"][high_start:]).reshape(n_high, -1),
        axis=1,
        count=dimensions,
    )
    estimators = ((1.0 - 2 * bits) / (factors[:, None] * math.sqrt(dimensions))).astype(
        np.float32
    )
    min_estimates = (search.threshold - search.margins(factors, dimensions)).astype(
        np.float32
    )
    n_planes = tile["planes"][0].as_py()
    current_table = tile["table"][0].as_py()
    earlier_buckets = [
        _compute_lsh_buckets(matrix, n_planes, table, search.seed)
        for table in range(current_table)
    ]

    norms = np.linalg.norm(matrix, axis=1)
    id_order = np.argsort(ids)
    n_links = np.zeros(len(tile), np.int64)
    components = np.argsort(id_order)
    for start in range(0, n_low, _QUERY_BATCH_SIZE):
        candidates = (
            queries[start : start + _QUERY_BATCH_SIZE] @ estimators.T >= min_estimates
        )
        if not high_start:
            candidates = np.triu(candidates, start + 1)
        left = start + np.flatnonzero(candidates.any(axis=1))
        right = high_start + np.flatnonzero(candidates.any(axis=0))
        is_match = candidates[np.ix_(left - start, right - high_start)]
        is_match &= (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= search.threshold
        )
        for buckets in earlier_buckets:
            is_match &= buckets[left, None] != buckets[right]
        n_links[left] += is_match @ row_counts[right]
        n_links[right] += row_counts[left] @ is_match
        left_idx, right_idx = np.nonzero(is_match)
        components = _merged(components, left[left_idx], right[right_idx])
    return pa.record_batch(
        {"source": ids, "target": ids[id_order][components], "n_links": n_links}
    ).filter(n_links > 0)


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each ``left``/``right`` pair and return the updated roots, keeping the smallest."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = left[unmerged]
        right = right[unmerged]
        parents = np.arange(len(roots))
        np.minimum.at(
            parents,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots = parents[roots]
    return roots


def _group_indices_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    return (np.flatnonzero(keys == key) for key in np.unique(keys))


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each losslessly by a power of two so products cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_and_rotate(matrix: np.ndarray, seed: int) -> np.ndarray:
    return (
        matrix
        / np.linalg.norm(matrix, axis=1, keepdims=True)
        @ _random_rotation_matrix(matrix.shape[1], seed)
    )


@functools.lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return orthogonal * np.sign(np.diag(triangular))


def _compute_lsh_buckets(
    matrix: np.ndarray, n_planes: int, table: int, seed: int
) -> np.ndarray:
    """Return each vector's bucket in a hash table, with one bit per hyperplane for the side it lies on."""
    normals = np.random.default_rng([seed, table + 1]).standard_normal(
        (matrix.shape[1], n_planes)
    )
    return (matrix @ normals > 0) @ (1 << np.arange(n_planes))
