from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import components
from varve.llm import queries
from varve.llm.embeddings import (
    CosineSearch,
    _normalise_and_rotate,
    find_near_duplicate_vectors,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def generate_clustered_vectors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate clusters with cosine similarities near the threshold. A third of the rows share the same vector."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 48))[rng.integers(40, size=count)] + rng.normal(
        0, 0.3, (count, 48)
    )
    vectors[::3] = vectors[1]
    return vectors, (rng.random(count) < 0.2).astype(int)


@pytest.mark.parametrize(
    "search",
    [CosineSearch(block_rows=300), CosineSearch(block_rows=16, miss=1e-7)],
    ids=["tiles", "hashed"],
)
def test_neighbour_counts_and_groups_match_brute_force(frame, search):
    vectors, labels = generate_clustered_vectors(1500)
    vectors_df = frame(
        VECTOR_SCHEMA, *zip(range(len(labels)), vectors.tolist(), labels.tolist())
    ).repartition(4)

    assert (search.planes(1024) > 0) == (search.block_rows == 16)
    assert sorted(
        find_near_duplicate_vectors(vectors_df, search).collect()
    ) == brute_force_duplicates(vectors, labels)


def test_invalid_or_incompatible_vectors_have_no_neighbours(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    )
    matched = [([1.0, 0.0], 1), ([1e300, 1e299], 1), ([1e-300, 0.0], 1)]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(unmatched + matched, -len(unmatched))
    ]
    result = find_near_duplicate_vectors(
        frame(VECTOR_SCHEMA, *rows, (7, [2.0], 1), (8, [5.0], 1), (9, [-1.0], 1))
    )

    assert sorted(result.collect()) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(-len(unmatched), 0)),
        *[
            (0, 2, 0, True),
            (1, 2, 0, False),
            (2, 2, 0, False),
            (7, 1, 7, True),
            (8, 1, 7, False),
            (9, 0, 9, True),
        ],
    ]


def test_cosine_estimates_are_unbiased_and_within_error_margins():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    data_vectors, query_vectors = np.array(
        [_normalise_and_rotate(pair, seed) for seed in range(400)]
    ).transpose(1, 0, 2)
    correction_factors = np.abs(data_vectors).sum(axis=1) / 8
    estimates = (
        (np.sign(data_vectors) * query_vectors).sum(axis=1) / 8 / correction_factors
    )

    assert estimates.mean() == pytest.approx(0.93, abs=0.005)
    assert (estimates > 0.93 - CosineSearch().margins(correction_factors, 64)).all()


def test_hash_table_count_grows_sublinearly_with_vectors_per_label():
    search = CosineSearch()
    assert (
        search.tables(search.planes(10**9))
        < 4 * search.tables(search.planes(10**6)) + 10
    )


def test_embedding_query_matches_brute_force(spark, corpus):
    table = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_duplicates(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert sorted(queries.embedding_duplicates(spark, corpus).collect()) == expected
