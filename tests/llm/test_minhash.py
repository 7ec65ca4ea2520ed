from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    lower_words,
    generate_text,
)
from tests.support import assert_matches_sql
from varve.llm import queries
from varve.llm.minhash import (
    MinHash,
    _compute_signatures,
    drop_near_duplicates,
    find_near_duplicates,
)
from varve.llm.statements import TEXT_DUPLICATES_SQL


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    word_lists = map(lower_words, texts)
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in word_lists
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    roots = components(
        range(len(shingle_sets)),
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 75 * len(a | b)
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    edited_texts = [
        apply_random_edits(generate_text(2, 120), rng.randint(1, 4), rng)
        for _ in range(120)
    ]
    boundary_words = generate_text(3, 44).split()
    at_and_below_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    long_texts = [
        generate_text(4, 40_000),
        apply_random_edits(generate_text(4, 40_000), 300, rng),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "one\ttwo",
        "É",
        "é",
        *overlapping_texts,
        *edited_texts,
        *at_and_below_threshold,
        *[generate_text(5, 20)] * 300,
    ]
    rng.shuffle(texts)

    result = find_near_duplicates(
        create_documents_df(spark, texts + long_texts), MinHash(block_shingles=10_000)
    )
    expected_long_rows = [
        (len(texts), 39_996, len(texts), True),
        (len(texts) + 1, 39_996, len(texts), False),
    ]
    assert (
        sorted(result.collect()) == brute_force_duplicates(texts) + expected_long_rows
    )


def test_pairs_at_threshold_share_bucket_and_pass_sketch_filter():
    minhash, rng = MinHash(), np.random.default_rng(1)
    shingle_hashes = rng.integers(2**63, size=(2000, 160), dtype=np.uint64)
    base_signatures, similar_signatures, dissimilar_signatures = (
        _compute_signatures(list(shingle_sets), minhash).to_pylist()
        for shingle_sets in (
            shingle_hashes[:, :140],
            shingle_hashes[:, 20:],
            shingle_hashes[:, 110:],
        )
    )

    def estimate_jaccard(signatures: list[dict]) -> np.ndarray:
        hamming_distances = [
            (int.from_bytes(a["sketch"]) ^ int.from_bytes(b["sketch"])).bit_count()
            for a, b in zip(base_signatures, signatures)
        ]
        return minhash.estimate(np.array(hamming_distances))

    assert all(
        set(a["buckets"]) & set(b["buckets"])
        for a, b in zip(base_signatures, similar_signatures)
    )
    assert estimate_jaccard(similar_signatures).mean() == pytest.approx(0.75, abs=0.005)
    assert (
        estimate_jaccard(similar_signatures).min()
        > minhash.lowest_estimate
        > estimate_jaccard(dissimilar_signatures).max()
    )


def test_keeps_one_document_per_group_with_duplicate_input_rows(spark):
    docs = create_documents_df(
        spark, [generate_text(1, 50), None, generate_text(1, 51), None]
    )
    deduplicated_docs = drop_near_duplicates(docs.union(docs))
    assert sorted(deduplicated_docs.collect()) == sorted(
        docs.filter("doc_id != 2").collect()
    )


def test_duplicates_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.text_duplicates(spark, corpus), corpus, TEXT_DUPLICATES_SQL
    )
