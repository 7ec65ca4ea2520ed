from __future__ import annotations

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from varve.llm import queries
from varve.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_packing_patterns,
)


def get_validated_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets have no gaps or overlaps."""
    sequence_lengths = []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.offset == 0:
            sequence_lengths.append(0)
        assert (chunk.sequence_id, chunk.offset) == (
            len(sequence_lengths) - 1,
            sequence_lengths[-1],
        )
        sequence_lengths[-1] += chunk.length
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= 32:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)

    patterns = list(plan_packing_patterns(histogram, 32).elements())
    assert sorted(
        sum(length * count for length, count in pattern) for pattern in patterns
    ) == sorted(sequence_lengths)
    assert sum((Counter(dict(pattern)) for pattern in patterns), Counter()) == histogram
    assert len(set(patterns)) <= 2 * len(histogram)


def test_sequences_preserve_all_tokens_of_edge_case_and_long_texts(
    spark, bpe, library_bpe
):
    texts = [*EDGE_CASE_TEXTS, "a " * 31 + "a", generate_text(1, 5000)]
    packed_df = pack_chunks(
        tokenize_and_chunk(create_documents_df(spark, texts), bpe, capacity=16),
        capacity=16,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df, 16, 7).collect()
    }

    for doc_id, doc_chunks in itertools.groupby(
        sorted(chunks), lambda chunk: chunk.doc_id
    ):
        token_ids = [
            token
            for chunk in doc_chunks
            for token in sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        ]
        assert token_ids == [
            *library_bpe.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
    assert {chunk.doc_id for chunk in chunks} == set(range(len(texts)))
    for sequence_id, length in enumerate(get_validated_sequence_lengths(chunks, 16)):
        assert sequences[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [7] * (16 - length)
        )


def test_equal_length_chunks_pack_tightly_and_duplicates_get_distinct_positions(spark):
    chunks_df = spark.range(6000).select(
        (F.col("id") % 3000).alias("doc_id"),
        F.lit(0).alias("start"),
        F.lit(10).alias("length"),
    )
    assert Counter(
        get_validated_sequence_lengths(pack_chunks(chunks_df).collect(), 1024)
    ) == {1020: 58, 840: 1}


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(ValueError, match="from 1 to 1024"):
        pack_chunks(frame("doc_id bigint, start bigint, length bigint", (1, 0, length)))


def test_packing_query_covers_corpus_with_low_padding_overhead(
    spark, corpus, corpus_documents, library_bpe
):
    chunks = queries.packed_sequences(spark, corpus).collect()
    expected = []
    for doc in corpus_documents:
        token_ids = np.array(
            [*library_bpe.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), 1024):
            chunk = token_ids[start : start + 1024]
            expected.append(
                (doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )

    sequence_lengths = get_validated_sequence_lengths(chunks, 1024)
    assert sorted(chunk[:5] for chunk in chunks) == expected
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)
