"""Word tokenization and 64-bit hashing of words and shingles for batches of texts.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from varve.llm.batches import (
    get_value_lengths,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each occurrence's index into it, and the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (get_value_lengths(encoded.dictionary) > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            segment_sums(is_word, get_value_lengths(tokens)),
        )

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]


class Shingles(NamedTuple):
    """Word n-grams within each text: their hashes, the indices of their first words, and the shingle count per text."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
    ) -> Shingles:
        counts = np.maximum(word_counts - shingle_size + 1, 0)
        starts = np.repeat(
            lengths_to_offsets(word_counts)[:-1], counts
        ) + segment_positions(counts)
        hashes = word_hashes[starts]
        for offset in range(1, shingle_size):
            hashes = extend(hashes, word_hashes[starts + offset])
        return cls(hashes, starts, counts)


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next word."""
    return mix64(sequence_hashes) + word_hashes
