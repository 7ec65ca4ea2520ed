"""Count tokens under a unigram model without materialising them.

A unigram tokenizer segments a text into the pieces with the highest total log-probability. The best segmentation of a
prefix does not depend on what follows it, so a batch's distinct pre-tokens are inserted into a trie and the Viterbi
forward score is computed once per node. A pre-token's final node holds its token count. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from varve.llm.batches import (
    get_byte_view,
    get_value_lengths,
    lengths_to_offsets,
    segment_sums,
    iter_slices,
    make_vectorised_udf,
    sanitize_text,
)
from varve.llm.pretokens import PreTokenCache, split_at_boundaries

# Score penalty for a byte-fallback token, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_TRIE_BYTES = 2**17

# A partially matched piece: its bytes so far, and the score and token count of the best segmentation before it.
_PartialMatch = tuple[int, float, int]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the most probable segmentation of the full ``text``; 0 if null or empty.

    Ties are broken in favour of the longer last piece. Each row is counted independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def unigram_count(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.count(texts)

    return docs.withColumn(
        "n_tokens",
        make_vectorised_udf(docs.sparkSession, unigram_count, "bigint", size=2**22)(
            sanitize_text()
        ),
    )


class UnigramModel:
    """A vocabulary of pieces and their log-probabilities. Adds a prefix space and uses byte fallback for unknown text."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = dict(scores)

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file. Its normalisation rules are not applied.

        A unigram model provides log-probabilities. A BPE model has only ranks, which are converted to probabilities
        using Zipf's law; the resulting counts are close to that tokenizer's own, but not identical.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = [processor.get_score(piece_id) for piece_id in piece_ids]
        if all(score.is_integer() for score in scores):
            ranks = np.arange(1, len(piece_ids) + 1)
            scores = (-np.log(ranks * np.sum(1 / ranks))).tolist()
        return cls(
            {
                processor.id_to_piece(piece_id).replace("▁", " "): score
                for piece_id, score in zip(piece_ids, scores)
            }
        )

    def count(self, texts: pa.Array) -> pa.Array:
        lengths = get_value_lengths(texts)
        data = np.insert(
            get_byte_view(texts),
            lengths_to_offsets(lengths)[:-1][lengths > 0],
            ord(" "),
        )
        offsets = lengths_to_offsets(lengths + (lengths > 0))
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[offsets] = True
        pre_tokens, n_pre_tokens = split_at_boundaries(data, is_start, offsets)
        return pa.array(segment_sums(self._cache(pre_tokens).to_numpy(), n_pre_tokens))

    @cached_property
    def _cache(self) -> PreTokenCache:
        return PreTokenCache(self._count_distinct)

    @cached_property
    def _adjacent(self) -> np.ndarray:
        """Lookup table of the byte pairs that occur within a piece. Any other pair always marks a token boundary."""
        adjacent = np.zeros(2**16, bool)
        for piece in map(str.encode, self.scores):
            for left, right in zip(piece, piece[1:]):
                adjacent[left << 8 | right] = True
        return adjacent

    @cached_property
    def _prefixes(self) -> dict[int, float]:
        """Score of each piece prefix (``-inf`` if not itself a piece), keyed by 0x01 plus its bytes as an integer."""
        fallback_score = min(self.scores.values(), default=0.0) - _FALLBACK_PENALTY
        prefixes = {1 << 8 | byte: fallback_score for byte in range(256)}
        for piece, score in self.scores.items():
            prefix = int.from_bytes(b"\x01" + piece.encode())
            prefixes[prefix] = score
            while prefix := prefix >> 8:
                prefixes.setdefault(prefix, -math.inf)
        return prefixes

    def _count_distinct(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens in each distinct pre-token.

        Sorting groups shared prefixes together, so size-bounded tries are almost as efficient as a single trie.
        """
        sort_indices = pc.sort_indices(pre_tokens).to_numpy()
        sorted_pre_tokens = pre_tokens.take(sort_indices)
        counts = np.zeros(len(sort_indices), np.int64)
        for chunk in iter_slices(sorted_pre_tokens, _TRIE_BYTES):
            counts[sort_indices[chunk]] = self._count_in_trie(
                sorted_pre_tokens[chunk].to_numpy(zero_copy_only=False)
            )
        return pa.array(counts)

    def _count_in_trie(self, pre_tokens: np.ndarray) -> list[int]:
        children: dict[int, int] = {}
        nodes: list[tuple[_PartialMatch, ...]] = [((1, 0.0, 0),)]
        counts = []
        for pre_token in pre_tokens:
            node = 0
            for byte in pre_token:
                parent = node
                node = children.setdefault(node << 8 | byte, len(nodes))
                if node == len(nodes):
                    nodes.append(self._forward(nodes[parent], byte))
            counts.append(nodes[node][-1][2])
        return counts

    def _forward(
        self, partial_matches: tuple[_PartialMatch, ...], byte: int
    ) -> tuple[_PartialMatch, ...]:
        """Advance the Viterbi state by one byte. The last entry starts a new piece after the best segmentation so far."""
        prefixes = self._prefixes
        next_matches = []
        best_score = -math.inf
        best_count = 0
        for prefix, score, count in partial_matches:
            prefix = prefix << 8 | byte
            if (piece_score := prefixes.get(prefix)) is not None:
                next_matches.append((prefix, score, count))
                if score + piece_score > best_score:
                    best_score = score + piece_score
                    best_count = count + 1
        return (*next_matches, (1, best_score, best_count))
