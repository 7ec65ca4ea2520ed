"""Score documents with an n-gram language model trained on the corpus itself.

The model is a weighted backoff automaton. Its states are the contexts seen in training, an arc consumes a word that
followed that context, and a failure arc backs off to the context without its first word. Each text is scored in one
left-to-right pass that tracks the state and sums the log-probabilities of the arcs taken.

The model is unpruned and grows with the corpus, so it is never materialised on a single node:

1. The corpus is stored as blocks of dictionary-encoded tokens.
2. For each order, every block's distinct n-grams and their training counts are sharded by hash. Each shard sums the
   counts and returns the totals. Counts are pre-aggregated per block, so frequent n-grams do not cause skew.
3. Each block uses those totals to build and traverse the part of the automaton that its texts can reach.

Words and n-grams are identified by 63-bit fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    map_batches,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    iter_slices,
    sanitize_text,
)
from varve.llm.words import TokenizedTexts, hash_texts, mix64
from varve.runtime.workspace import Workspace

_BLOCK_BYTES = 2**22
_SHARD_TOKENS = 2**21
_LANE_TOKENS = 125
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_START, _END = 0, 1
_ROOT = 0

_BLOCK_SCHEMA = """doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, vocabulary binary, codes binary,
    n_tokens bigint, train_tokens bigint"""
_COUNT_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block bigint, shard bigint, counts binary, n_seen bigint"
_SCORES_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing with weights that depend on the context count (Jelinek and Mercer, 1980).

    A context seen c times assigns ``strength * c ** growth`` pseudo-counts to the next lower order, mirroring
    vocabulary growth under Heaps' law. Unigrams, including the unknown word, use add-k smoothing with k = ``added``.
    """

    strength: float = 6.0
    growth: float = 0.8
    added: float = 0.5

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        pseudo_counts = self.strength * np.maximum(context_counts, 1) ** self.growth
        return pseudo_counts / (context_counts + pseudo_counts)


def score_documents(
    docs: DataFrame, trains: Column, order: int = 3, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end token; a null or empty text has only the end token. Returns
    one row per input row, including duplicates, with its ``doc_id`` and:

    - ``held_out``: whether the row was excluded from training;
    - ``n_tokens`` and ``n_known``: its total and in-vocabulary token counts;
    - ``train_tokens``: the number of tokens in the training set;
    - ``base_score`` and ``score``: its log10 probability under the unigram model and the full model.

    If there are no training rows, every token is treated as the unknown word and both scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    workspace = Workspace(docs.sparkSession)
    input_df = docs.select(
        F.col("doc_id").cast("bigint"), trains.eqNullSafe(True), sanitize_text()
    )
    input_df = input_df.toDF("doc_id", "trains", "text")
    blocks = workspace.store(
        map_batches(input_df, _to_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    n_tokens, train_tokens = (
        total or 0
        for total in blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    )

    n_shards = max(
        math.ceil(n_tokens / _SHARD_TOKENS),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    counts_by_order = [
        workspace.store(_count_corpus_ngrams(blocks, length, n_shards))
        for length in range(1, order + 1)
    ]
    # The start token is counted as a unigram but is not a word, so its vocabulary slot accounts for the unknown word.
    vocab_size = counts_by_order[0].agg(F.sum("n_seen")).first()[0] or 1

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock(block_table, 0)
        sorted_responses = responses.sort_by(
            [("length", "ascending"), ("shard", "ascending")]
        )
        counts = np.concatenate(
            [
                _decompress_integers(part, np.int64)
                for part in sorted_responses["counts"].to_pylist()
            ]
        )
        automaton = _NgramAutomaton(
            block, order, counts, smoothing, train_tokens + smoothing.added * vocab_size
        )
        is_token = block.codes != _START
        scores = {
            "doc_id": block_table["doc_ids"][0].values,
            "held_out": ~block.trains,
            "n_tokens": block.lengths - 1,
            "n_known": segment_sums(automaton.is_known & is_token, block.lengths),
            "train_tokens": np.full(len(block.lengths), train_tokens),
            "base_score": segment_sums(
                automaton.root_weights * is_token, block.lengths
            ),
            "score": segment_sums(automaton.read() * is_token, block.lengths),
        }
        return pa.table(scores)

    responses = reduce(DataFrame.unionByName, counts_by_order).drop("n_seen")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _count_corpus_ngrams(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return corpus-wide training counts for each block's n-grams of ``length`` words, one row per block and shard.

    Hashes are range-partitioned into shards, so a block's responses in shard order align with its sorted n-grams.
    ``n_seen`` sums to the number of distinct n-grams in the training set.
    """

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                keys, counts = _TokenBlock(batch, row).tally(length)
                shard_ids = keys // np.uint64(2**63 // n_shards + 1)
                shard_starts = np.flatnonzero(_first_occurrence_mask(shard_ids))
                yield pa.record_batch(
                    {
                        "block": np.full(len(shard_starts), block_id),
                        "shard": shard_ids[shard_starts].astype(np.int64),
                        "keys": [
                            _compress_integers(np.diff(part, prepend=np.uint64(0)))
                            for part in np.split(keys, shard_starts[1:])
                        ],
                        "counts": [
                            _compress_integers(part)
                            for part in np.split(counts, shard_starts[1:])
                        ],
                    }
                )

    def aggregate_shard_counts(requests: pa.Table) -> pa.Table:
        keys = [
            np.cumsum(_decompress_integers(part, np.uint64))
            for part in requests["keys"].to_pylist()
        ]
        key_indices, unique_keys = pd.factorize(np.concatenate(keys))
        indices_by_request = np.split(
            key_indices, lengths_to_offsets([len(part) for part in keys])[1:-1]
        )
        totals = np.zeros(len(unique_keys), np.int64)
        for indices, counts in zip(indices_by_request, requests["counts"].to_pylist()):
            totals[indices] += _decompress_integers(counts, np.int64)
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "counts": [
                    _compress_integers(totals[indices])
                    for indices in indices_by_request
                ],
                "n_seen": [np.count_nonzero(totals)] + [0] * (len(keys) - 1),
            }
        )

    requests = map_batches(
        blocks.drop("doc_ids"), build_count_requests, _COUNT_REQUEST_SCHEMA
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA)
        .withColumn("length", F.lit(length))
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenise texts, add start and end tokens, and dictionary-encode them with a per-block vocabulary."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _BLOCK_BYTES):
            rows = batch[row_slice]
            words = TokenizedTexts.of(pc.ascii_lower(rows["text"]))
            lengths = words.counts + 2
            is_train = rows["trains"].to_numpy(zero_copy_only=False)
            codes = np.full(lengths.sum(), _END, np.int32)
            codes[lengths_to_offsets(lengths)[:-1]] = _START
            codes[np.arange(len(words.codes)) + 2 * segment_ids(words.counts) + 1] = (
                words.codes + 2
            )
            vocabulary = np.concatenate(
                [mix64(np.array([_START, _END])), hash_texts(words.vocabulary)]
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [rows["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "trains": [is_train],
                    "lengths": [lengths],
                    "vocabulary": [_compress_integers(vocabulary)],
                    "codes": [_compress_integers(codes)],
                    "n_tokens": [(lengths - 1).sum()],
                    "train_tokens": [(lengths - 1)[is_train].sum()],
                }
            )


class _TokenBlock:
    """A deserialised block holding the concatenated tokens of its texts."""

    def __init__(self, blocks: pa.Table | pa.RecordBatch, row: int):
        self.trains = blocks["trains"][row].values.to_numpy(zero_copy_only=False)
        self.lengths = blocks["lengths"][row].values.to_numpy()
        self.codes = _decompress_integers(blocks["codes"][row].as_py(), np.int32)
        self.words = _decompress_integers(blocks["vocabulary"][row].as_py(), np.uint64)[
            self.codes
        ]

    def tally(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of the distinct n-grams of ``length`` tokens, and their training counts."""
        flagged_hashes = np.sort(
            self._hashes(length) << 1 | np.repeat(self.trains, self.lengths)
        )
        keys = flagged_hashes >> 1
        run_starts = np.flatnonzero(_first_occurrence_mask(keys))
        return keys[run_starts], np.add.reduceat(
            flagged_hashes.view(np.int64) & 1, run_starts
        )

    def number(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `tally` index of the n-gram ending at each token, and one end position per distinct n-gram."""
        keys = self._hashes(length)
        index_bits = len(self.words).bit_length()
        # Sorting values is several times faster than argsort, so pack each index into the low bits of its hash.
        order = (
            np.sort(
                keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
            )
            & 2**index_bits - 1
        ).view(np.int64)
        keys = keys[order]
        if (keys[1:] < keys[:-1]).any():
            full_key_order = keys.argsort(kind="stable")
            keys = keys[full_key_order]
            order = order[full_key_order]
        is_first = _first_occurrence_mask(keys)
        ranks = np.empty(len(keys), np.int32)
        ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return ranks, order[is_first]

    def _hashes(self, length: int) -> np.ndarray:
        """Return the rolling hash of the ``length`` tokens ending at each token, truncated at the start of its text."""
        keys = self.words
        starts = lengths_to_offsets(self.lengths)[:-1]
        for _ in range(1, length):
            keys = np.roll(keys, 1) * _HASH_BASE
            keys[starts] = 0
            keys += self.words
        return keys >> 1


class _NgramAutomaton:
    """The states and arcs of the backoff automaton that are reachable from one block's texts.

    The empty context and the block's distinct n-grams share one ID space, ordered by length. An n-gram seen in
    training identifies an arc from its context's state and, below the maximum order, also that arc's target state.
    A state's context is always the most recent tokens, so its next arc is indexed by depth without a hash lookup.
    """

    def __init__(
        self,
        block: _TokenBlock,
        order: int,
        counts: np.ndarray,
        smoothing: Smoothing,
        unigram_total: float,
    ):
        counts = np.concatenate([[0], counts])
        probs = (counts + smoothing.added) / unigram_total
        # The root has no lower order to back off to, so it uses the unknown-word probability.
        backoff = np.full(len(counts), smoothing.added / unigram_total)
        self._depths = np.zeros(len(counts), np.int16)
        self._failure = np.zeros(len(counts), np.int64)
        self._ending_at = np.zeros((order, len(block.words)), np.int64)

        start, stop = 0, 1
        for depth in range(order):
            ranks, ends = block.number(depth + 1)
            context_slice = slice(start, stop)
            start = stop
            stop = stop + len(ends)
            self._depths[start:stop], self._ending_at[depth] = depth + 1, start + ranks
            if depth:
                context_ids = self._ending_at[depth - 1, ends - 1]
                suffix_ids = self._ending_at[depth - 1, ends]
                backoff[context_slice] = smoothing.backoff(counts[context_slice])
                backoff_weights = backoff[context_ids]
                mle_probs = counts[start:stop] / np.maximum(counts[context_ids], 1)
                probs[start:stop] = (
                    1 - backoff_weights
                ) * mle_probs + backoff_weights * probs[suffix_ids]
                self._failure[start:stop] = suffix_ids
        # Arcs must not cross document boundaries.
        self._ending_at[1:, lengths_to_offsets(block.lengths)[:-1]] = _ROOT

        self._is_arc = counts > 0
        self._arc_weights = np.log10(probs)
        self._failure_weights = np.log10(backoff[:start])
        self._targets = np.concatenate([np.arange(start), self._failure[start:]])
        self.is_known, self.root_weights = (
            self._is_arc[self._ending_at[0]],
            self._arc_weights[self._ending_at[0]],
        )

    def read(self) -> np.ndarray:
        """Return the log10 probability of each token in the block given its context.

        The traversal is vectorised across many lanes of tokens. A state depends only on the last ``order - 1`` tokens,
        so each lane warms up on that many preceding tokens to reach the same state as a single sequential pass.
        """
        order, n_tokens = self._ending_at.shape
        log_probs = np.zeros(n_tokens)
        lane_starts = np.arange(0, n_tokens, _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        for step in range(1 - order, min(_LANE_TOKENS, n_tokens)):
            active_lanes = slice(*lane_starts.searchsorted([-step, n_tokens - step]))
            step_log_probs = self._advance(
                states[active_lanes], lane_starts[active_lanes] + step
            )
            if step >= 0:
                log_probs[step::_LANE_TOKENS] = step_log_probs
        return log_probs

    def _advance(self, states: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place over the tokens at ``positions``, following failure arcs until an arc matches."""
        log_probs = np.zeros(len(positions))
        pending = np.arange(len(positions))
        while len(pending):
            current = states[pending]
            arcs = self._ending_at[self._depths[current], positions[pending]]
            has_arc = self._is_arc[arcs]
            log_probs[pending] += np.where(
                has_arc, self._arc_weights[arcs], self._failure_weights[current]
            )
            states[pending] = np.where(
                has_arc, self._targets[arcs], self._failure[current]
            )
            pending = pending[~has_arc & (current != _ROOT)]
        return log_probs


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])


def _compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers, dropping the high byte planes that are all zero."""
    width = max(math.ceil(int(values.max()).bit_length() / 8), 1)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width]
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes).data, 1)


def _decompress_integers(compressed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros(planes.shape[1], dtype)
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values
