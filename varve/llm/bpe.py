"""Byte-level BPE encoding and decoding, with token ids that match the tokenizers library.

Each pre-token starts as a sequence of bytes. The merge ranks of adjacent pairs are the leaves of a segment tree whose
root is the leftmost pair of lowest rank. A merge updates three leaves in O(log n) each, so even an n-byte pre-token
without whitespace takes O(n log n). Encoding and decoding are both narrow transformations and need no shuffle.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    get_byte_view,
    get_value_lengths,
    to_list_array,
    segment_ids,
    segment_positions,
    segment_sums,
    make_vectorised_udf,
    sanitize_text,
    expand_struct,
)
from varve.llm.pretokens import PreTokenCache, split_byte_level

_REMOVED_TOKEN = -1
# Pre-tokens under _SHORT bytes are merged in vectorised batches of about _LEAVES_AT_ONCE leaves, with one tree each.
_SHORT, _LEAVES_AT_ONCE = 256, 2**17


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Null or empty text gives an empty array.

    Special tokens in the text are recognised, but none are added. Pairs of equal rank are merged leftmost first.
    Rows are encoded independently, including duplicates.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def bpe_encode(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts)

    ids = make_vectorised_udf(
        docs.sparkSession, bpe_encode, "array<int>", size=2**22
    )(sanitize_text())
    return expand_struct(docs, F.struct(ids.alias("ids")))


def decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def bpe_decode(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    return docs.withColumn(
        "decoded",
        make_vectorised_udf(docs.sparkSession, bpe_decode, "string", size=2**19)("ids"),
    )


class ByteBpe:
    """Byte-level BPE tokenizer that loads its vocabulary and merges from a JSON file in the tokenizers format."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(config, path)
        model = config["model"]
        char_to_byte = _byte_alphabet()
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]

        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(char_to_byte.get(char, 0) for char in token)
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token for token, i in self._special.items()}
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int64,
        )
        self._pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens, pre_token_counts = split_byte_level(texts, self._special)
        ids = self._cache(pre_tokens)
        return to_list_array(
            ids.flatten(), segment_sums(get_value_lengths(ids), pre_token_counts)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        unknown_id = len(self._spelling) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spelling.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        texts = pc.binary_join(to_list_array(token_bytes, get_value_lengths(ids)), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _cache(self) -> PreTokenCache:
        return PreTokenCache(self._tokenise)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _tokenise(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids for each pre-token."""
        lengths = get_value_lengths(pre_tokens)
        is_special = pc.is_in(
            pre_tokens, pa.array(self._special, pa.binary())
        ).to_numpy(zero_copy_only=False)
        heights = np.where(is_special | (lengths >= _SHORT), 0, np.frexp(lengths)[1])

        order = [np.flatnonzero(heights == 0)]
        ids = [
            pa.array(
                map(self._merge_one, pre_tokens.take(order[0]).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]
        for height in np.unique(heights[heights > 0]).tolist():
            indices = np.flatnonzero(heights == height)
            for batch_indices in np.array_split(
                indices, (len(indices) << height) // _LEAVES_AT_ONCE + 1
            ):
                order.append(batch_indices)
                ids.append(
                    self._merge_side_by_side(pre_tokens.take(batch_indices), height)
                )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(order)))

    def _merge_one(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to one pre-token. Leaf keys are ``rank << height | position``, so ties break leftmost."""
        if pre_token in self._special:
            return [self._special[pre_token]]
        ranks = self._pair_ranks
        no_rank = len(self._pairs)
        height = len(pre_token).bit_length()
        width = 1 << height
        tokens = self._byte_ids[list(pre_token)].tolist() + [_REMOVED_TOKEN] * (
            width + 1 - len(pre_token)
        )
        prev_pos = [0, *range(width)]
        next_pos = list(range(1, width + 1))

        def get_leaf_key(pos: int) -> int:
            return (
                ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], no_rank) << height
                | pos
            )

        tree = [0] * width + [get_leaf_key(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> height) < no_rank:
            left = tree[1] & width - 1
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), _REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, min_key = width + pos, get_leaf_key(pos)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return [token for token in tokens if token != _REMOVED_TOKEN]

    def _merge_side_by_side(self, pre_tokens: pa.Array, height: int) -> pa.Array:
        """Vectorised `_merge_one` for pre-tokens under ``2 ** height`` bytes. Each step merges one pair per tree."""
        lengths = get_value_lengths(pre_tokens)
        no_rank = len(self._pairs)
        width = 1 << height
        positions = np.arange(len(lengths) * width)
        tokens = np.full(len(positions) + 1, _REMOVED_TOKEN)
        tokens[segment_ids(lengths) * width + segment_positions(lengths)] = (
            self._byte_ids[get_byte_view(pre_tokens)]
        )
        prev_pos = positions - (positions % width > 0)
        next_pos = positions + 1

        def get_leaf_keys(pos: np.ndarray) -> np.ndarray:
            ranks = self._pair_index.get_indexer(
                tokens[pos] << 32 | tokens[next_pos[pos]]
            )
            return np.where(ranks < 0, no_rank, ranks) << 32 | pos

        levels = [get_leaf_keys(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(roots := roots[roots >> 32 < no_rank]):
            left = roots & 0xFFFFFFFF
            right = next_pos[left]
            tokens[left], tokens[right] = self._merged[roots >> 32], _REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = get_leaf_keys(nodes)
            for child_level, parent_level in zip(levels, levels[1:]):
                parent_level[nodes >> 1] = np.minimum(
                    child_level[nodes], child_level[nodes ^ 1]
                )
                nodes >>= 1
            roots = levels[-1][left >> height]
        is_token = tokens[:-1] != _REMOVED_TOKEN
        return to_list_array(
            tokens[:-1][is_token].astype(np.int32),
            is_token.reshape(-1, width).sum(axis=1),
        )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself, and other bytes use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _require_byte_level(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tok = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = not (
        config.get("normalizer")
        or pre_tok.get("add_prefix_space")
        or any(map(model.get, unsupported))
    )
    if not (
        is_plain
        and model["type"] == "BPE"
        and pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", 1)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
