"""Pre-tokenization: split text into spans that no token crosses, so that each can be tokenized independently."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Collection
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from varve.llm.batches import (
    get_byte_view,
    split_bytes,
    get_value_lengths,
    lengths_to_offsets,
)

_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
# English contraction suffixes that byte-level tokenizers keep attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class PreTokenCache:
    """Calls ``compute`` once per distinct pre-token and caches the ``capacity`` most frequently used results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 250_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._keys = pa.array([], pa.binary())
        self._answers = compute(self._keys)
        self._uses = np.zeros(0)

    def __call__(self, pre_tokens: pa.Array) -> pa.Array:
        n_cached = len(self._keys)
        keys, indices = self._coded(pre_tokens)
        results = pa.concat_arrays([self._answers, self._compute(keys[n_cached:])])

        frequencies = np.bincount(indices, minlength=len(keys)).astype(float)
        frequencies[:n_cached] += 0.97 * self._uses
        retained = np.sort(np.argsort(-frequencies)[: self._capacity])
        self._keys, self._answers, self._uses = (
            keys.take(retained),
            results.take(retained),
            frequencies[retained],
        )
        return results.take(indices)

    def _coded(self, pre_tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached keys followed by the new ones, and each pre-token's index into that array.

        A hash table is many times larger than its keys, so it is built on the batch and probed with the cached keys.
        """
        encoded = pre_tokens.dictionary_encode()
        matches = pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        key_indices = np.full(len(encoded.dictionary), -1, np.int32)
        key_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(key_indices < 0)
        key_indices[misses] = len(self._keys) + np.arange(len(misses))
        return (
            pa.concat_arrays([self._keys, encoded.dictionary.take(misses)]),
            key_indices[encoded.indices.to_numpy()],
        )


def split_at_boundaries(
    data: np.ndarray, is_start: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens that start where ``is_start`` is true, and their count per text delimited by ``offsets``."""
    starts = np.flatnonzero(is_start[: len(data)])
    return split_bytes(data, starts), np.diff(np.searchsorted(starts, offsets))


def split_byte_level(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened byte-level pre-tokens of ``texts`` and their count per text.

    A pre-token is a special token, a contraction, a run of whitespace, or a run of letters, numbers or other symbols
    with an optional leading space. Each boundary depends on only a few neighbouring bytes, so the search is vectorised.
    """
    data = get_byte_view(texts)
    offsets = lengths_to_offsets(get_value_lengths(texts))
    special_spans = _find_token_spans(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans.ravel()] = True

    classes = _classify_bytes(data)
    is_start = is_hard_boundary.copy()
    is_start[1 : len(data)] |= classes[1:] != classes[:-1]

    is_whitespace = classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1 : len(data)]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= _is_continuation_byte(data[last_whitespace])
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return split_at_boundaries(data, is_start, offsets)


def _find_token_spans(
    data: np.ndarray, offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest matches of ``tokens`` within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    spans = []
    if tokens and pattern.search(data):
        spans = [
            match.span()
            for bounds in zip(offsets[:-1], offsets[1:])
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = pa.array(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    lookup = np.array(
        [
            _classify_code_point(code_point)
            for code_point in code_points.dictionary.to_pylist()
        ],
        np.uint8,
    )
    classes[non_ascii] = lookup[code_points.indices.to_numpy()][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return classes


@functools.lru_cache(maxsize=2**16)
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for character_class, sample_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + chr(code_point))) == 1:
            return character_class
    return _WHITE
