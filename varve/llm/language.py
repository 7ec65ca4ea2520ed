"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random sign vector. An n-gram vector is the element-wise product of its letter vectors,
each rotated by its position (binding). A text vector is the sum of its n-gram vectors (bundling), and a language
prototype is the sum over all its training texts. A text is assigned to the prototype with the highest cosine
similarity.

Bundles are integer sums, so each training task shuffles only one vector per language and the prototypes do not
depend on how the corpus is partitioned.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.batches import (
    map_batches,
    segment_ids,
    temp_column_name,
    segment_sums,
    iter_slices,
    to_struct_array,
    make_vectorised_udf,
    sanitize_text,
    expand_struct,
)
from varve.llm.sieve import might_contain
from varve.llm.words import mix64
from varve.runtime.workspace import Workspace

UNDETERMINED = "und"

_GRAM_LETTERS, _LETTER_BITS = 3, 21
# Small enough for a batch's unpacked vectors to fit in the CPU cache.
_NGRAM_BATCH_SIZE = 64
# Other languages in the same script reach about 0.4 of the median score; noisy in-language texts reach 0.5 or more.
_MEDIAN_SCORE_FRACTION = 0.45
_MIN_EXAMPLES = 5


@dataclass(frozen=True)
class LanguagePrototypes:
    """The sorted ``languages`` and a unit vector for each."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.vectors.shape[1]

    @property
    def chance(self) -> float:
        """The noise floor: three standard deviations of the score of a text that shares no n-gram with a language."""
        return 3 / self.dimensions**0.5


def train_prototypes(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguagePrototypes:
    """Train one prototype per non-null ``lang`` on the full ``text`` of its documents, including duplicates.

    To bound the model size, raise an error if there are more than ``max_languages`` distinct languages.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_vectors_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_slices(texts, 2**20):
                    ngram_counts = pc.value_counts(_extract_ngrams(texts[chunk])[0])
                    counts = (
                        ngram_counts.field("counts").to_numpy().astype(np.float64)[None]
                    )
                    bundle = _sum_ngram_vectors(
                        ngram_counts.field("values").to_numpy(), counts, dimensions
                    )[0]
                    sums[language.as_py()] += bundle.astype(np.int64)
                _check_language_count(len(sums), max_languages)
        if sums:
            yield pa.record_batch({"lang": list(sums), "bundle": list(sums.values())})

    labelled_df = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    totals = (
        map_batches(
            labelled_df, sum_vectors_by_language, "lang string, bundle array<bigint>"
        )
        .select("lang", F.posexplode("bundle").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "bundle"
            )
        )
        .filter(F.exists("bundle", lambda value: value != 0))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    _check_language_count(len(totals), max_languages)
    bundles = np.array([row.bundle for row in totals], np.float64).reshape(
        -1, dimensions
    )
    return LanguagePrototypes(
        tuple(row.lang for row in totals), _normalise_vectors(bundles)
    )


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, a cosine similarity from 0 to 1, using only the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in sorted order. Rows are scored independently.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)

    def predict_batch(texts: pa.Array) -> pa.Array:
        model = broadcast_prototypes.value
        ngrams, ngrams_per_text, has_letter = _extract_ngrams(texts)
        encoded = ngrams.dictionary_encode()
        shape = len(texts), len(encoded.dictionary)
        counts = np.bincount(
            segment_ids(ngrams_per_text) * shape[1] + encoded.indices.to_numpy(),
            minlength=shape[0] * shape[1],
        )
        bundles = _sum_ngram_vectors(
            encoded.dictionary.to_numpy(),
            counts.reshape(shape).astype(np.float32),
            model.dimensions,
        )
        similarities = _normalise_vectors(bundles.astype(np.float64)) @ model.vectors.T
        similarities = np.column_stack(
            [similarities, np.where(has_letter, -np.inf, np.inf)]
        )
        predictions = pa.array([*model.languages, UNDETERMINED]).take(
            similarities.argmax(axis=1)
        )
        return to_struct_array(
            lang_pred=predictions,
            score=similarities.max(axis=1).clip(0, 1).round(12) * has_letter,
        )

    predict_udf = make_vectorised_udf(
        docs.sparkSession,
        predict_batch,
        "lang_pred string, score double",
        size=2**17,
        rows=48,
    )
    return expand_struct(docs, predict_udf(sanitize_text()))


def filter_known_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, min_score: float | None = None
) -> DataFrame:
    """Return, unchanged, the documents that match a trained language with a score above ``min_score``.

    Scores increase with length, so the default threshold is a fraction of the median score of documents whose
    ``lang`` is the predicted language and whose letter count is in the same power-of-two band. Bands with too few
    examples fall back to the nearest shorter band. The default is never below ``prototypes.chance``, which is also
    the threshold when there are no labels.

    Scores are materialised without the text, and few texts other than the rejected ones are shuffled.
    """
    if min_score is not None:
        scored_df = identify_language(
            docs.select(F.struct("*").alias("document"), "text"), prototypes
        )
        return scored_df.filter(F.col("score") > min_score).select("document.*")

    workspace = Workspace(docs.sparkSession)
    join_key = temp_column_name()
    doc_hash = F.xxhash64(
        *(name for name in ("doc_id", "text") if name in docs.columns)
    )
    label = F.col("lang") if "lang" in docs.columns else F.lit(None)
    letter_count = F.length(F.regexp_replace(sanitize_text(), r"\P{L}+", ""))
    length_band = F.floor(F.log2(F.greatest(letter_count, F.lit(1))))
    keyed_df = docs.select(
        doc_hash.alias(join_key),
        label.cast("string").alias("label"),
        length_band.alias("band"),
        "text",
    )
    scored_df = workspace.store(identify_language(keyed_df, prototypes).drop("text"))

    with_threshold_df = scored_df.join(
        F.broadcast(_compute_score_thresholds(scored_df, prototypes.chance)),
        ["lang_pred", "band"],
    )
    rejected_df = workspace.store(
        with_threshold_df.filter(F.col("score") <= F.col("threshold"))
        .select(join_key)
        .distinct()
    )
    maybe_rejected = might_contain(doc_hash, rejected_df)
    return docs.filter(~maybe_rejected).union(
        docs.filter(maybe_rejected).join(
            rejected_df, doc_hash == F.col(join_key), "anti"
        )
    )


def _compute_score_thresholds(scored_df: DataFrame, min_threshold: float) -> DataFrame:
    """Compute the ``threshold`` per predicted language and length ``band``. Rounding bounds the median's memory use."""
    example_score = F.when(F.col("label") == F.col("lang_pred"), F.round("score", 3))
    median = F.when(F.count(example_score) >= _MIN_EXAMPLES, F.median(example_score))
    filled_median = F.last("median", ignorenulls=True).over(
        Window.partitionBy("lang_pred").orderBy("band")
    )
    return (
        scored_df.groupBy("lang_pred", "band")
        .agg(median.alias("median"))
        .select(
            "lang_pred",
            "band",
            F.greatest(
                F.lit(min_threshold), _MEDIAN_SCORE_FRACTION * filled_median
            ).alias("threshold"),
        )
    )


def _check_language_count(language_count: int, max_languages: int) -> None:
    if language_count > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all n-grams as packed code points, the n-gram count per text, and whether each text has a letter.

    Text is lowercased, combining marks count as word characters, and separators are collapsed to a single blank.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded], np.int64)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )

    char_counts = np.bincount(code_points)
    category_lookup = np.zeros(len(char_counts), np.uint8)
    category_lookup[char_counts > 0] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in np.flatnonzero(char_counts)
    ]
    categories = category_lookup[code_points]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))

    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    symbols = (code_points * in_word)[keep_mask]
    symbols_per_text = segment_sums(keep_mask, lengths)
    ngrams = symbols
    text_ids = segment_ids(symbols_per_text)
    for position in range(1, _GRAM_LETTERS):
        ngrams = ngrams[:-1] << _LETTER_BITS | symbols[position:]
    within_text = text_ids[: len(ngrams)] == text_ids[_GRAM_LETTERS - 1 :]
    return (
        pa.array(ngrams[within_text]),
        np.maximum(symbols_per_text - _GRAM_LETTERS + 1, 0),
        segment_sums(is_letter, lengths) > 0,
    )


def _sum_ngram_vectors(
    ngrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the count-weighted sum of the n-gram vectors for each row of ``counts``.

    Signs are stored as bits, so multiplication is an XOR.
    """
    letters = (
        ngrams[:, None] >> _LETTER_BITS * np.arange(_GRAM_LETTERS)
        & (1 << _LETTER_BITS) - 1
    )
    alphabet, letters = np.unique(letters, return_inverse=True)
    letter_vectors = (
        mix64(alphabet[:, None] << 32 | np.arange(dimensions // 64))
        .astype("<u8")
        .view(np.uint8)
    )
    rotated = [
        np.roll(letter_vectors, position, axis=1) for position in range(_GRAM_LETTERS)
    ]

    negative_counts = np.zeros((len(counts), dimensions), counts.dtype)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        chunk = slice(start, start + _NGRAM_BATCH_SIZE)
        ngram_vectors = np.bitwise_xor.reduce(
            [vectors[letter] for vectors, letter in zip(rotated, letters[chunk].T)]
        )
        negative_counts += counts[:, chunk] @ np.unpackbits(
            ngram_vectors, axis=1
        ).astype(counts.dtype)
    return counts.sum(axis=1, keepdims=True) - 2 * negative_counts
