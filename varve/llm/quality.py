"""Quality filtering based on per-document signals and frequency-based boilerplate detection.

Lines are normalised and hashed, and their document frequency is computed per host. A line above the thresholds is
recounted with each near-duplicate group treated as one document. If it still exceeds them it is removed, and
documents with too little remaining text are rejected. Counting shuffles only hashes; near-duplicate detection
shuffles the texts of its candidates.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.llm.batches import (
    get_byte_view,
    get_value_lengths,
    to_list_array,
    segment_ids,
    segment_positions,
    temp_column_name,
    segment_sums,
    to_struct_array,
    make_vectorised_udf,
    sanitize_text,
    expand_struct,
)
from varve.llm.minhash import find_near_duplicates
from varve.llm.sieve import might_contain
from varve.llm.words import Shingles, TokenizedTexts, extend, hash_texts, mix64
from varve.operators.skew import salted_join
from varve.runtime.workspace import Workspace

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5
_METRICS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in SIGNALS)
    + ", lines array<struct<line:bigint,place:int,words:int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it occurs in more than ``max_line_documents`` of its host's documents, regardless of host
    size. Lines of up to ``short_line_words`` words can match by chance, so they must also occur in more than
    ``max_line_share`` of those documents. A document needs ``min_words`` both before and after boilerplate removal; at
    most ``max_repeat_percent`` of its words may be repeated, and at most ``max_removed_percent`` may be boilerplate.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 80
    short_line_words: int = 4


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add quality signals computed over the full ``text``, and the resulting verdict.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters, and the symbols ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated 5-gram;
    - ``base_failed``: the text is too short or too repetitive before boilerplate removal;
    - ``n_boilerplate_lines``, ``n_boilerplate_words``, ``clean_text``: boilerplate counts and the text without it;
    - ``kept``: the document passes the base checks and has enough text left after boilerplate removal.

    Line comparison ignores case, punctuation and whitespace, and treats all numbers as equal. Documents are identified
    by content: exact duplicates and repeated rows count once, get the same verdict, and are left for deduplication.
    Near-duplicates also count once, so they keep the lines that they share only with each other.
    Rows with a null ``host_col`` form one host. A null text has no words and fails; its ``clean_text`` is empty.
    """
    verdicts = _compute_quality_verdicts(
        docs, rules, host_col, Workspace(docs.sparkSession)
    )
    verdict_col = temp_column_name()
    verdict = F.col(verdict_col)
    new_columns = {
        field: verdict[field] for field in verdicts.drop("row", "places").columns
    }
    joined = _join_verdicts(docs, host_col, verdicts, verdict_col)
    return joined.withColumns(
        new_columns | {"clean_text": _remove_lines(verdict["places"])}
    ).drop(verdict_col)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the documents that pass the rules, with their original columns and boilerplate removed from ``text``.

    The shuffle is mostly limited to texts that are rejected or lose a line. Intermediate tables are deleted as soon
    as the verdicts for those texts are stored.
    """
    with closing(Workspace(docs.sparkSession)) as temp_workspace:
        verdicts = _compute_quality_verdicts(
            docs, rules, host_col, temp_workspace
        ).select("row", "places", "kept")
        affected = Workspace(docs.sparkSession).store(
            verdicts.where(~F.col("kept") | (F.size("places") > 0))
        )
    verdict_col = temp_column_name()
    maybe_affected = might_contain(_verdict_join_key(host_col), affected.select("row"))
    verdict = F.col(verdict_col)
    cleaned = (
        _join_verdicts(docs.where(maybe_affected), host_col, affected, verdict_col)
        .where(verdict.isNull() | verdict["kept"])
        .withColumn("text", _remove_lines(F.coalesce(verdict["places"], F.array())))
    )
    return (
        docs.where(~maybe_affected)
        .withColumn("text", sanitize_text())
        .union(cleaned.drop(verdict_col))
    )


def _verdict_join_key(host_col: str) -> Column:
    """Build a join key from everything a verdict depends on, plus ``doc_id`` to spread duplicates across tasks."""
    return F.struct(
        "doc_id",
        F.xxhash64(column(host_col)).alias("host"),
        F.xxhash64("text").alias("content"),
    )


def _join_verdicts(
    docs: DataFrame, host_col: str, verdicts: DataFrame, verdict_col: str
) -> DataFrame:
    """Add each row's verdict, or null, as the struct ``verdict_col``. The join itself does not need the text."""
    join_key = temp_column_name()
    keyed_verdicts = verdicts.select(
        F.col("row").alias(join_key), F.struct("*").dropFields("row").alias(verdict_col)
    )
    return (
        docs.withColumn(join_key, _verdict_join_key(host_col))
        .join(keyed_verdicts, join_key, "left")
        .drop(join_key)
    )


def _remove_lines(line_indices: Column) -> Column:
    remaining = F.filter(
        F.split(sanitize_text(), "\n"),
        lambda _, index: ~F.array_contains(line_indices, index),
    )
    return F.array_join(remaining, "\n")


def _compute_quality_verdicts(
    docs: DataFrame, rules: QualityRules, host_col: str, workspace: Workspace
) -> DataFrame:
    """Compute the signals, verdict and boilerplate line indices (``places``) for each distinct ``row``."""
    signals_udf = make_vectorised_udf(docs.sparkSession, _measure, _METRICS_SCHEMA)
    keyed_texts = docs.select(_verdict_join_key(host_col).alias("row"), "text")
    metrics = workspace.store(
        expand_struct(keyed_texts, signals_udf(sanitize_text())).drop("text")
    )

    n_words = F.col("n_words")
    removed_lines = F.coalesce("removed", F.array())
    n_removed_words = F.aggregate(
        removed_lines, F.lit(0).cast("bigint"), lambda acc, line: acc + line["words"]
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_little_content = (n_words - n_removed_words < rules.min_words) | (
        100 * n_removed_words > rules.max_removed_percent * n_words
    )
    boilerplate = _find_boilerplate_lines(keyed_texts, metrics, rules, workspace)
    joined = metrics.drop("lines").distinct().join(boilerplate, "row", "left")
    return joined.select(
        "row",
        removed_lines["place"].alias("places"),
        *SIGNALS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_little_content).alias("kept"),
        F.size(removed_lines).cast("bigint").alias("n_boilerplate_lines"),
        n_removed_words.alias("n_boilerplate_words"),
    )


def _find_boilerplate_lines(
    texts: DataFrame, metrics: DataFrame, rules: QualityRules, workspace: Workspace
) -> DataFrame:
    """Return the boilerplate lines (``removed``) of each ``row`` that has any."""
    lines = metrics.select("row", "row.host", F.inline("lines"))
    line_key = ["host", "line"]
    count_aggs = F.count_distinct("row.content").alias("documents"), F.count("*").alias(
        "count"
    )
    is_frequent = F.col("count") > rules.max_line_documents
    is_short = (F.min("words") <= rules.short_line_words).alias("short")
    line_counts = workspace.store(
        lines.groupBy(*line_key).agg(*count_aggs, is_short).where(is_frequent)
    )
    host_counts = workspace.store(
        metrics.groupBy("row.host").agg(*count_aggs).where(is_frequent)
    )

    host_thresholds = host_counts.select(
        "host", (F.col("documents") * rules.max_line_share).alias("by_chance")
    )
    threshold = F.greatest(
        F.lit(rules.max_line_documents), F.when(F.col("short"), F.col("by_chance"))
    )
    frequent_lines = salted_join(
        line_counts.where(F.col("documents") > rules.max_line_documents),
        host_thresholds,
        ["host"],
        host_counts,
    )
    frequent_lines = frequent_lines.where(F.col("documents") > threshold).select(
        *line_key, threshold.alias("limit")
    )
    candidate_lines = workspace.store(
        salted_join(lines, frequent_lines, line_key, line_counts, "inner")
    )

    boilerplate = (
        _with_duplicate_group(candidate_lines, texts, workspace)
        .groupBy(*line_key, "limit")
        .agg(F.count_distinct("component_id").alias("groups"))
        .where(F.col("groups") > F.col("limit"))
    )
    return (
        salted_join(
            candidate_lines,
            boilerplate.select(*line_key),
            line_key,
            line_counts,
            "inner",
        )
        .groupBy("row")
        .agg(F.collect_set(F.struct("place", "words")).alias("removed"))
    )


def _with_duplicate_group(
    candidate_lines: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each row's near-duplicate ``component_id``, searching only candidate ``texts`` and a few false positives."""
    row_id = F.xxhash64("row")
    candidate_docs = texts.where(
        might_contain(F.col("row"), candidate_lines.select("row"))
    ).select(row_id.alias("doc_id"), "text")
    # Materialise the candidates so the bitmap filter and the search don't each need a Python worker in the same task.
    groups = (
        find_near_duplicates(workspace.store(candidate_docs), workspace=workspace)
        .select("doc_id", "component_id")
        .distinct()
    )
    return candidate_lines.join(groups, row_id == F.col("doc_id"))


def _measure(texts: pa.Array) -> pa.Array:
    """Compute each text's quality signals, and the hash, index and word count of each non-blank line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    n_lines = get_value_lengths(lines_per_text)
    words = TokenizedTexts.of(lines)
    n_words = segment_sums(words.counts, n_lines)
    has_word = words.counts > 0

    text_line_keys = (
        segment_ids(n_lines) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    symbol_counts = segment_sums(
        is_symbol[get_byte_view(words.vocabulary)], get_value_lengths(words.vocabulary)
    )
    line_structs = to_struct_array(
        line=_line_hashes(words).view(np.int64),
        place=segment_positions(n_lines).astype(np.int32),
        words=words.counts.astype(np.int32),
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], n_words
        ),
        n_symbols=segment_sums(symbol_counts[words.codes], n_words),
        n_dup_lines=segment_sums(
            pd.Index(text_line_keys).duplicated() & has_word, n_lines
        ),
        n_repeat_words=segment_sums(
            _in_repeated_window(words.hashes(), n_words), n_words
        ),
        lines=to_list_array(
            line_structs.filter(has_word), segment_sums(has_word, n_lines)
        ),
    )


def _line_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return an order-sensitive hash of each line's normalised words."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"\pP+", ""
    )
    normalised = pc.replace_substring_regex(normalised, r"\pN+", "0")
    is_nonempty = (get_value_lengths(normalised) > 0)[words.codes]
    counts = segment_sums(is_nonempty, words.counts)
    return segment_sums(
        mix64(
            extend(
                segment_positions(counts),
                hash_texts(normalised)[words.codes[is_nonempty]],
            )
        ),
        counts,
    )


def _in_repeated_window(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    shingles = Shingles.of(word_hashes, n_words, _REPEAT_WORDS)
    repeated_starts = shingles.starts[
        pd.Index(extend(segment_ids(shingles.counts), shingles.hashes)).duplicated(
            keep=False
        )
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
