from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    lower_words,
    generate_text,
)
from tests.support import assert_matches_sql
from varve.llm import queries
from varve.llm.ngram_model import Smoothing, _TokenBlock, _to_blocks, score_documents
from varve.llm.statements import UNIGRAM_SCORES_SQL

START, END = " start", " end"


class ReferenceNgramModel:
    """Reference implementation of the n-gram model that evaluates the recursive smoothing formula directly."""

    def __init__(self, texts: list[str | None], order: int):
        self.order, self.counts = order, Counter()
        for text in texts:
            tokens = (START, *lower_words(text), END)
            for length in range(1, order + 1):
                self.counts.update(
                    tokens[start : start + length]
                    for start in range(len(tokens) - length + 1)
                )
        self.words = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (START,)
        ]
        self.mass = sum(self.counts[word,] for word in self.words) + 0.5 * (
            len(self.words) + 1
        )

    def chance(self, context: tuple, word: str) -> float:
        if not context:
            return (self.counts[word,] + 0.5) / self.mass
        context_count = self.counts[context]
        prior_weight = (
            Smoothing().strength * max(context_count, 1) ** Smoothing().growth
        )
        return (
            self.counts[(*context, word)]
            + prior_weight * self.chance(context[1:], word)
        ) / (context_count + prior_weight)

    def score(self, text: str | None) -> float:
        tokens = (START, *lower_words(text), END)
        probabilities = (
            self.chance(tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return sum(map(math.log10, probabilities))


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_on_edge_case_and_long_texts(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A b c x d e",
        "b c d",
        "a a a a a a",
        f"{generate_text(1, 700)} " * 30,
    ]
    model = ReferenceNgramModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    result = score_documents(
        create_documents_df(spark, texts), F.col("doc_id") % 3 > 0, order
    )
    assert collect_column_by_id(result, "score") == pytest.approx(
        [model.score(text) for text in texts]
    )


def test_ranks_and_counts_are_consistent_for_hashes_differing_only_in_low_bits():
    batch = pa.record_batch({"doc_id": [0], "trains": [True], "text": ["a b c d e f"]})
    block = _TokenBlock(next(_to_blocks([batch])), 0)
    block.words = np.array([6, 2, 6, 4, 2, 2**63, 0, 6], np.uint64)
    (keys, counts), (ranks, end_positions) = block.tally(1), block.number(1)
    assert counts.tolist() == [1, 2, 1, 3, 1]
    assert (keys[ranks] * 2).tolist() == block.words.tolist() and ranks[
        end_positions
    ].tolist() == [0, 1, 2, 3, 4]


def test_probabilities_sum_to_one_for_each_context():
    model = ReferenceNgramModel(["a b a c", "b a", None], 3)
    for context in [(), (START,), ("a",), ("b", "a"), ("c", "b"), ("new", "a")]:
        assert sum(
            model.chance(context, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    result = score_documents(
        create_documents_df(spark, ["a b", None]), F.lit(None).cast("boolean")
    )
    assert sorted(result.collect()) == [
        (0, True, 3, 0, 0, 0.0, 0.0),
        (1, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_scoring_query_matches_reference_and_outperforms_unigrams_on_held_out_documents(
    spark, corpus, corpus_documents
):
    result = queries.language_model_scores(spark, corpus)
    held_out_by_id = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1
        for doc in corpus_documents
    }
    reference_sql = f"WITH folds(doc_id, held_out) AS (VALUES {', '.join(map(str, held_out_by_id.items()))}) FROM ({UNIGRAM_SCORES_SQL})"
    assert_matches_sql(result.drop("score", "perplexity"), corpus, reference_sql)

    rows = sorted(result.collect())
    model = ReferenceNgramModel(
        [doc["text"] for doc in corpus_documents if not held_out_by_id[doc["doc_id"]]],
        3,
    )
    assert [row.score for row in rows] == pytest.approx(
        [model.score(doc["text"]) for doc in corpus_documents]
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
