"""PII detection and redaction with weak supervision (Ratner et al., "Data Programming", 2016).

Four deterministic rules detect email addresses, IP addresses, card numbers and phone numbers. Looser patterns
generate candidate spans, on which regex, gazetteer and context labelers vote. No manual labels are needed:

1. Spark counts the occurrences of each vote combination across the corpus.
2. Expectation-maximisation estimates each labeler's reliability from the agreement between labelers.
3. The weighted votes serve as soft labels for a span classifier, which also uses word shape and context features.

Texts are never shuffled, and the data stored or collected for training contains only votes and hashed features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import map_batches, make_vectorised_udf, sanitize_text
from varve.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    RULES,
    CANDIDATE_PATTERNS,
    Candidate,
    Pattern,
    Rule,
    Suspect,
    prefilter_texts,
)
from varve.runtime.sessions import create_literal_table
from varve.runtime.workspace import Workspace

_VOTES_SCHEMA = "kind string, votes array<bigint>"
_SPANS_SCHEMA = (
    "array<struct<kind:string,start:bigint,end:bigint,base:boolean,probability:double>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "probability": pa.float64(),
    }
)

# The log-odds of a candidate when every labeler abstains.
_PRIOR_LOG_ODDS = -1.0
# A labeler's prior reliability, the prior's weight in pseudo-votes, and the range that estimates are clipped to.
_PRIOR_RELIABILITY = 0.9
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.6, 0.99)
_NUM_HASHED_FEATURES = 2**14
_WORD_SHAPE_PATTERNS = [
    (regex.compile(pattern), symbol)
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\d", "9"))
]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    probability: float


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a candidate's votes and hashed features, with the reliabilities used to train it."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        logit = (
            _PRIOR_LOG_ODDS
            + self.vote_weights @ candidate.votes()
            + self.feature_weights[_hash_features(candidate)].sum()
        )
        return float(_sigmoid(logit))


def train_span_classifier(
    docs: DataFrame, max_examples: int = 20_000
) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates in ``text``, and fit the classifier on up to ``max_examples``.

    Examples are deduplicated, then sampled evenly across (kind, votes) strata so that rare combinations are
    represented. If there are no candidates, the classifier weights all votes equally.
    """
    spark = docs.sparkSession
    featurised = map_batches(
        docs.select(sanitize_text()),
        _describe,
        f"{_VOTES_SCHEMA}, features array<bigint>",
    )
    candidates = Workspace(spark).store(
        featurised.groupBy("kind", "votes", "features").count()
    )
    # Safe to collect: at most len(PII_KINDS) * 3 ** len(LABELERS) rows.
    vote_counts = candidates.groupBy("kind", "votes").agg(
        F.sum("count").alias("spans"), F.count("*").alias("distinct")
    )
    vote_counts = sorted(vote_counts.collect())
    reliabilities = estimate_reliabilities(
        np.array([row.votes for row in vote_counts]).reshape(-1, len(LABELERS)),
        np.array([row.spans for row in vote_counts]),
    )

    sample_rates = [
        (row.kind, row.votes, max_examples / len(vote_counts) / row.distinct)
        for row in vote_counts
    ]
    sample_key = (
        F.pmod(F.xxhash64("votes", "features"), F.lit(2**40)) / 2**40 / F.col("rate")
    )
    examples = (
        candidates.join(
            F.broadcast(
                create_literal_table(
                    spark, sample_rates, f"{_VOTES_SCHEMA}, rate double"
                )
            ),
            ["kind", "votes"],
        )
        .filter(sample_key < 1)
        .orderBy(sample_key, "votes", "features")
        .take(max_examples)
    )
    votes = np.array([row.votes for row in examples])
    features = np.array([row.features for row in examples])
    reliability_by_labeler = {
        labeler.__name__: value
        for labeler, value in zip(LABELERS, reliabilities.tolist())
    }
    return SpanClassifier(
        reliability_by_labeler, *_fit_weights(votes, features, reliabilities)
    )


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Add the PII ``spans`` in the full ``text``, sorted by start and then ``PII_KINDS`` order; empty for null text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``. ``base`` spans
    come from the four rules and are always kept, even if they overlap. Candidates scoring at least ``threshold`` are
    added by descending probability and then by start, unless they are fully covered by accepted spans or overlap one
    of the same kind. Rows are processed independently.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, classifier, threshold)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "spans",
        make_vectorised_udf(docs.sparkSession, detect_batch, _SPANS_SCHEMA)(
            sanitize_text()
        ),
    )


def redact(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``. Null and PII-free texts are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, classifier, threshold)
        redacted_by_row = {
            row: _redact_spans(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
            if spans
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    redacted = make_vectorised_udf(docs.sparkSession, redact_batch, "string")(
        sanitize_text()
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from combinations of ``votes`` and their ``counts``.

    The E-step computes the posterior probability that each combination is PII, given the reliabilities. The M-step
    computes the fraction of each labeler's votes that agree with those posteriors. Combinations with a single vote
    carry no information about agreement and are excluded.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(500):
        posteriors = _sigmoid(_PRIOR_LOG_ODDS + votes @ _log_odds(reliabilities))[
            :, None
        ]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        updated = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = updated.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _fit_weights(
    votes: np.ndarray, features: np.ndarray, reliabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit vote and feature weights with AdaGrad, initialised from and L2-regularised towards the label model.

    Dropout is applied to the votes at every step, so that the model also learns to predict from the features.
    """
    prior = np.concatenate([_log_odds(reliabilities), np.zeros(_NUM_HASHED_FEATURES)])
    weights = prior.copy()
    squared_grad_sum = np.ones(len(prior))
    rng = np.random.default_rng(0)
    vote_weights, feature_weights = np.split(weights, [len(reliabilities)])
    if len(votes):
        soft_labels = _sigmoid(_PRIOR_LOG_ODDS + votes @ vote_weights)
        for _ in range(200):
            masked_votes = votes * (rng.random(votes.shape) > 0.1)
            errors = (
                _sigmoid(
                    _PRIOR_LOG_ODDS
                    + masked_votes @ vote_weights
                    + feature_weights[features].sum(axis=1)
                )
                - soft_labels
            )
            feature_gradient = np.bincount(
                features.ravel(),
                np.repeat(errors, features.shape[1]),
                _NUM_HASHED_FEATURES,
            )
            gradient = np.concatenate([errors @ masked_votes, feature_gradient]) + 2 * (
                weights - prior
            )
            squared_grad_sum += gradient**2
            weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return vote_weights, feature_weights


def _find_spans_by_row(
    texts: pa.Array, classifier: SpanClassifier, threshold: float
) -> dict[int, list[Span]]:
    """Return the PII spans of each text that passes the prefilter, keyed by row index."""
    prefiltered = prefilter_texts(texts, (*RULES, *CANDIDATE_PATTERNS))
    return {
        row: _detect_spans(text, patterns, classifier, threshold)
        for row, text, patterns in prefiltered
    }


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.end > last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
            last_end = span.end
    return "".join(parts) + text[last_end:]


def _detect_spans(
    text: str, patterns: list[Pattern], classifier: SpanClassifier, threshold: float
) -> list[Span]:
    rule_spans = [
        Span(rule.kind, start, end, True, 1.0)
        for rule in patterns
        if isinstance(rule, Rule)
        for start, end in rule.spans(text)
        if rule.accepts(text[start:end])
    ]
    predicted_spans = [
        Span(candidate.suspect.kind, candidate.start, candidate.end, False, probability)
        for candidate in _generate_candidates(text, patterns)
        if (probability := classifier.probability(candidate)) >= threshold
    ]
    spans = []
    kind_masks = np.zeros(len(text), np.uint16)
    for span in rule_spans + sorted(
        predicted_spans, key=lambda span: (-span.probability, span.start)
    ):
        coverage = kind_masks[span.start : span.end]
        kind_bit = 1 << PII_KINDS.index(span.kind)
        if span.base or not (coverage.all() or (coverage & kind_bit).any()):
            coverage |= kind_bit
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _generate_candidates(text: str, patterns: list[Pattern]) -> Iterator[Candidate]:
    candidate_patterns = (
        pattern for pattern in patterns if isinstance(pattern, Suspect)
    )
    return (
        Candidate.at(text, pattern, *span)
        for pattern in candidate_patterns
        for span in pattern.spans(text)
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [
            {
                "kind": candidate.suspect.kind,
                "votes": candidate.votes(),
                "features": _hash_features(candidate),
            }
            for _, text, patterns in prefilter_texts(batch[0], CANDIDATE_PATTERNS)
            for candidate in _generate_candidates(text, patterns)
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _hash_features(candidate: Candidate) -> list[int]:
    shape = candidate.value
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    values = (
        shape,
        candidate.value[:3],
        candidate.words[-1:],
        candidate.before[-1:],
        candidate.after,
    )
    return [
        zlib.crc32(f"{candidate.suspect.kind} {index} {value}".encode())
        % _NUM_HASHED_FEATURES
        for index, value in enumerate(values)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
