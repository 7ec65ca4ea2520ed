"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)
from varve.llm import queries
from varve.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    train_span_classifier,
    redact,
)

PII_CASES = [
    ("write to {} today", "email", "ann.lee [at] example [dot] org"),
    ("please call {} now", "phone", "(415) 555-0132"),
    ("or else {} works", "phone", "415-555-0178"),
    ("Telefon {} bitte", "phone", "030 55501234"),
    ("her SSN is {} it says", "national_id", "123-45-6789"),
    ("send it to {} soon", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("the host {} answered", "ip", "2001:db8:85a3::8a2e:370:7334"),
    ("with password={} set", "secret", "made-up-4711"),
    ("then {} leaked", "secret", "AKIA" + "MADEUP0123456789"),
    ("we met {} there", "name", "Maria Garcia"),
    ("ask Dr. {} about it", "name", "Quillon Varnack"),
    ("he lives at {} now", "address", "12 Invented Hill Road"),
    ("she was born on {} here", "birth_date", "1984-03-07"),
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the GNU General Public License, version 3.",
    "released on 2021-03-04 at 12:30:45 in New York",
    "order 4111111111111112 weighs 3.14159265 kg",
    "it cost 1 250 000 in 1990-2000",
    "ISBN 978-3-16-148410-0 and version 1.2.300.4",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of 123e4567-e89b-12d3-a456-426614174000",
    "a token: something that stands for a word",
]


def base_spans(text: str | None) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate: str) -> bool:
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def sentences() -> list[str]:
    return [template.format(value) for template, _, value in PII_CASES] + NON_PII_TEXTS


@pytest.fixture(scope="module")
def classifier(spark, sentences):
    return train_span_classifier(create_documents_df(spark, sentences))


def test_classifier_detects_pii_without_false_positives(spark, sentences, classifier):
    spans = collect_column_by_id(
        detect_pii(create_documents_df(spark, sentences), classifier), "spans"
    )
    detected = [
        [(span.kind, text[span.start : span.end]) for span in doc_spans]
        for text, doc_spans in zip(sentences, spans)
    ]
    assert detected == [[(kind, value)] for _, kind, value in PII_CASES] + [[]] * len(
        NON_PII_TEXTS
    )


def test_base_spans_match_reference_regexes_on_random_text(spark, classifier):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "🙂",
        "1",
        "0",
        "255",
        "256",
        "1.2.",
        "b.cc",
        "4111 1111 1111 1111",
        "55501",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    spans = collect_column_by_id(
        detect_pii(create_documents_df(spark, texts), classifier), "spans"
    )
    assert [
        [span[:3] for span in doc_spans if span.base] for doc_spans in spans
    ] == list(map(base_spans, texts))


def test_detects_pii_after_long_repetitive_prefix(spark, classifier):
    texts = [
        f"{fragment * 100_000} @ x@example.org"
        for fragment in ("a", "7", "1 ", "a.", "Aa", "+1 ", "a@", "token=")
    ]
    spans = collect_column_by_id(
        detect_pii(create_documents_df(spark, texts), classifier), "spans"
    )
    assert [doc_spans[-1][:3] for doc_spans in spans] == [
        ("email", len(text) - 13, len(text)) for text in texts
    ]


def test_estimates_reliabilities_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    labels = np.where(rng.random((50_000, 1)) < 0.27, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.015)


def test_redaction_covers_overlapping_spans_and_preserves_clean_texts(
    spark, classifier
):
    clean_texts = [None, "", generate_text(1, 50)]
    texts = [
        "🙂 x@example.org, 10.0.0.1",
        "from u@10.0.0.1.example on",
        "+1 192.168.100.200@example.org!",
        *clean_texts,
    ]
    redacted = collect_column_by_id(
        redact(create_documents_df(spark, texts), classifier), "text"
    )
    assert redacted == [
        "🙂 [EMAIL], [IP]",
        "from [EMAIL] on",
        "[PHONE][EMAIL]!",
        *clean_texts,
    ]


def test_personal_data_query_keeps_base_spans_and_adds_secrets_and_adjacent_cards(
    spark, corpus, corpus_documents
):
    for row, doc in zip(
        sorted(queries.personal_data_spans(spark, corpus).collect()),
        corpus_documents,
        strict=True,
    ):
        expected_base = [":".join(map(str, span)) for span in base_spans(doc["text"])]
        spans = row.spans.split(",") if row.spans else []

        assert row.base_sha256 == sha256(",".join(expected_base).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_base)
            for kind in ("email", "ip", "card", "phone")
        )
        card_spans = {
            f"card:{m.start()}:{m.end()}"
            for m in re.finditer(r"\b4[0-9]{15}\b", doc["text"])
            if base_spans(m[0])
        }
        secret_spans = {span for span in spans if span.startswith("secret")}
        assert [span for span in spans if span in expected_base] == expected_base
        assert set(spans) == {*expected_base, *card_spans, *secret_spans}
        assert len(secret_spans) == len(
            re.findall(r'password=\w|token = "|AKIA\w', doc["text"])
        )
