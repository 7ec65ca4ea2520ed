from __future__ import annotations

import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column_by_id, create_documents_df
from varve.llm import queries
from varve.llm.language import (
    identify_language,
    filter_known_languages,
    train_prototypes,
)
from varve.llm.words import mix64

TRAINING_SAMPLES = [
    (
        "en",
        "The weather was fine and the children were playing in the garden with their friends.",
    ),
    (
        "de",
        "Das Wetter war schön und die Kinder spielten mit ihren Freunden im Garten.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду со своими друзьями."),
    ("de", None),
    ("xx", "123"),
    (None, "Ein Text ohne Sprache."),
]


@pytest.fixture(scope="module")
def prototypes(frame):
    return train_prototypes(
        frame("lang string, text string", *TRAINING_SAMPLES).repartition(3)
    )


def compute_reference_profile(text: str) -> np.ndarray:
    """Compute the text's normalised hypervector by binding and bundling one character trigram at a time."""

    def encode_letter(letter: str, position: int) -> np.ndarray:
        code_point = 0 if letter == " " else ord(letter)
        return np.roll(
            1
            - 2.0
            * np.unpackbits(mix64(code_point << 32 | np.arange(32)).view(np.uint8)),
            8 * position,
        )

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    profile = sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in zip(letters, letters[1:], letters[2:])
    )
    return profile / np.linalg.norm(profile)


def test_score_is_cosine_similarity_of_trigram_profiles(spark, prototypes):
    texts = [
        "The friends were in the GARDEN!",
        "die Freunde, die Kinder",
        "дети в саду",
    ]
    rows = sorted(
        identify_language(create_documents_df(spark, texts), prototypes).collect()
    )

    assert prototypes.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in rows] == ["en", "de", "ru"]
    assert [row.score for row in rows] == pytest.approx(
        [
            compute_reference_profile(text) @ compute_reference_profile(sample)
            for text, (_, sample) in zip(texts, TRAINING_SAMPLES)
        ]
    )


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    texts = [*EDGE_CASE_TEXTS, "́́", "the children " * 200_000]
    rows = sorted(
        identify_language(create_documents_df(spark, texts), prototypes)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )

    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in rows)
    assert rows[-1].lang_pred == "en"


def test_filter_drops_unknown_scripts_and_preserves_remaining_rows(spark, prototypes):
    docs = create_documents_df(
        spark, ["the garden", None, "12 34", "καλημέρα σε όλους τους φίλους"]
    )
    assert (
        filter_known_languages(docs, prototypes).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_filter_drops_unknown_languages_in_known_script(spark, frame, test_data):
    # Synthetic sentences in Italian, Dutch (mislabelled as German), Finnish and English.
    extra_docs = frame(
        "doc_id bigint, lang string, text string",
        (
            -1,
            None,
            "Il tempo era bello e i bambini giocavano in giardino con i loro amici mentre la nonna cucinava.",
        ),
        (
            -2,
            "de",
            "Het weer was mooi en de kinderen speelden met hun vrienden in de tuin terwijl oma kookte.",
        ),
        (
            -3,
            None,
            "Sää oli kaunis ja lapset leikkivät puutarhassa ystäviensä kanssa, kun isoäiti valmisti illallista.",
        ),
        (-4, None, TRAINING_SAMPLES[0][1]),
    )
    training_docs = queries.read_table(spark, str(test_data / "sf0.1")).select(
        extra_docs.columns
    )
    retained_ids = {
        row.doc_id
        for row in filter_known_languages(
            training_docs.union(extra_docs), train_prototypes(training_docs)
        ).collect()
    }
    high_quality_docs = (
        queries.read_table(spark, str(test_data / "sf0.1"), "labels")
        .filter("quality = 1")
        .join(training_docs, "doc_id")
    )

    assert {doc_id for doc_id in retained_ids if doc_id < 0} == {-4}
    assert {
        row.doc_id for row in high_quality_docs.collect() if len(row.text.split()) >= 10
    } <= retained_ids


def test_ties_resolve_to_first_language_alphabetically(spark, frame):
    identical_prototypes = train_prototypes(
        frame("lang string, text string", ("nn", "god dag"), ("nb", "god dag"))
    )
    assert collect_column_by_id(
        identify_language(
            create_documents_df(spark, ["god dag"]), identical_prototypes
        ),
        "lang_pred",
    ) == ["nb"]


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_prototypes = train_prototypes(create_documents_df(spark, []))
    result = identify_language(
        create_documents_df(spark, ["words", None]), empty_prototypes
    )
    assert set(result.select("lang_pred", "score").collect()) == {("und", 0.0)}


def test_training_rejects_too_many_languages(frame):
    with pytest.raises(Exception, match="more than 2 values"):
        train_prototypes(
            frame("lang string, text string", *TRAINING_SAMPLES), max_languages=2
        )


def test_language_query_is_accurate_on_held_out_documents(
    spark, corpus, corpus_documents
):
    rows = sorted(queries.document_languages(spark, corpus).collect())
    held_out = [
        (row.lang_pred == doc["lang"], doc["n_chars"])
        for row, doc in zip(rows, corpus_documents)
        if row.held_out
    ]

    assert len(held_out) > len(rows) / 5
    assert np.mean([is_correct for is_correct, _ in held_out]) > 0.98
    assert all(is_correct for is_correct, n_chars in held_out if n_chars > 300)
