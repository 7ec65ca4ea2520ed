"""Test that every operator handles empty tables, null columns, duplicate rows and conflicting column names."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from varve.llm.bpe import decode, encode
from varve.llm.embeddings import find_near_duplicate_vectors
from varve.llm.extraction import extract_main_text, train_extractor
from varve.llm.language import identify_language, train_prototypes
from varve.llm.minhash import find_near_duplicates
from varve.llm.ngram_model import score_documents
from varve.llm.packing import tokenize_and_chunk, pack_chunks
from varve.llm.pii import detect_pii, train_span_classifier
from varve.llm.quality import apply_quality_rules
from varve.llm.token_counts import UnigramModel, count_tokens
from varve.runtime.sessions import run_jobs_concurrently

INPUT_SCHEMA = "doc_id bigint, vec_id bigint, text string, html string, lang string, source string, embedding array<float>, label int"
CONFLICTING_COLUMNS = """block bucket clean_text component_id content count decoded group held_out host id ids kept lang_pred length
    line lines n_shingles n_tokens n_words node offset rank root row score sequence_id spans start trains""".split()

OPERATORS = {
    "bpe": lambda df, bpe: decode(encode(df, bpe), bpe),
    "extraction": lambda df, _: extract_main_text(df, train_extractor(df, layouts=20)),
    "counts": lambda df, _: count_tokens(df, UnigramModel({"ab": -1.0})),
    "language": lambda df, _: identify_language(df, train_prototypes(df)),
    "scores": lambda df, _: score_documents(df, F.col("doc_id") > 0),
    "embeddings": lambda df, _: find_near_duplicate_vectors(df),
    "quality": lambda df, _: apply_quality_rules(df),
    "packing": lambda df, bpe: pack_chunks(tokenize_and_chunk(df, bpe)),
    "pii": lambda df, _: detect_pii(df, train_span_classifier(df)),
    "minhash": lambda df, _: find_near_duplicates(df),
}


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_tables(spark, frame, bpe, name):
    valid_row = (
        1,
        1,
        generate_text(1, 30),
        f"<p>{generate_text(1, 30)}",
        "en",
        "web",
        [1.0, 2.0],
        0,
    )
    input_df = frame(
        INPUT_SCHEMA,
        valid_row,
        valid_row,
        (None, None, *valid_row[2:]),
        (2, 2, *[None] * 6),
        [None] * 8,
    )

    def run_operator(df: DataFrame) -> tuple:
        result = OPERATORS[name](df, bpe)
        return result.dtypes, result.collect()

    (dtypes, baseline_rows), empty_result, (_, conflict_rows) = run_jobs_concurrently(
        spark,
        run_operator,
        [input_df, frame(INPUT_SCHEMA), add_conflicting_columns(input_df)],
        3,
    )
    assert len(baseline_rows) == 5
    assert empty_result == (dtypes, [])
    assert sorted(
        repr([row[column] for column, _ in dtypes]) for row in conflict_rows
    ) == sorted(repr(list(row)) for row in baseline_rows)
