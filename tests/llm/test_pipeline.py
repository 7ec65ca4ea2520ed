from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.llm.test_odd_tables import add_conflicting_columns
from tests.support import read_file_contents, local_path
from varve.llm.packing import assemble_sequences
from varve.runtime.workspace import Workspace, get_checkpoint_dir


def list_scratch_files(spark) -> set[Path]:
    return set(local_path(get_checkpoint_dir(spark)).rglob("*.parquet"))


def read_column_names(files: set[Path]) -> set[str]:
    return {name for file in files for name in pq.read_schema(file).names}


def test_each_stage_processes_previous_stage_output(spark, library_bpe):
    clean_texts = [generate_text(seed, 60) for seed in range(8)]
    # The email address is synthetic.
    pii_text = f"{generate_text(20, 30)} someone@example.org"
    texts = [
        *(f"{text}\nFollow us for more" for text in clean_texts),
        pii_text,
        f"{clean_texts[0]} more",
        "spam " * 40,
        *EDGE_CASE_TEXTS[:5],
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 1"))
    input_dtypes, ids_by_stage = docs_df.dtypes, {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = Workspace(spark).store(stage(spark, docs_df, "unused"))
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
        assert docs_df.dtypes == input_dtypes

    expected = [*clean_texts, f"{generate_text(20, 30)} [EMAIL]"]
    assert set(range(11)) <= set(ids_by_stage["language_id"]) and not set(
        ids_by_stage["language_id"]
    ) & {11, 12, 13, 14}
    assert ids_by_stage["quality_rules"] == sorted([*range(10), 1])
    assert ids_by_stage["near_dedup"] == ids_by_stage["pii"] == list(range(9))
    assert [(row.text, row.n_chars) for row in sorted(docs_df.collect())] == [
        (text, len(text)) for text in expected
    ]

    chunks = corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    assert [chunk.length for chunk in sorted(chunks)] == [
        len(library_bpe.encode(text).ids) + 1 for text in expected
    ]


def test_packing_preserves_all_tokens_in_order(spark, library_bpe):
    texts = [generate_text(1, 900), generate_text(2, 40), generate_text(3, 15)]
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, texts), "unused"
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = [[] for _ in texts]
    for chunk in sorted(packed_df.collect()):
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert tokens_by_doc == [[*library_bpe.encode(text).ids, 0] for text in texts]


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_packs_most_documents_without_duplicates(
    spark, corpus, corpus_documents
):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()
    }
    texts = [doc["text"] for doc in corpus_documents if doc["doc_id"] in packed_doc_ids]
    assert 0.75 * len(corpus_documents) < len(texts) == len(set(texts))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [(corpus_pipeline.filter_quality, 9), (corpus_pipeline.deduplicate, 8)],
)
def test_filter_stage_leaves_no_text_or_features_in_scratch_space(spark, stage, kept):
    texts = [f"{generate_text(seed, 60)}\nFollow us for more" for seed in range(8)]
    existing_files = list_scratch_files(spark)
    result_df = stage(
        spark, create_documents_df(spark, [*texts, f"also {texts[0]}"]), "unused"
    )

    assert not read_column_names(list_scratch_files(spark) - existing_files) & {
        "text",
        "lines",
        "line",
        "shingles",
        "sketch",
        "bucket",
    }
    assert existing_files <= list_scratch_files(spark)
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(kept))


def test_pipeline_leaves_no_text_in_scratch_space_and_preserves_input(spark, tmp_path):
    create_documents_df(
        spark, [generate_text(seed, 60) for seed in range(8)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    existing_files = list_scratch_files(spark)
    input_contents = read_file_contents(str(tmp_path))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert "text" not in read_column_names(list_scratch_files(spark) - existing_files)
    assert (
        existing_files <= list_scratch_files(spark)
        and read_file_contents(str(tmp_path)) == input_contents
    )
    assert sorted(chunk.doc_id for chunk in packed_df.collect()) == list(range(8))
