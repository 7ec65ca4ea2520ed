"""Validate BPE encoding and unigram token counts against the tokenizers library."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import get_physical_plan
from varve.llm import queries
from varve.llm.bpe import ByteBpe, decode, encode
from varve.llm.pretokens import PreTokenCache, resolve_tokenizer_file
from varve.llm.token_counts import UnigramModel, count_tokens

LONG_TEXTS = [
    "a" * 70_001,
    generate_text(1, 9000).replace(" ", ""),
    " " * 3000 + "x",
    generate_text(2, 300) * 1500,
]
FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "é",
    "7",
    "!",
    "<|endoftext|>",
    "<|",
    "the",
    "aa",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)), max_size=6
)


@pytest.fixture(scope="module")
def unigram() -> UnigramModel:
    return UnigramModel.from_sentencepiece(resolve_tokenizer_file(queries.PIECES_FILE))


@pytest.fixture(scope="module")
def library_count(unigram):
    fallback_vocab = [
        ("<unk>", -30.0),
        *((f"<0x{byte:02X}>", -30.0) for byte in range(256)),
    ]
    model = models.Unigram([*fallback_vocab, *unigram.scores.items()], 0, True)
    return lambda text: len(model.tokenize(f" {text}")) if text else 0


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_bpe_token_ids_match_reference_tokenizer(bpe, library_bpe, texts):
    token_ids = bpe.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        library_bpe.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode(token_ids).to_pylist() == texts


def test_edge_case_and_long_texts_round_trip_without_shuffle(spark, bpe, library_bpe):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    docs_df = create_documents_df(spark, texts)
    result_df = decode(encode(docs_df, bpe), bpe)

    rows = sorted(result_df.select("doc_id", "ids", "decoded").collect())
    assert [row.ids for row in rows] == [
        library_bpe.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert get_physical_plan(result_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    frame, bpe, library_bpe
):
    invalid_sequences = [
        [127],
        [64, 172, 253, 65],
        [169, 254, 222],
        [64, 99_999, 50256],
    ]
    df = frame(
        "doc_id bigint, ids array<int>",
        *enumerate([*invalid_sequences, None, [None, -1, 64]]),
    )
    expected = [
        library_bpe.decode(token_ids, skip_special_tokens=False)
        for token_ids in invalid_sequences
    ]
    assert collect_column_by_id(decode(df, bpe), "decoded") == [*expected, "", "a"]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, bpe):
    docs_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert decode(encode(docs_df, bpe), bpe).select("decoded").first()[0] == "a�b"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_file("word_bpe_49k.json"))


def test_round_trip_query_digests_match_reference_tokenizer(
    spark, corpus, corpus_documents, library_bpe
):
    def build_expected_row(doc: dict) -> tuple:
        token_ids = library_bpe.encode(doc["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        return doc["doc_id"], len(token_ids), *digests

    assert sorted(queries.bpe_round_trip(spark, corpus).collect()) == list(
        map(build_expected_row, corpus_documents)
    )


def test_cache_respects_capacity_and_keeps_most_frequent_keys():
    cache_misses = []

    def compute_lengths(pre_tokens: pa.Array) -> pa.Array:
        cache_misses.extend(pre_tokens.to_pylist())
        return pc.binary_length(pre_tokens)

    cache = PreTokenCache(compute_lengths, capacity=1)
    for _ in range(2):
        assert cache(pa.array([b"rare", b"of", b"of"])).to_pylist() == [4, 2, 2]
    assert cache_misses == [b"rare", b"of", b"rare"]


@pytest.fixture(scope="session")
def metered_pool() -> pa.MemoryPool:
    """Track Arrow allocations. The pool must outlive its buffers, including those held by a failed test's traceback."""
    return pa.proxy_memory_pool(pa.default_memory_pool())


def test_full_cache_lookup_has_bounded_peak_memory(metered_pool):
    words = [b"%d" % number for number in range(280_000)]
    cache = PreTokenCache(lambda keys: keys)
    original_pool = pa.default_memory_pool()
    cache(pa.array(words[:250_000]))
    pa.set_memory_pool(metered_pool)
    try:
        results = cache(pa.array(words[:240_000:-1])).to_pylist()
    finally:
        pa.set_memory_pool(original_pool)
        del cache
    assert results == words[:240_000:-1]
    assert metered_pool.max_memory() < 24 * 2**20


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_unigram_counts_match_reference_tokenizer(unigram, library_count, texts):
    assert unigram.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_tokens_in_edge_case_and_long_texts(spark, unigram, library_count):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    assert collect_column_by_id(
        count_tokens(create_documents_df(spark, texts), unigram), "n_tokens"
    ) == list(map(library_count, texts))


def test_unigram_uses_most_probable_segmentation_and_prefers_longer_token_on_tie():
    model = UnigramModel({" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -5.0})
    assert model.count(pa.array(["ab", "ba", "é"])).to_pylist() == [2, 3, 3]


def test_count_query_matches_reference_and_approximates_sentencepiece(
    spark, corpus, corpus_documents, library_count
):
    texts = [doc["text"] for doc in corpus_documents]
    counts = collect_column_by_id(
        queries.unigram_token_counts(spark, corpus), "n_tokens"
    )
    sentencepiece_ids = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(queries.PIECES_FILE))
    ).encode(texts)

    assert counts == list(map(library_count, texts))
    assert sum(counts) == pytest.approx(sum(map(len, sentencepiece_ids)), rel=0.06)
