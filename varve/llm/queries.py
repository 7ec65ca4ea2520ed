"""Named queries that run each operator with its production parameters on a full table in a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.bpe import ByteBpe, decode, encode
from varve.llm.embeddings import find_near_duplicate_vectors
from varve.llm.extraction import extract_main_text, train_extractor
from varve.llm.language import identify_language, train_prototypes
from varve.llm.minhash import find_near_duplicates
from varve.llm.ngram_model import score_documents
from varve.llm.packing import tokenize_and_chunk, pack_chunks
from varve.llm.pii import detect_pii, train_span_classifier
from varve.llm.pii_labelers import RULES
from varve.llm.pretokens import resolve_tokenizer_file
from varve.llm.quality import SIGNALS, apply_quality_rules
from varve.llm.token_counts import UnigramModel, count_tokens

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold`` of ``n_folds``, using a CRC32 of its id that any engine can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = ByteBpe(resolve_tokenizer_file(BPE_FILE))
    return decode(encode(read_table(spark, data_dir), tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping the surrounding boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under a unigram model, with its language and source for token budgeting."""
    model = UnigramModel.from_sentencepiece(resolve_tokenizer_file(PIECES_FILE))
    return count_tokens(read_table(spark, data_dir), model).select(
        "doc_id", "n_tokens", "lang", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir).withColumn("held_out", is_in_fold(2, 4))
    prototypes = train_prototypes(docs.filter(~F.col("held_out")))
    return identify_language(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability and perplexity under a trigram model of the corpus, with 20% held out."""
    scores = score_documents(read_table(spark, data_dir), trains=~is_in_fold(1, 5))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, boilerplate counts, and whether it passes the quality rules."""
    verdicts = apply_quality_rules(read_table(spark, data_dir))
    return verdicts.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into sequences of 1,024 tokens."""
    return packing_manifest(read_table(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the chunks of ``docs``, replacing token ids with a checksum so that the ids are never shuffled."""
    chunks = tokenize_and_chunk(docs, ByteBpe(resolve_tokenizer_file(BPE_FILE)))
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the high-confidence (``base``) spans, and a list of all spans."""
    docs = read_table(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detect_pii(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(count_base_spans(rule.kind) for rule in RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir))
