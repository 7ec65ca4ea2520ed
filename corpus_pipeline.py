"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the document schema and keep ``n_chars`` in sync with the text. Each stage's output is checkpointed as Parquet
under ``spark.checkpoint.dir`` and read back, so losing an executor only requires recomputing part of one stage. A
checkpoint is deleted once the next stage's output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.bpe import ByteBpe
from varve.llm.language import filter_known_languages, train_prototypes
from varve.llm.minhash import drop_near_duplicates
from varve.llm.packing import tokenize_and_chunk, pack_chunks
from varve.llm.pii import train_span_classifier, redact
from varve.llm.pretokens import resolve_tokenizer_file
from varve.llm.quality import filter_by_quality
from varve.llm.queries import BPE_FILE, read_table
from varve.runtime.workspace import Workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_known_languages(docs, train_prototypes(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, and drop documents that are short, repetitive or lose too much text."""
    return _update_char_count(filter_by_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders that identify the entity type."""
    return _update_char_count(redact(docs, train_span_classifier(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk with its token ``ids`` and position in a 1,024-token sequence.

    ``varve.llm.packing.assemble_sequences`` builds one row per sequence from this output, without the source text.
    """
    chunks = tokenize_and_chunk(docs, ByteBpe(resolve_tokenizer_file(BPE_FILE)))
    return pack_chunks(
        chunks.select(
            "doc_id",
            "start",
            "length",
            F.crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            "ids",
        )
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    previous_workspace = None
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.store(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.close()
        previous_workspace = workspace
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
