"""Pack tokenised documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into chunks no longer than one sequence. Packing is planned using only the histogram of chunk
lengths, which has at most one bin per length regardless of corpus size. The plan lists the packing patterns and the
number of sequences that use each. Chunks are then ranked within their length, and the rank determines each chunk's
pattern, sequence and offset.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.batches import (
    split_bytes,
    get_value_lengths,
    to_list_array,
    lengths_to_offsets,
    segment_positions,
    temp_column_name,
    to_struct_array,
    make_vectorised_udf,
    sanitize_text,
)
from varve.llm.bpe import ByteBpe
from varve.runtime.sessions import create_literal_table
from varve.runtime.workspace import Workspace

SEQUENCE_TOKENS = 1024

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Token IDs take up to four times the bytes of their text, and both the worker and the executor hold a batch of them.
_TEXT_BATCH_BYTES = 2_000_000
_CHUNKS_SCHEMA = (
    "array<struct<start:bigint,length:bigint,doc_tokens:bigint,ids:binary>>"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, first_offset bigint"

# The (chunk length, chunk count) pairs in one sequence, longest first.
PackingPattern = tuple[tuple[int, int], ...]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns one row per chunk: ``doc_id``, its ``start`` offset within the document's ``doc_tokens``, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``. Duplicate
    rows produce duplicate chunks.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        encoded = broadcast_tokenizer.value.encode(texts)
        ids = np.insert(
            encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
            lengths_to_offsets(get_value_lengths(encoded))[1:],
            eos_id,
        )
        doc_lengths = get_value_lengths(encoded) + 1
        n_chunks = -(-doc_lengths // capacity)
        starts = segment_positions(n_chunks) * capacity
        doc_tokens = np.repeat(doc_lengths, n_chunks)
        lengths = np.minimum(doc_tokens - starts, capacity)
        chunk_bytes = split_bytes(
            ids, lengths_to_offsets(lengths)[:-1] * _TOKEN_ID_DTYPE.itemsize
        )
        return to_list_array(
            to_struct_array(
                start=starts, length=lengths, doc_tokens=doc_tokens, ids=chunk_bytes
            ),
            n_chunks,
        )

    chunk_udf = make_vectorised_udf(
        docs.sparkSession, encode_and_chunk, _CHUNKS_SCHEMA, size=2**22
    )
    return docs.select("doc_id", F.inline(chunk_udf(sanitize_text())))


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Chunks must have a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``; other columns are preserved
    and shuffled once. Chunks of equal length are distributed by a hash of ``doc_id`` and ``start``, which also mixes
    the documents. Duplicate chunks each get their own position.
    """
    spark = chunks.sparkSession
    chunks = Workspace(spark, _TEXT_BATCH_BYTES).store(chunks)
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        chunks.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # Safe to broadcast: at most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        create_literal_table(
            spark,
            _generate_slots(plan_packing_patterns(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )
    chunk_col = temp_column_name()
    ranked = _rank_within_length(
        chunks.select("doc_id", "start", "length", F.struct("*").alias(chunk_col)),
        histogram,
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    packed_chunk = (
        F.col(chunk_col)
        .withField(
            "sequence_id",
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("repeats")),
        )
        .withField(
            "offset",
            F.col("first_offset") + rank_in_slot % F.col("repeats") * F.col("length"),
        )
    )
    return (
        ranked.join(slots, "length")
        .filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(packed_chunk.alias(chunk_col))
        .select(f"{chunk_col}.*")
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, its chunks' ``doc_ids`` and ``offsets``, and ``ids``.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * _TOKEN_ID_DTYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, n_bytes.cast("int"), F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
        ).alias("ids"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Counter[PackingPattern]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Chunks are assigned longest first, always to the shortest existing packs. Chunks that do not fit open new packs,
    each of which is then the shortest and is filled as far as possible. Each length adds at most two patterns.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(pack_heap)
            n_assigned = min(count, remaining)
            last_length, repeats = pattern[-1]
            new_pattern = (
                (*pattern[:-1], (length, repeats + 1))
                if last_length == length
                else (*pattern, (length, 1))
            )
            heapq.heappush(pack_heap, (pack_length + length, new_pattern, n_assigned))
            if count > n_assigned:
                heapq.heappush(pack_heap, (pack_length, pattern, count - n_assigned))
            remaining -= n_assigned
        max_repeats = capacity // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    pack_heap, (repeats * length, ((length, repeats),), count)
                )

    pattern_counts: Counter[PackingPattern] = Counter()
    for _, pattern, count in pack_heap:
        pattern_counts[pattern] += count
    return pattern_counts


def _generate_slots(
    pattern_counts: Counter[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and chunk length, with its rank range and its first sequence ID and offset."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, count in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, sequence_id, offset
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a contiguous, zero-based ``rank`` within each length.

    Lengths are skewed, as half of all chunks may be full-length, so the n chunks of each length are hashed into
    sqrt(n) buckets. One window numbers the rows in a bucket and another computes the running total of a length's
    bucket sizes, so no window partition exceeds about sqrt(n) rows.
    """
    length_counts = F.broadcast(
        create_literal_table(
            chunks.sparkSession, histogram.items(), "length bigint, alike bigint"
        )
    )
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.ceil(F.sqrt("alike")))
    chunks = (
        chunks.join(length_counts, "length").withColumn("bucket", bucket).drop("alike")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    buckets = (
        chunks.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    )
    return chunks.join(buckets, ["length", "bucket"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )
