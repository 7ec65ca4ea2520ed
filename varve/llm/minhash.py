"""Near-duplicate detection with MinHash LSH and odd sketch filtering (Mitzenmacher, Pagh and Pham, 2014).

1. Compute a MinHash signature from each document's word shingles. Each band of the signature gives a bucket, and
   the whole signature is hashed into a parity bitmap (the odd sketch). Identical shingle sets are deduplicated.
2. Compare every member of a bucket with the bucket's smallest id. This is linear in the bucket size, and connects
   a group of close duplicates of any size.
3. If a bucket still spans several groups, compare the members outside its largest group with all other members,
   tile by tile. A pair that shares a bucket is skipped only if it is already connected.

Each comparison first checks the Hamming distance between the two sketches. Full shingle sets are sent to the tile
only for documents that still have a candidate match, and every link is verified on those sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    get_byte_view,
    split_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    to_struct_array,
    make_vectorised_udf,
    sanitize_text,
    expand_struct,
)
from varve.llm.sieve import might_contain
from varve.llm.tiles import TileBatch, replicate_to_tiles, map_tiles
from varve.llm.words import Shingles, TokenizedTexts, extend, mix64
from varve.operators.graphs import connected_components
from varve.operators.skew import salted_join
from varve.runtime.workspace import Workspace

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, content binary, buckets array<bigint>, sketch binary"
)
# Fixed overhead added to each member's shingle count when sizing blocks, so members per block are bounded too.
_MEMBER_SHINGLES = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Documents are linked if their shingle sets have at least ``percent`` Jaccard similarity.

    Each shingle has ``words`` words. With the default ``bands`` of ``rows`` samples, two pairs in 100,000 share no
    bucket at exactly 75 percent similarity, and one in eight million at 80 percent. A block holds about
    ``block_shingles`` shingles.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    sketch_bits: int = 512
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if self.sketch_bits % 64 or not 0 < self.percent <= 100:
            raise ValueError(
                "sketch_bits must be a multiple of 64, and percent from 1 to 100"
            )

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of two sets from the Hamming distance between their odd sketches.

        Each mismatched sample flips two bits, and matching samples cancel out.
        """
        bit_correlation = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(bit_correlation)

    @property
    def lowest_estimate(self) -> float:
        """The estimate for a pair at the threshold whose Hamming distance is five standard deviations above the mean."""
        similarity = self.percent / 100
        bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - similarity)
        bit_correlation = math.exp(-2 * expected_flips / bits)
        sampling_variance = bit_correlation**2 * 2 * expected_flips * similarity
        collision_variance = (
            bits * (1 - bit_correlation**2) / 4 - expected_flips * bit_correlation**2
        )
        return float(
            self.estimate(
                bits * (1 - bit_correlation) / 2
                + 5 * math.sqrt(sampling_variance + collision_variance)
            )
        )


def find_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), workspace: Workspace | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Shingles are
    built from the full ``text`` after ASCII lowercasing; a text shorter than one shingle yields a single shingle.
    Documents with no words, a null text or a null id are never linked and always kept. Duplicate rows get identical
    results.

    The result is backed by intermediate tables in ``workspace``, which defaults to a new workspace.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitize_text().alias("text")
    )

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        return _compute_signatures(_compute_shingle_sets(batch, method.words), method)

    signature = make_vectorised_udf(
        docs.sparkSession,
        compute_batch_signatures,
        _SIGNATURE_SCHEMA,
        size=2**19,
        rows=2**11,
    )("text")
    signatures_df = workspace.store(expand_struct(texts_df, signature).drop("text"))
    is_linkable = (F.col("n_shingles") > 0) & F.isnotnull("id")
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    )
    distinct_df = signatures_df.groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("count"), *signature_aggs
    )
    distinct_df = workspace.store(distinct_df)

    roots_df = _SimilaritySearch(
        texts_df, distinct_df.filter(is_linkable), method, workspace
    ).components()
    components_df = distinct_df.join(
        roots_df, F.col("id") == F.col("node"), "left"
    ).select("content", F.coalesce("root", "id").alias("root"))
    component_id = F.when(is_linkable, F.col("root")).otherwise(F.col("id"))
    return salted_join(
        signatures_df.select("id", "n_shingles", "content"),
        components_df,
        ["content"],
        distinct_df,
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate group, unchanged.

    Rows with the same id and text are deduplicated. Few texts are shuffled other than those that are dropped or
    share an id. The search's intermediate tables are deleted as soon as those ids are materialised.
    """
    aggregations = F.bool_and("kept").alias("kept"), F.count("*").alias("count")
    with closing(Workspace(docs.sparkSession)) as temp_workspace:
        per_id_df = (
            find_near_duplicates(docs, method, temp_workspace)
            .groupBy("doc_id")
            .agg(*aggregations)
        )
        affected_df = Workspace(docs.sparkSession).store(
            per_id_df.filter(~F.col("kept") | (F.col("count") > 1))
        )
    maybe_affected = might_contain(F.col("doc_id"), affected_df.select("doc_id"))
    retained_df = docs.filter(maybe_affected).join(
        affected_df.filter(~F.col("kept")), "doc_id", "anti"
    )
    return docs.filter(~maybe_affected).union(
        retained_df.dropDuplicates(["doc_id", "text"]).select(docs["*"])
    )


class _SimilaritySearch:
    """Finds near-duplicate links among the distinct shingle sets of a corpus."""

    def __init__(
        self,
        texts_df: DataFrame,
        distinct_df: DataFrame,
        method: MinHash,
        workspace: Workspace,
    ):
        self._method = method
        self._store = workspace.store
        self._sketches = distinct_df.select("id", "sketch")

        weight = F.least(
            F.col("n_shingles") + _MEMBER_SHINGLES, F.lit(method.block_shingles)
        )
        banded_df = distinct_df.select(
            "id", weight.alias("weight"), F.explode("buckets").alias("bucket")
        )
        bucket_stats_df = banded_df.groupBy("bucket").agg(
            F.min("id").alias("smallest"), F.count("*").alias("count")
        )
        shared_buckets_df = self._store(bucket_stats_df.filter(F.col("count") > 1))
        banded_df = banded_df.filter(
            might_contain(F.col("bucket"), shared_buckets_df.select("bucket"))
        )
        self._members = self._store(
            salted_join(
                banded_df, shared_buckets_df, ["bucket"], shared_buckets_df, "inner"
            )
        )

        def encode_shingle_sets(batch: pa.Array) -> pa.Array:
            return pa.array(
                [
                    shingle_set.tobytes()
                    for shingle_set in _compute_shingle_sets(batch, method.words)
                ],
                pa.binary(),
            )

        ids_df = self._members.select("id")
        # A shuffle hash join avoids sorting the texts. A broadcast join would start two Python workers per task,
        # which would then stay alive.
        candidates_df = texts_df.filter(might_contain(F.col("id"), ids_df)).join(
            ids_df.distinct().hint("shuffle_hash"), "id", "semi"
        )
        shingles = make_vectorised_udf(
            texts_df.sparkSession, encode_shingle_sets, "binary"
        )("text")
        self._sets = self._store(candidates_df.select("id", shingles.alias("shingles")))

    def components(self) -> DataFrame:
        """Return the component ``root`` of every linked ``node``, excluding the roots themselves."""
        roots_df = connected_components(self._star_links())
        extra_links_df = self._further_links(roots_df)
        if extra_links_df.isEmpty():
            return roots_df
        return connected_components(
            extra_links_df.union(roots_df.select("node", "root"))
        )

    def _star_links(self) -> DataFrame:
        """Compare each bucket's smallest id with its other members, merging buckets with the same smallest id."""
        members_df = self._store(
            self._members.select(
                F.col("smallest").alias("bucket"), "id", "weight"
            ).distinct()
        )
        is_probe = F.col("id") == F.col("bucket")
        buckets_df = members_df.groupBy("bucket").agg(
            F.sum(F.when(is_probe, F.col("weight"))).alias("probing"),
            F.sum(F.when(~is_probe, F.col("weight"))).alias("resting"),
            F.count("*").alias("count"),
        )
        return self._links(
            members_df.withColumn("group", F.col("id")), buckets_df, is_probe
        )

    def _further_links(self, roots_df: DataFrame) -> DataFrame:
        """Find links in buckets that span several groups, probing with the members outside the largest group.

        Two-member buckets are skipped because their only pair has already been compared.
        """
        members_df = self._store(
            self._members.filter(F.col("count") > 2)
            .join(roots_df, F.col("id") == F.col("node"), "left")
            .select("bucket", "id", "weight", F.coalesce("root", "id").alias("group"))
        )
        groups_df = members_df.groupBy("bucket", "group").agg(
            F.count("*").alias("count"), F.sum("weight").alias("weight")
        )
        largest_group = F.max(F.struct("count", "group", "weight"))
        buckets_df = groups_df.groupBy("bucket").agg(
            largest_group["group"].alias("largest"),
            (F.sum("weight") - largest_group["weight"]).alias("probing"),
            largest_group["weight"].alias("resting"),
            F.sum("count").alias("count"),
        )
        return self._links(
            members_df,
            buckets_df.filter(F.col("probing") > 0),
            F.col("group") != F.col("largest"),
        )

    def _links(
        self, members_df: DataFrame, buckets_df: DataFrame, is_probe: Column
    ) -> DataFrame:
        """Find links between groups by comparing each ``is_probe`` member with the rest of its ``bucket``.

        Only the buckets in ``buckets_df`` are searched. Each has a member ``count`` and the total weights of its
        probe (``probing``) and non-probe (``resting``) members.
        """
        method = self._method
        buckets_df = self._store(buckets_df)
        id_hash = F.xxhash64("id")
        probe_blocks, non_probe_blocks = (
            F.ceil(F.col(side) / method.block_shingles)
            for side in ("probing", "resting")
        )
        tiled_df = replicate_to_tiles(
            salted_join(members_df, buckets_df, ["bucket"], buckets_df, "inner"),
            block=F.when(is_probe, F.pmod(id_hash, probe_blocks)).otherwise(
                probe_blocks + F.pmod(id_hash, non_probe_blocks)
            ),
            partners=F.when(is_probe, probe_blocks + non_probe_blocks).otherwise(
                probe_blocks
            ),
        )
        with_sketch_df = tiled_df.select(
            "id", "bucket", "low", "high", "block", "group"
        ).join(self._sketches, "id")

        def filter_candidates(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
            has_candidate = np.zeros(len(tiles.rows), bool)
            for row, candidates, _ in _find_candidate_pairs(
                tiles, tiles["group"], method
            ):
                has_candidate[row] = has_candidate[candidates] = True
            yield tiles.rows.filter(has_candidate)

        def verify_candidates(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
            links = np.array(
                list(_find_verified_pairs(tiles, method)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"source": links[:, 0], "target": links[:, 1]})

        candidates_df = map_tiles(
            with_sketch_df, filter_candidates, with_sketch_df.schema.toDDL()
        )
        return self._store(
            map_tiles(
                candidates_df.join(self._sets, "id"),
                verify_candidates,
                "source bigint, target bigint",
            )
        )


def _find_candidate_pairs(
    tiles: TileBatch, groups: np.ndarray, method: MinHash
) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield ``(row, candidates, tile)``, where candidates are later rows in other ``groups`` with similar sketches."""
    sketches = (
        get_byte_view(tiles.rows["sketch"])
        .copy()
        .view(np.uint64)
        .reshape(len(tiles.rows), -1)
    )
    is_close = (
        method.estimate(np.arange(method.sketch_bits + 1)) >= method.lowest_estimate
    )
    for low, high in tiles.sides():
        for row in low:
            later_rows = slice(max(row + 1, high.start), high.stop)
            hamming_distances = np.bitwise_count(
                sketches[later_rows] ^ sketches[row]
            ).sum(axis=1)
            candidates = later_rows.start + np.flatnonzero(
                is_close[hamming_distances] & (groups[later_rows] != groups[row])
            )
            if len(candidates):
                yield row, candidates, slice(low.start, high.stop)


def _find_verified_pairs(
    tiles: TileBatch, method: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield links between groups, verified by exact Jaccard similarity.

    Linked groups are merged within the tile, which avoids comparing their remaining members.
    """
    shingle_sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64)
        for shingles in tiles.rows["shingles"]
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    groups = tiles["group"].copy()
    for row, candidates, tile in _find_candidate_pairs(tiles, groups, method):
        row_shingles = shingle_sets[row]
        candidate_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates]
        )
        overlap = segment_sums(
            row_shingles.take(
                row_shingles.searchsorted(candidate_shingles), mode="clip"
            )
            == candidate_shingles,
            sizes[candidates],
        )
        matches = candidates[
            100 * overlap
            >= method.percent * (len(row_shingles) + sizes[candidates] - overlap)
        ]
        if len(matches):
            merged_groups = np.unique(groups[[row, *matches]])
            groups[tile][np.isin(groups[tile], merged_groups)] = merged_groups[0]
            yield from ((group, merged_groups[0]) for group in merged_groups[1:])


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(lengths_to_offsets(words.counts)[1:], pad_lengths), 0
    )
    shingles = Shingles.of(padded, words.counts + pad_lengths, width)
    sorted_hashes = map(
        np.sort, np.split(shingles.hashes, lengths_to_offsets(shingles.counts)[1:-1])
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _compute_signatures(shingle_sets: list[np.ndarray], method: MinHash) -> pa.Array:
    """Return the size, 128-bit content hash, LSH buckets and odd sketch of each shingle set."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = (mix64(np.concatenate(shingle_sets)) >> 32).astype(np.uint32)
    is_nonempty = sizes > 0
    sample_ids = np.arange(method.samples)
    starts = lengths_to_offsets(sizes)[:-1][is_nonempty]
    min_hashes = np.zeros((len(shingle_sets), method.samples), np.uint64)
    # Multiplying by an odd number permutes the 32-bit integers.
    for sample_id, multiplier in enumerate(mix64(sample_ids).astype(np.uint32) | 1):
        min_hashes[is_nonempty, sample_id] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    samples = mix64(extend(sample_ids, min_hashes))

    bit_positions = (samples % method.sketch_bits).astype(
        np.int64
    ) + method.sketch_bits * np.arange(len(shingle_sets))[:, None]
    parities = np.packbits(
        np.bincount(
            bit_positions.ravel(), minlength=len(shingle_sets) * method.sketch_bits
        )
        & 1
    )
    return to_struct_array(
        n_shingles=sizes,
        content=pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            pa.binary(),
        ),
        buckets=to_list_array(
            samples.reshape(-1, method.rows).sum(axis=1).view(np.int64),
            [method.bands] * len(shingle_sets),
        ),
        sketch=split_bytes(
            parities, np.arange(len(shingle_sets)) * (method.sketch_bits // 8)
        ),
    )
