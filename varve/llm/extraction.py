"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Decoding then selects the set of nodes with the
highest total score under two constraints: a selected node has a selected parent, and a selected element has a
selected child. Each page is parsed, scored and decoded in a single task, so no shuffle is needed.

Training needs no manual labels. Sampled pages are labelled from their article markup, and synthetic layouts cover
the cases that those pages miss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import dom
from varve.llm.batches import (
    to_list_array,
    map_batches,
    segment_ids,
    segment_positions,
    segment_sums,
    iter_slices,
    make_vectorised_udf,
    sanitize_text,
)
from varve.llm.boosting import BoostedTrees
from varve.llm.dom_features import DomForest
from varve.llm.layouts import MAIN_TEXT_LETTER, SyntheticLayout
from varve.llm.words import extend, hash_texts, mix64

_SLICE_BYTES = 2**20
_EXAMPLE_SCHEMA = "draw bigint, is_main boolean, features array<float>"

# Returns two masks over a forest: the text blocks that are main text, and the nodes whose label is known.
_Labeler = Callable[[DomForest], tuple[np.ndarray, np.ndarray]]


def train_extractor(
    pages: DataFrame,
    sample_pages: int = 300,
    layouts: int = 1200,
    max_nodes: int = 80_000,
) -> BoostedTrees:
    """Train the model on about ``sample_pages`` distinct ``html`` values plus ``layouts`` synthetic pages.

    Pages and nodes are sampled by hash, and at most ``max_nodes`` nodes are collected to the driver. If ``pages``
    has no usable rows, the model is trained on the synthetic pages alone.
    """

    def generate_page_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_training_examples(batch[0], _label_by_markup)

    def generate_synthetic_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_training_examples(
                pa.array(
                    [SyntheticLayout(seed).html() for seed in batch[0].to_pylist()]
                ),
                _label_synthetic_pages,
            )

    is_sampled = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < sample_pages
    sample_df = pages.filter(is_sampled).select(sanitize_text("html")).distinct()
    examples = (
        map_batches(sample_df, generate_page_examples, _EXAMPLE_SCHEMA)
        .unionByName(
            map_batches(
                pages.sparkSession.range(layouts, numPartitions=8),
                generate_synthetic_examples,
                _EXAMPLE_SCHEMA,
            )
        )
        .orderBy("draw")
        .limit(max_nodes)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return BoostedTrees.fit(
        np.ascontiguousarray(features.T), examples["is_main"].to_numpy()
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text blocks of the full ``html``, joined by newlines in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null pages and
    pages without main text produce an empty string. Nodes that do not increase the total score are excluded. Rows
    are processed independently.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        forest = DomForest(htmls.to_pylist())
        is_selected = decode(
            forest.parent, model.log_odds(forest.features())
        ) & forest.has(dom.TEXT)
        return pc.binary_join(
            to_list_array(
                forest.texts.filter(is_selected),
                segment_sums(is_selected, forest.sizes),
            ),
            "\n",
        )

    extract_udf = make_vectorised_udf(
        pages.sparkSession, extract_batch, "string", _SLICE_BYTES
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def decode(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises the sum of ``log_odds`` under the parent-child constraints.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes the best gain from
    selecting each node. A top-down pass then selects each selected node's children with a positive gain, or its
    best child if there are none.
    """
    parents = parent.tolist()
    gains = log_odds.tolist()
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent_node := parents[node]) != node:
            gains[parent_node] += max(gains[node], 0)
            if (
                best_child[parent_node] < 0
                or gains[node] >= gains[best_child[parent_node]]
            ):
                best_child[parent_node] = node

    is_selected = [gain > 0 for gain in gains]
    for node, parent_node in enumerate(parents):
        is_selected[node] = is_selected[parent_node] and (
            is_selected[node] or best_child[parent_node] == node
        )
    return np.array(is_selected, bool)


def _generate_training_examples(
    htmls: pa.Array, labeler: _Labeler
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_slices(htmls, _SLICE_BYTES):
        forest = DomForest(htmls[chunk].to_pylist())
        is_main_text, is_labelled = labeler(forest)
        features = forest.features()
        sampling_keys = mix64(
            extend(
                segment_positions(forest.sizes),
                hash_texts(htmls[chunk])[segment_ids(forest.sizes)],
            )
        )
        examples = {
            "draw": sampling_keys.view(np.int64),
            "is_main": forest.totals(is_main_text) > 0,
            "features": to_list_array(
                features.T.ravel(), [len(features)] * len(sampling_keys)
            ),
        }
        yield pa.record_batch(examples).filter(is_labelled)


def _label_by_markup(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Label article text, excluding marked boilerplate, as main text in pages whose only article contains the title.

    Links and headers inside the article are ambiguous, so they are left unlabelled.
    """
    in_boilerplate = forest.within(forest.has(dom.CLUTTER))
    is_article = forest.has(dom.ARTICLE) & ~in_boilerplate
    is_titled_article = is_article & (forest.totals(forest.has(dom.TITLE)) > 0)
    in_eligible_page = (
        (forest.totals(is_article) == 1) & (forest.totals(is_titled_article) == 1)
    )[forest.root]
    is_main = forest.within(is_article) & ~in_boilerplate
    is_ambiguous = is_main & (
        (forest.link_density > 0.5) | forest.within(forest.has(dom.HEADER))
    )
    return is_main & forest.has(dom.TEXT), in_eligible_page & ~is_ambiguous


def _label_synthetic_pages(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    is_main_text = pc.match_substring(forest.texts, MAIN_TEXT_LETTER).to_numpy(
        zero_copy_only=False
    )
    return is_main_text, np.ones(len(is_main_text), bool)
