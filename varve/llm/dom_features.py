"""Vectorised DOM feature extraction over batches of pages, for separating main content from boilerplate."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from varve.llm import dom
from varve.llm.batches import (
    get_byte_view,
    get_value_lengths,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;!?"))


class DomForest:
    """Parsed pages stored as flat arrays. Nodes are in document order, so node ``i``'s subtree is ``i:end[i]``."""

    def __init__(self, pages: Iterable[str]):
        trees = [dom.parse_html(page) for page in pages]
        parents, depths, flags, styles, texts, link_chars = zip(
            *(node for tree in trees for node in tree)
        )
        self.sizes = np.array([len(tree) for tree in trees])
        self.nodes = np.arange(len(parents))
        self.root = np.repeat(lengths_to_offsets(self.sizes)[:-1], self.sizes)
        self.parent = self.root + parents
        self.depth = np.array(depths)
        self.marks = np.array(flags)
        self.texts = pa.array(texts, pa.string())
        self._styles = (
            pa.array(styles, pa.string()).dictionary_encode().indices.to_numpy()
        )

        last_child = self.nodes.copy()
        np.maximum.at(last_child, self.parent, self.nodes)
        self.end = _follow(last_child) + 1
        self.chars = self.totals(np.fromiter(map(len, texts), np.int64, len(texts)))
        self.link_density = self.totals(np.array(link_chars)) / np.maximum(
            self.chars, 1
        )

    def has(self, flags: int) -> np.ndarray:
        return self.marks & flags > 0

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        return _follow(np.where(mask, self.nodes, self.parent))

    def within(self, mask: np.ndarray) -> np.ndarray:
        return mask[self.nearest(mask)]

    def features(self) -> np.ndarray:
        """Build the ``(n_features, n_nodes)`` matrix. Features are independent of language and of other pages."""
        n_blocks = self.totals(self.has(dom.TEXT))
        non_link_chars = self.chars * (1 - self.link_density)
        features = [
            *self._density(n_blocks, non_link_chars),
            *self._markup(non_link_chars),
            *self._position(n_blocks, non_link_chars),
            *self._siblings(n_blocks),
        ]
        return np.array(features, np.float32)

    def _density(
        self, n_blocks: np.ndarray, non_link_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Compute text length and density features for each subtree and its nearest multi-block container."""
        n_punctuation = self.totals(
            segment_sums(
                _IS_PUNCTUATION[get_byte_view(self.texts)],
                get_value_lengths(self.texts),
            )
        )
        container = self.nearest(n_blocks > 1)
        chars_per_block = self.chars / np.maximum(n_blocks, 1)
        page_share = non_link_chars / np.maximum(non_link_chars[self.root], 1)
        return [
            self.chars,
            n_blocks,
            chars_per_block,
            self.chars / (self.end - self.nodes),
            self.link_density,
            n_punctuation / np.maximum(self.chars, 1),
            page_share,
            n_blocks[container],
            chars_per_block[container],
            self.link_density[container],
            page_share[container],
        ]

    def _markup(self, non_link_chars: np.ndarray) -> list[np.ndarray]:
        """Compute features from the tags and attribute keywords of each node, its ancestors and its descendants."""
        has_title = self.totals(self.has(dom.TITLE)) > 0
        boilerplate = self.nearest(self.has(dom.CLUTTER))
        article = self.nearest(self.has(dom.ARTICLE))
        in_boilerplate = self.has(dom.CLUTTER)[boilerplate]
        in_article = self.has(dom.ARTICLE)[article]
        element = np.where(self.has(dom.TEXT), self.parent, self.nodes)
        own_flags = (
            dom.PARAGRAPH,
            dom.TITLE,
            dom.HEADING,
            dom.LIST | dom.ITEM,
            dom.TABLE,
            dom.CLUTTER,
            dom.CONTROLS,
        )
        return [
            self.has(dom.TEXT),
            *(self.has(flags)[element] for flags in own_flags),
            *(
                self.within(self.has(flags))
                for flags in (dom.MAIN, dom.CONTENT, dom.HEADER)
            ),
            in_article,
            in_article & has_title[article],
            self.totals(self.has(dom.ARTICLE)) > 0,
            self.totals(self.has(dom.ARTICLE) & ~in_boilerplate)[self.root] > 0,
            self.totals(self.has(dom.CLUTTER))[self.root],
            in_boilerplate,
            in_boilerplate & ~has_title[boilerplate],
            in_boilerplate
            * non_link_chars[boilerplate]
            / np.maximum(non_link_chars[self.root], 1),
            has_title,
        ]

    def _position(
        self, n_blocks: np.ndarray, non_link_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Compute node positions relative to the page, the title and the container with the most non-link text."""
        is_text = self.has(dom.TEXT)
        is_title = self.has(dom.TITLE)
        container = self.nearest(n_blocks > 1)
        weighted_chars = (
            non_link_chars
            * is_text
            * np.where(self.within(self.has(dom.CLUTTER)), 0.05, 1)
        )
        content_score = np.bincount(container, weighted_chars, len(container))
        max_score = np.maximum.reduceat(
            content_score, lengths_to_offsets(self.sizes)[:-1]
        )[segment_ids(self.sizes)]
        is_top_container = (content_score == max_score) & (max_score > 0)
        is_title_container = np.bincount(container, is_title, len(container)) > 0

        blocks_before = lengths_to_offsets(is_text)
        titles_before = lengths_to_offsets(is_title)
        return [
            self.depth,
            blocks_before[:-1] - blocks_before[self.root],
            blocks_before[self.end[self.root]] - blocks_before[self.end],
            titles_before[self.end[self.root]] > titles_before[self.end],
            content_score[container] / np.maximum(max_score, 1),
            self.totals(is_top_container) > 0,
            *(
                np.where(
                    self.within(mask),
                    self.depth[container] - self.depth[self.nearest(mask)],
                    -1,
                )
                for mask in (is_top_container, is_title_container)
            ),
        ]

    def _siblings(self, n_blocks: np.ndarray) -> list[np.ndarray]:
        """Compare each node with its siblings. A node without siblings takes the features of its outermost wrapper."""
        parent_key = np.where(self.nodes == self.root, -1 - self.nodes, self.parent)
        n_siblings = _group_sizes(parent_key)
        n_same_style = _group_sizes(parent_key << 32 | self._styles)
        order = np.argsort(parent_key, kind="stable")
        same_parent = parent_key[order[1:]] == parent_key[order[:-1]]
        prev_node = self.nodes.copy()
        next_node = self.nodes.copy()
        prev_node[order[1:][same_parent]], next_node[order[:-1][same_parent]] = (
            order[:-1][same_parent],
            order[1:][same_parent],
        )
        features = [
            n_siblings,
            n_same_style / n_siblings,
            self.chars * n_siblings / np.maximum(self.chars[self.parent], 1),
            self.within(
                (n_same_style > 1)
                & (n_blocks > 1)
                & (self.totals(self.has(dom.TITLE | dom.HEADING)) == 0)
            ),
            *(
                np.where(neighbour == self.nodes, -1, values[neighbour])
                for neighbour in (prev_node, next_node)
                for values in (self.chars, self.link_density)
            ),
        ]
        outermost_wrapper = self.nearest(n_siblings > 1)
        return [feature[outermost_wrapper] for feature in features]


def _follow(pointers: np.ndarray) -> np.ndarray:
    """Find the end of each chain by pointer jumping, in O(log n) iterations for a longest chain of length n."""
    while not np.array_equal(pointers, next_pointers := pointers[pointers]):
        pointers = next_pointers
    return pointers


def _group_sizes(keys: np.ndarray) -> np.ndarray:
    _, group_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return sizes[group_ids]
