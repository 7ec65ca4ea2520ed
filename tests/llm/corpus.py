"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from varve.runtime.sessions import create_literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "a",
    "One Two",
    "it's they're we've I'm he'll she'd don't 'tis ''s 'S",
    "  leading   and trailing  \n",
    "naïve café é ÉCOLE İstanbul ß",
    "no break   wide 　 \x85next \x1c\x1f\x00 end",
    "日本語のテキスト、句読点。１２３ 🙂🙂 𝒳",
    "<|endoftext|>",
    "before  <|endoftext|><|endoftext|> after<|endoftext",
    "|> #*$%&|<> 12,345.67",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", sources[doc_id], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the first (ID) column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component, using union-find."""
    parent = {node_id: node_id for node_id in node_ids}

    def find_root(node_id: int) -> int:
        while parent[node_id] != node_id:
            node_id = parent[node_id]
        return node_id

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node_id: find_root(node_id) for node_id in parent}
