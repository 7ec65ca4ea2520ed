from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from varve.llm.sieve import might_contain


@pytest.mark.parametrize(("max_bytes", "most_passing"), [(2**20, 1600), (8, 20_000)])
def test_no_false_negatives_regardless_of_bitmap_saturation(
    spark, max_bytes, most_passing
):
    df = spark.range(-10_000, 10_000, 1, 2)
    keys_df = spark.range(-10_000, 10_000, 20, 2)
    matched_ids = {
        row.id
        for row in df.filter(
            might_contain(F.col("id").cast("int"), keys_df, max_bytes)
        ).collect()
    }
    assert (
        matched_ids >= set(range(-10_000, 10_000, 20))
        and len(matched_ids) <= most_passing
    )


def test_null_key_matches_and_empty_key_set_matches_nothing(frame):
    df = frame("id bigint", (None,), (1,))
    assert [row[0] for row in df.select(might_contain(F.col("id"), df)).collect()] == [
        True,
        True,
    ]
    assert [
        row[0] for row in df.select(might_contain(F.col("id"), df.limit(0))).collect()
    ] == [False, False]
