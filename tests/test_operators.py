from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_row_counts
from varve import Lake, Record, read_history
from varve.operators.changes import build_change_feed, versions
from varve.operators.current import CurrentState
from varve.operators.graphs import connected_components, longest_path_lengths
from varve.operators.quality import deduplicate
from varve.operators.recovery import infer_value_type
from varve.operators.skew import salted_lookup, with_key_aggregates
from varve.runtime.workspace import Workspace

WEEKS = [dt.date(2025, 9, 1) + dt.timedelta(weeks=week) for week in (0, 1, 3, 4, 5)]
PRICE_RECORD = Record(keys=("shop", "item.no"), attributes=("unit price",), version="v")
SCHEMA = "shop string, `item.no` int, snapshot_date date, v int, `unit price` int"


@pytest.fixture(scope="module")
def history(frame):
    return frame(
        SCHEMA,
        ("a", 1, WEEKS[0], 1, None),
        ("a", 1, WEEKS[1], 2, None),
        ("a", 1, WEEKS[3], 2, None),
        ("a", 1, WEEKS[4], 2, None),
        ("a", 1, WEEKS[4], 3, 5),
        ("a", 1, WEEKS[4], 3, 5),
        ("a", 1, WEEKS[4], 3, 5),
        ("b", 1, WEEKS[2], 1, 7),
    )


def test_change_feed_with_a_composite_key(history):
    assert collect_row_counts(build_change_feed(history, PRICE_RECORD)) == to_multiset(
        ("a", 1, WEEKS[0], "inserted", None),
        ("a", 1, WEEKS[2], "deleted", None),
        ("a", 1, WEEKS[3], "inserted", None),
        ("a", 1, WEEKS[4], "updated", 5),
        ("b", 1, WEEKS[2], "inserted", 7),
        ("b", 1, WEEKS[3], "deleted", 7),
    )


def test_delete_closes_version_even_if_same_values_are_reinserted(history):
    assert collect_row_counts(versions(history, PRICE_RECORD)) == to_multiset(
        ("a", 1, 1, WEEKS[0], WEEKS[2], None),
        ("a", 1, 2, WEEKS[3], WEEKS[4], None),
        ("a", 1, 3, WEEKS[4], None, 5),
        ("b", 1, 1, WEEKS[2], WEEKS[3], 7),
    )


def test_deduplication_accounts_for_every_row(spark, tmp_path, history):
    clean_table, quarantine_table = (
        Lake(spark, str(tmp_path), layer).table("erp", "t")
        for layer in ("clean", "quarantine")
    )
    counts_df = deduplicate(history, PRICE_RECORD, clean_table, quarantine_table)

    assert collect_row_counts(
        counts_df.filter(F.col("snapshot_date") == WEEKS[4])
    ) == to_multiset((WEEKS[4], 4, 1, 1, 2))
    assert collect_row_counts(read_history(clean_table, WEEKS[4])) == to_multiset(
        ("a", 1, 3, 5, WEEKS[4])
    )
    quarantined_rows = collect_row_counts(
        read_history(quarantine_table), "v", "reason", "removed_rows"
    )
    assert quarantined_rows == to_multiset(
        (2, "stale_version", 1), (3, "exact_copy", 2)
    )


def test_current_state_tracks_soft_deletes_and_reinserts(
    spark, tmp_path, history, frame
):
    state = CurrentState(spark, str(tmp_path), PRICE_RECORD)
    schema = "shop string, `item.no` int, `unit price` bigint"
    state.seed(history)
    assert collect_row_counts(state.read(), "shop", "is_deleted") == to_multiset(
        ("a", False), ("b", True)
    )

    today = dt.date(2026, 3, 2)
    state.merge(frame(schema, ("b", 1, None), ("c", 1, 2**40)), today)
    assert collect_row_counts(state.read()) == to_multiset(
        ("a", 1, 5, WEEKS[0], WEEKS[4], True),
        ("b", 1, None, WEEKS[2], today, False),
        ("c", 1, 2**40, today, today, False),
    )
    with pytest.raises(ValueError, match="from after"):
        state.merge(frame(schema, ("c", 1, 1)), WEEKS[0])


def test_type_inference_requires_well_formed_numbers_and_valid_dates(frame):
    numbers = ["-0.30", "0" * 28, "9" * 28 + "." + "9" * 10]
    dates = ["0001-01-01", "1582-10-10", "2024-02-29"]
    texts = [
        "",
        " 1",
        "1\n",
        "1.",
        "+1",
        "1e3",
        "١",
        "9" * 29,
        "0." + "1" * 11,
        "0000-01-01",
        "2023-02-29",
        "2024-2-9",
    ]
    inferred_df = frame("value string", *zip(numbers + dates + texts)).withColumn(
        "kind", infer_value_type(F.col("value"))
    )
    expected = [
        dict.fromkeys(*group)
        for group in ((numbers, "number"), (dates, "date"), (texts, "text"))
    ]
    assert dict(inferred_df.collect()) == expected[0] | expected[1] | expected[2]


@pytest.fixture
def no_broadcasts(spark):
    """Return a session that simulates tables too large to broadcast and never coalesces its eight shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_max_partition_fraction(df, required_column: str) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(required_column))
        .collect()
    )
    return max(partition.rows for partition in partition_stats) / sum(
        partition.rows for partition in partition_stats
    )


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_lookup_matches_left_join_without_partition_skew(no_broadcasts, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    fact_df = no_broadcasts.range(8000, numPartitions=8).select(join_key.alias("key"))
    dimension_df = no_broadcasts.range(5000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    result_df = salted_lookup(fact_df, dimension_df, ["key"], hot_keys=4)

    assert collect_row_counts(result_df) == collect_row_counts(
        fact_df.join(dimension_df, "key", "left")
    )
    assert get_max_partition_fraction(result_df, "value") < 0.2


def test_key_aggregates_avoid_partition_skew(no_broadcasts):
    skewed_df = no_broadcasts.range(8000).withColumn(
        "key", F.when(F.col("id") < 4000, 0).otherwise(F.col("id"))
    )
    result_df = with_key_aggregates(skewed_df, ["key"], [F.count("*").alias("peers")])

    assert collect_row_counts(result_df, "id", "peers") == to_multiset(
        *((key, 4000 if key < 4000 else 1) for key in range(8000))
    )
    assert get_max_partition_fraction(result_df, "peers") < 0.2


def generate_random_edges(seed: int) -> list[tuple[int, int]]:
    """Generate a random DAG plus a few back edges, a separate cycle and a long path, with shuffled node IDs."""
    rng = random.Random(seed)
    edges = {tuple(sorted(rng.sample(range(120), 2))) for _ in range(130)}
    edges |= {(target, source) for source, target in rng.sample(sorted(edges), 2)}
    edges |= {(200 + step, 200 + (step + 1) % 7) for step in range(7)}
    edges |= {(step, step + 1) for step in range(300, 900)}
    node_ids = rng.sample(range(-500, 500), 1000)
    return [(node_ids[source], node_ids[target]) for source, target in sorted(edges)]


@pytest.mark.parametrize("seed", [1, 2])
def test_longest_path_lengths_match_topological_order_reference(frame, seed):
    edges = generate_random_edges(seed)
    successors = {source: [b for a, b in edges if a == source] for source, _ in edges}
    lengths = {target: 0 for _, target in edges if target not in successors}
    while ready_nodes := [
        node
        for node in successors
        if node not in lengths and all(map(lengths.__contains__, successors[node]))
    ]:
        lengths |= {
            node: 1 + max(map(lengths.get, successors[node])) for node in ready_nodes
        }

    result_df = longest_path_lengths(frame("source bigint, target bigint", *edges))
    assert dict(result_df.collect()) == {node: lengths.get(node) for node in successors}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_disjoint_set_reference(frame, seed):
    edges = generate_random_edges(seed)
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)

    result_df = connected_components(
        frame("source bigint, target bigint", *edges, (7000, 7000))
    )
    assert collect_row_counts(result_df) == to_multiset(
        *(
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        )
    )


def test_later_iterations_write_only_nodes_on_long_path(spark, monkeypatch):
    original_write = Workspace._write
    written_row_counts = []

    def write_and_count(workspace, df):
        path, stored_df = original_write(workspace, df)
        written_row_counts.append(stored_df.count())
        return path, stored_df

    monkeypatch.setattr(Workspace, "_write", write_and_count)
    target = F.when(F.col("id") < 40, F.col("id") + 1).otherwise(-1)
    lengths_df = longest_path_lengths(
        spark.range(100_000).select(F.col("id").alias("source"), target.alias("target"))
    )

    assert collect_row_counts(lengths_df.groupBy("length").count()) == to_multiset(
        (1, 99_960), *((length, 1) for length in range(2, 42))
    )
    assert max(written_row_counts[1:]) <= 2 * 40
