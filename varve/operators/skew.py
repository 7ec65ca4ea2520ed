"""Salted joins for skewed data, where a single key accounts for a large share of the rows.

Adaptive query execution cannot split a skewed join whose other side was just aggregated on the same key, which
is the common case here. These helpers are exact and use no randomness, so retried tasks produce the same output.
They evaluate the input DataFrame more than once, so it must be deterministic.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column

_SALT, _PLACE = "_varve_salt", "_varve_place"

# Keys with at most this many rows fit easily in one task and need no salting.
_SKEW_THRESHOLD_ROWS = 250
_MAX_SALTS = 100_000


def salted_lookup(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], hot_keys: int = 50_000
) -> DataFrame:
    """Left-join ``df`` to ``dimension`` with `salted_join`, distributing hot keys even if their rows are identical.

    ``df`` is scanned twice: once to count its keys and once for the join.
    """
    key_counts = df.groupBy(*map(column, keys)).agg(F.count("*").alias("count"))
    # Sort first, as Spark's round-robin shuffle does, so that a row gets the same id when its task is retried.
    row_hash = F.xxhash64(
        *(column(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )
    with_row_ids = df.sortWithinPartitions(row_hash).withColumn(
        _PLACE, F.monotonically_increasing_id()
    )
    return salted_join(
        with_row_ids, dimension, keys, key_counts, hot_keys=hot_keys
    ).drop(_PLACE)


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: Literal["left", "inner"] = "left",
    hot_keys: int = 50_000,
) -> DataFrame:
    """Join ``df``, whose rows should be distinct, to a ``dimension`` with at most one row per key.

    ``key_counts`` holds the row ``count`` per key; infrequent keys may be omitted. Up to ``hot_keys`` of the most
    frequent keys, including null, are salted in proportion to their row counts, so no other large key can hold
    more than ``1 / hot_keys`` of the rows. Only the list of hot keys is broadcast.
    """
    aliases = {name: f"_varve_hot_{position}" for position, name in enumerate(keys)}
    required_salts = F.least(
        F.ceil(F.col("count") / _SKEW_THRESHOLD_ROWS), F.lit(_MAX_SALTS)
    )
    hot_key_salts = F.broadcast(
        key_counts.select(
            *(column(name).alias(alias) for name, alias in aliases.items()),
            required_salts.alias(_SALT),
        )
        .filter(F.col(_SALT) > 1)
        .orderBy(F.desc(_SALT), *aliases.values())
        .limit(hot_keys)
    )
    is_hot_key = reduce(
        operator.and_,
        (column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()),
    )
    num_salts = F.coalesce(_SALT, F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_key_salts, is_hot_key, "left")
            .withColumn(_SALT, salt)
            .drop(*aliases.values())
        )

    salted = add_salt(df, F.pmod(F.xxhash64(*_deterministic_columns(df)), num_salts))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_dimension, [*keys, _SALT], how).drop(_SALT)


def with_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    facts: DataFrame | None = None,
    salts: int = 1024,
) -> DataFrame:
    """Add per-key ``aggregates`` to every row, like a window but without sending each key to a single task.

    Rows are salted by a hash of their content, so duplicates should be combined first. A key's result is
    replicated only for the salts that occur in its rows, so rare keys add no overhead. Keys must not be null.

    The aggregates are computed over ``df``, or over ``facts`` if given. ``facts`` must have the same key columns,
    and the aggregates must then ignore nulls.
    """
    key_columns = [column(name) for name in keys]
    salted = df.withColumn(
        _SALT, F.pmod(F.xxhash64(*_deterministic_columns(df)), F.lit(salts))
    )
    agg_input = salted
    if facts is not None:
        agg_input = facts.unionByName(
            salted.select(*key_columns, _SALT), allowMissingColumns=True
        )
    aggregated = agg_input.groupBy(*key_columns).agg(
        F.collect_set(_SALT).alias(_SALT), *aggregates
    )
    return salted.join(
        aggregated.withColumn(_SALT, F.explode(_SALT)), [*keys, _SALT]
    ).drop(_SALT)


def _deterministic_columns(df: DataFrame) -> list[Column]:
    """Return the columns to hash for a stable salt, excluding maps and floats.

    A float's last digit can differ on recomputation, which would change the row's salt.
    """
    return [
        column(name)
        for name, dtype in df.dtypes
        if dtype not in ("float", "double") and "map<" not in dtype
    ]
