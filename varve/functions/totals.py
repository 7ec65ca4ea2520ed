"""Aggregation helpers with explicit null, overflow and precision handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_sum(amount: Column | str, scale: int) -> Column:
    """Sum ``amount`` as a maximum-precision decimal. The result is null if every value is null."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(value.cast(DecimalType(38, scale)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def aggregate_into_rows(
    df: DataFrame, aggregates_per_row: Iterable[Sequence[Column]]
) -> DataFrame:
    """Return one row for each list in ``aggregates_per_row``, computed in a single scan."""
    struct_array = F.array(
        *(F.struct(*aggregates) for aggregates in aggregates_per_row)
    )
    return df.agg(struct_array.alias("results")).select(F.inline("results"))
