"""Pre-ingestion audit that counts values at risk of lossy conversion."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from varve.functions.names import column
from varve.functions.times import date_literal, timestamp_ntz_literal
from varve.functions.totals import aggregate_into_rows

# Dates that do not exist in the hybrid Julian/Gregorian calendar.
_GAP_START = dt.date(1582, 10, 5)
_GAP_END = dt.date(1582, 10, 14)

# How each risk can affect a value:
# - calendar_gap: the legacy calendar stores it as 1582-10-15;
# - julian_date: readers that ignore the legacy calendar shift it by several days;
# - before_1900: readers disagree on the time zone offsets of such INT96 timestamps;
# - beyond_latin1: a cast to single-byte text may replace some of its characters.
RISK_CHECKS: dict[str, Callable[[Column], Column]] = {
    "calendar_gap": lambda value: value.between(
        date_literal(_GAP_START), date_literal(_GAP_END)
    ),
    "julian_date": lambda value: value < date_literal(_GAP_START),
    "before_1900": lambda value: value < timestamp_ntz_literal(dt.date(1900, 1, 1)),
    "beyond_latin1": lambda value: value.rlike(r"[^\x00-\xFF]"),
}


def count_values_at_risk(
    df: DataFrame, table_name: str, checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per (column, risk) in ``checks``, with ``checked_values`` and ``affected_values`` counts.

    All checks share a single scan of only the required columns. For exported variants, the string field is checked.
    """

    def get_value_expr(name: str) -> Column:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, StructType):
            return column(name)
        return F.coalesce(
            *(
                column(name)[field.name]
                for field in dtype
                if isinstance(field.dataType, StringType)
            )
        )

    def build_agg_exprs(name: str, risk: str) -> list[Column]:
        return [
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(risk).alias("risk"),
            F.count(get_value_expr(name)).alias("checked_values"),
            F.count_if(RISK_CHECKS[risk](get_value_expr(name))).alias(
                "affected_values"
            ),
        ]

    return aggregate_into_rows(
        df, (build_agg_exprs(name, risk) for name, risk in checks)
    )
