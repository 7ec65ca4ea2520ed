"""Type inference and casting for dynamically typed values that the lake stores as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.operators.skew import salted_join
from varve.runtime.workspace import Workspace

NUMBER, DATE, TEXT = "number", "date", "text"

_NUMBER_TYPE = "decimal(38,10)"
_INFERRED_TYPE_COL = "_varve_kind"


def infer_value_type(text: Column) -> Column:
    """Classify a string as ``number`` (fits decimal(38,10) exactly), ``date`` (valid yyyy-MM-dd) or ``text``."""
    is_number = text.rlike(r"\A-?[0-9]{1,28}(\.[0-9]{1,10})?\z")
    is_date = (
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & text.try_cast("date").isNotNull()
    )
    return F.when(is_number, NUMBER).when(is_date, DATE).when(text.isNotNull(), TEXT)


def infer_field_types(df: DataFrame, field_col: str, value_col: str) -> DataFrame:
    """Return each field's row ``count`` and ``field_type``: the type of over half its non-null values, or else text."""
    value_types = df.select(
        column(field_col), infer_value_type(column(value_col)).alias(_INFERRED_TYPE_COL)
    )
    majority_cases = [
        F.when(
            2 * F.count_if(F.col(_INFERRED_TYPE_COL) == type_name)
            > F.count(_INFERRED_TYPE_COL),
            type_name,
        )
        for type_name in (NUMBER, DATE)
    ]
    field_type = F.coalesce(*majority_cases, F.lit(TEXT)).alias("field_type")
    return value_types.groupBy(column(field_col)).agg(
        field_type, F.count("*").alias("count")
    )


def cast_to_inferred_types(df: DataFrame, field_col: str, value_col: str) -> DataFrame:
    """Add ``field_type`` and losslessly cast each value to ``number_value``, ``date_value`` or ``text_value``.

    In a number or date field, a value of another type is flagged as ``rejected`` and leaves all three null.
    Null values stay null, and rows with a null field are treated as text. The join is salted because a few
    fields account for most rows.
    """
    field_types = Workspace(df.sparkSession).store(
        infer_field_types(df, field_col, value_col)
    )
    joined = salted_join(
        df, field_types.drop("count"), [field_col], field_types
    ).fillna(TEXT, ["field_type"])
    text = column(value_col)
    field_type = F.col("field_type")
    matches_type = infer_value_type(text) == field_type
    return joined.select(
        *map(column, df.columns),
        field_type,
        F.when(
            (field_type == NUMBER) & matches_type, text.try_cast(_NUMBER_TYPE)
        ).alias("number_value"),
        F.when((field_type == DATE) & matches_type, text.try_cast("date")).alias(
            "date_value"
        ),
        F.when(field_type == TEXT, text).alias("text_value"),
        ((field_type != TEXT) & matches_type.eqNullSafe(False)).alias("rejected"),
    )
