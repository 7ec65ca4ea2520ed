"""Source-to-lake type mapping and type widening rules for schema evolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)

# SQL Server types grouped by the lake type that Spark's JDBC reader maps them to. sql_variant is cast first.
SOURCE_TYPES = {
    "boolean": ("bit",),
    "smallint": ("tinyint", "smallint"),
    "int": ("int",),
    "bigint": ("bigint",),
    "float": ("real",),
    "double": ("float",),
    "string": (
        "char",
        "varchar",
        "nchar",
        "nvarchar",
        "text",
        "ntext",
        "xml",
        "uniqueidentifier",
        "sql_variant",
    ),
    "binary": ("binary", "varbinary", "image", "geometry", "geography"),
    "date": ("date",),
    "timestamp": ("datetime", "datetime2", "smalldatetime", "datetimeoffset", "time"),
}
DECIMAL_SOURCE_TYPES = ("decimal", "numeric", "money", "smallmoney")
TIMESTAMP_NTZ_SOURCE_TYPES = ("datetime", "datetime2", "smalldatetime", "time")

# Lake types from narrowest to widest. Widening within a chain is lossless.
WIDENING_CHAINS = (("smallint", "int", "bigint"), ("float", "double"))


class SchemaConflictError(ValueError):
    """Raised when a column's historical types have no common wider type."""


def lake_type(data_type: Column, precision: Column, scale: Column) -> Column:
    """Map a source type to its lake type name, or null if it is unsupported."""
    decimal_type = F.concat(
        F.lit("decimal("),
        precision.cast("string"),
        F.lit(","),
        scale.cast("string"),
        F.lit(")"),
    )
    lake_type = F.when(data_type.isin(*DECIMAL_SOURCE_TYPES), decimal_type)
    for type_name, source_types in SOURCE_TYPES.items():
        lake_type = lake_type.when(data_type.isin(*source_types), type_name)
    return lake_type


def widest_type_name(type_names: Column) -> Column:
    """Return the widest type in an array of distinct type names, or null if they are incompatible."""
    widest = F.when(F.size(type_names) == 1, type_names[0])
    for chain in WIDENING_CHAINS:
        types_in_chain = F.array_intersect(F.lit(list(chain)), type_names)
        widest = widest.when(
            F.size(types_in_chain) == F.size(type_names),
            F.try_element_at(types_in_chain, F.lit(-1)),
        )
    return widest


def wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that can represent every value of both types, or ``None`` if there is none."""
    type_names = left.simpleString(), right.simpleString()
    if type_names[0] == type_names[1]:
        return right
    if set(type_names) == {"timestamp", "timestamp_ntz"}:
        # The legacy calendar stores wall-clock times as UTC instants, so a column can appear with either type.
        return TimestampType()
    if isinstance(left, DecimalType) and isinstance(right, DecimalType):
        scale = max(left.scale, right.scale)
        precision = scale + max(
            left.precision - left.scale, right.precision - right.scale
        )
        return DecimalType(precision, scale) if precision <= 38 else None
    for chain in WIDENING_CHAINS:
        if set(type_names) <= set(chain):
            return max(
                left, right, key=lambda data_type: chain.index(data_type.simpleString())
            )
    return None


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge ``schemas`` (oldest first), using the widest type for each column.

    Column names are matched case-insensitively and keep their most recent casing.
    """
    merged_fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing_type = merged_fields.get(field.name.lower(), field).dataType
            data_type = wider_type(existing_type, field.dataType)
            if data_type is None:
                raise SchemaConflictError(
                    f"column {field.name!r} is stored as both {existing_type.simpleString()} "
                    f"and {field.dataType.simpleString()}"
                )
            merged_fields[field.name.lower()] = StructField(field.name, data_type)
    return StructType(list(merged_fields.values()))
