"""Questions that a source's catalog answers before any table is read.

The catalog is handled as DataFrames, so the same code serves one database over JDBC and the exported
catalogs of thousands. Names are always compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.names import ascii_lower
from varve.functions.types import lake_type
from varve.lake.layout import DATE_PARTS
from varve.lake.paths import TABLE
from varve.sources.base import SourceTable
from varve.sources.dialects import SQL_SERVER, Dialect

DEFAULT_SCHEMA = SQL_SERVER.default_schema

# The index ids of a heap and of a clustered index. Every other index counts the same rows again.
_BASE_INDEX_IDS = (0, 1)


@dataclass(frozen=True)
class Catalog:
    """The relations that describe a source. An export may lack the last two.

    - ``tables``: object_id, database_name, schema_name, table_name
    - ``partitions``: object_id, index_id, row_estimate
    - ``columns``: database_name, schema_name, table_name, ordinal, column_name, data_type, max_length,
      numeric_precision, numeric_scale
    - ``keys``: database_name, schema_name, table_name, column_name, for each column in a primary or unique key
    - ``foreign_keys``: constraint_id, object_id, referenced_object_id, is_disabled
    """

    tables: DataFrame
    partitions: DataFrame
    columns: DataFrame
    keys: DataFrame | None = None
    foreign_keys: DataFrame | None = None


def filter_by_schema(relation: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return relation.filter(F.col("schema_name") == schema)


def filter_base_partitions(partitions: DataFrame) -> DataFrame:
    """The storage partitions that hold a table's own rows."""
    return partitions.filter(F.col("index_id").isin(*_BASE_INDEX_IDS))


def join_table_partitions(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Each base partition with the names of its table."""
    return filter_base_partitions(partitions).join(
        tables.select("object_id", "schema_name", *TABLE), "object_id"
    )


def row_counts_by_object(partitions: DataFrame) -> DataFrame:
    """``catalog_rows`` per ``object_id``. Summing before any join keeps a much-partitioned table harmless."""
    return (
        filter_base_partitions(partitions)
        .groupBy("object_id")
        .agg(F.sum("row_estimate").alias("catalog_rows"))
    )


def row_counts_by_name(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """``catalog_rows`` per database and bare table name; null if the catalog has no estimate."""
    sized = tables.join(row_counts_by_object(partitions), "object_id")
    return sized.groupBy(*TABLE).agg(F.sum("catalog_rows").alias("catalog_rows"))


def get_populated_table_names(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """The names worth ingesting. Tables of one name in several schemas are added together."""
    return row_counts_by_name(tables, partitions).filter(F.col("catalog_rows") > 0)


def get_populated_objects(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """The tables that have rows of their own, schema by schema."""
    sizes = row_counts_by_object(partitions).filter(F.col("catalog_rows") > 0)
    return tables.join(sizes, "object_id").select(
        "database_name", "schema_name", "table_name", "catalog_rows"
    )


def map_column_types(columns: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Each column with its source type and its ``lake_type``, which is null where Spark has no mapping."""
    mapped = lake_type(
        F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale")
    )
    kept = [*TABLE, "ordinal", "column_name", "data_type"]
    return filter_by_schema(columns, schema).select(*kept, mapped.alias("lake_type"))


def build_select_lists(
    columns: DataFrame, dialect: Dialect = SQL_SERVER, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Per table, its ``columns`` in order and the ``select_list`` that extracts them.

    Variant columns are cast by the source itself, because Spark rejects their type before it reads a row.
    A list is as long as the source lets a table be wide.
    """
    opening, closing = map(F.lit, dialect.quotes)
    name = F.concat(
        opening, F.replace("column_name", closing, F.repeat(closing, 2)), closing
    )
    is_variant = F.col("data_type").isin(list(dialect.variant_types))
    entry = F.when(
        is_variant, F.format_string(f"{dialect.text_cast} AS %s", name, name)
    ).otherwise(name)
    described = F.struct("ordinal", "column_name", "data_type", entry.alias("entry"))
    return (
        filter_by_schema(columns, schema)
        .groupBy(*TABLE)
        .agg(
            F.sort_array(F.collect_list(described)).alias("columns"),
            F.count("*").cast("int").alias("column_count"),
            F.count_if(is_variant).cast("int").alias("cast_count"),
        )
        .withColumn("select_list", F.array_join("columns.entry", ", "))
    )


def discover_tables(
    catalog: Catalog,
    database: str,
    dialect: Dialect = SQL_SERVER,
    schema: str = DEFAULT_SCHEMA,
) -> list[SourceTable]:
    """The work list of a run: one entry per populated name, since each becomes a Spark job of its own.

    A name that is populated only outside ``schema`` is listed without columns, so that the run reports it
    instead of passing over data in silence.
    """
    of_database = F.col("database_name") == database
    found = get_populated_table_names(
        catalog.tables.filter(of_database), catalog.partitions
    ).join(
        build_select_lists(catalog.columns.filter(of_database), dialect, schema),
        TABLE,
        "left",
    )
    if catalog.keys is None:
        found = found.withColumn("key_columns", F.array())
    else:
        keys = filter_by_schema(catalog.keys.filter(of_database), schema).groupBy(
            *TABLE
        )
        found = found.join(
            keys.agg(F.collect_set("column_name").alias("key_columns")), TABLE, "left"
        )
    tables = [
        SourceTable(
            row.table_name,
            row.catalog_rows,
            {entry.column_name: entry.data_type for entry in row.columns or ()},
            row.select_list,
            tuple(sorted(row.key_columns or ())),
        )
        for row in found.collect()
    ]
    return sorted(tables, key=lambda table: table.name)


def find_preflight_issues(catalog: Catalog, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """One row per populated name and ``issue`` that needs a look before the run.

    - ``not_in_<schema>``: only other schemas have the name, so its copy will fail.
    - ``name_shared``: several schemas have it, so its catalog count mixes them.
    - ``no_columns``: the table exists but the column catalog does not know it.
    - ``needs_quoting``: the name is no plain identifier.
    - ``unsafe_path``: the name cannot be a lake folder, so its copy will be refused.
    - ``date_column_clash``: it has a year, month or day column, so its date folders get a prefix.
    """
    names = (
        catalog.tables.join(
            row_counts_by_object(catalog.partitions), "object_id", "left"
        )
        .groupBy(*TABLE)
        .agg(
            F.sum("catalog_rows").alias("catalog_rows"),
            F.bool_or(F.col("schema_name") == schema).alias("in_schema"),
            (F.min("schema_name") != F.max("schema_name")).alias("shared"),
        )
        .filter(F.col("catalog_rows") > 0)
    )
    described = (
        filter_by_schema(catalog.columns, schema)
        .groupBy(*TABLE)
        .agg(
            F.bool_or(ascii_lower("column_name").isin(*DATE_PARTS)).alias(
                "has_date_column"
            )
        )
    )
    name = F.col("table_name")
    checks = {
        f"not_in_{schema}": ~F.col("in_schema"),
        "name_shared": F.col("shared"),
        "no_columns": F.col("in_schema") & F.col("has_date_column").isNull(),
        "needs_quoting": ~name.rlike(r"\A[A-Za-z_][A-Za-z0-9_]*\z"),
        "unsafe_path": name.isin("", ".", "..")
        | name.contains("/")
        | name.contains("\\"),
        "date_column_clash": F.col("has_date_column"),
    }
    issues = F.array(*(F.when(applies, issue) for issue, applies in checks.items()))
    return (
        names.join(described, TABLE, "left")
        .select(*TABLE, F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )
