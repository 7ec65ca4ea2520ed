from __future__ import annotations

import dataclasses

import pytest

from tests.support import to_multiset, collect_row_counts
from varve.sources import catalog as questions
from varve.sources.catalog import Catalog
from varve.sources.dialects import SQL_SERVER


@pytest.fixture(scope="module")
def catalog(frame) -> Catalog:
    return Catalog(
        tables=frame(
            "object_id int, database_name string, schema_name string, table_name string",
            (1, "erp", "dbo", "sales"),
            (2, "erp", "dbo", "heap"),
            (3, "erp", "dbo", "empty"),
            (4, "erp", "archive", "sales"),
            (5, "erp", "archive", "audit"),
            (6, "erp", "dbo", "without partitions"),
            (7, "other", "dbo", "../sales"),
        ),
        partitions=frame(
            "object_id int, index_id int, row_estimate bigint",
            *[
                (1, 1, 60),
                (1, 1, 40),
                (1, 2, 100),
                (2, 0, 7),
                (2, 0, None),
                (3, 1, 0),
                (4, 1, 5),
                (5, 0, 3),
                (7, 0, 1),
            ],
        ),
        columns=frame(
            "database_name string, schema_name string, table_name string, ordinal int, column_name string, "
            "data_type string, numeric_precision int, numeric_scale int",
            ("erp", "dbo", "sales", 10, "unit price", "money", 19, 4),
            ("erp", "dbo", "sales", 2, "size]cm", "sql_variant", None, None),
            ("erp", "dbo", "sales", 1, "Year", "tinyint", 3, 0),
            ("erp", "archive", "sales", 1, "old_id", "int", 10, 0),
        ),
    )


def test_row_counts_exclude_secondary_indexes_and_sum_across_schemas(catalog):
    assert collect_row_counts(
        questions.get_populated_table_names(catalog.tables, catalog.partitions)
    ) == to_multiset(
        ("erp", "sales", 105),
        ("erp", "heap", 7),
        ("erp", "audit", 3),
        ("other", "../sales", 1),
    )


def test_populated_objects_report_row_counts_per_schema(catalog):
    sales_df = questions.get_populated_objects(
        catalog.tables, catalog.partitions
    ).filter("table_name = 'sales'")
    assert collect_row_counts(sales_df, "schema_name", "catalog_rows") == to_multiset(
        ("dbo", 100), ("archive", 5)
    )


def test_discovery_builds_select_list_per_table_name(catalog):
    audit, heap, sales = questions.discover_tables(catalog, "erp")
    assert (audit.select_list, heap.select_list) == (None, None)
    assert (
        sales.select_list
        == "[Year], CAST([size]]cm] AS VARCHAR(MAX)) AS [size]]cm], [unit price]"
    )
    assert list(sales.column_types.values()) == ["tinyint", "sql_variant", "money"]


def test_sql_variant_can_be_cast_to_nvarchar(catalog):
    unicode_dialect = dataclasses.replace(
        SQL_SERVER, text_cast="CAST(%s AS NVARCHAR(MAX))"
    )
    sales = questions.build_select_lists(catalog.columns, unicode_dialect).first()
    assert "CAST([size]]cm] AS NVARCHAR(MAX)) AS [size]]cm]" in sales.select_list


def test_maps_source_types_to_lake_types(catalog):
    type_mappings = collect_row_counts(
        questions.map_column_types(catalog.columns), "data_type", "lake_type"
    )
    assert type_mappings == to_multiset(
        ("money", "decimal(19,4)"), ("sql_variant", "string"), ("tinyint", "smallint")
    )


def test_preflight_reports_all_issues_per_table(catalog):
    assert collect_row_counts(
        questions.find_preflight_issues(catalog), "table_name", "issue"
    ) == to_multiset(
        ("sales", "name_shared"),
        ("sales", "date_column_clash"),
        ("heap", "no_columns"),
        ("audit", "not_in_dbo"),
        ("../sales", "no_columns"),
        ("../sales", "needs_quoting"),
        ("../sales", "unsafe_path"),
    )
