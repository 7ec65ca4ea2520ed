"""SQL dialects: database-specific identifier quoting, text casts and catalog queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dialect:
    """The SQL syntax and catalog queries for one database engine.

    The five queries return the DataFrames of ``varve.sources.catalog.Catalog``, without ``database_name``.
    Columns of ``variant_types`` are wrapped in ``text_cast``, where ``%s`` is the quoted column name. The
    cast must fail rather than truncate a value. ``row_count`` must count a table of any size without overflow.
    ``sample`` is appended to a table name to read about ``percent`` of its rows. ``hash`` maps any value to an integer.
    ``exact_types`` restores the Spark type of source types that Spark's reader widens.
    """

    jdbc_class: str
    default_schema: str
    quotes: tuple[str, str]
    tables_query: str
    partitions_query: str
    columns_query: str
    keys_query: str
    foreign_keys_query: str
    variant_types: tuple[str, ...]
    text_cast: str
    remainder: str
    sample: str
    row_count: str = "COUNT(*)"
    hash: str | None = None
    exact_types: Mapping[str, str] = field(default_factory=dict)

    def quote(self, *names: str) -> str:
        """Quote and join ``names`` into a possibly qualified identifier that is safe to use in a SQL statement."""
        open_quote, close_quote = self.quotes
        return ".".join(
            open_quote + name.replace(close_quote, close_quote * 2) + close_quote
            for name in names
        )


SQL_SERVER = Dialect(
    jdbc_class="com.microsoft.sqlserver.jdbc.SQLServerDriver",
    default_schema="dbo",
    quotes=("[", "]"),
    tables_query="SELECT object_id, SCHEMA_NAME(schema_id) AS schema_name, name AS table_name FROM sys.tables",
    partitions_query="SELECT object_id, index_id, [rows] AS row_estimate FROM sys.partitions",
    columns_query="""
        SELECT TABLE_SCHEMA AS schema_name, TABLE_NAME AS table_name, ORDINAL_POSITION AS ordinal,
               COLUMN_NAME AS column_name, DATA_TYPE AS data_type, CHARACTER_MAXIMUM_LENGTH AS max_length,
               CAST(NUMERIC_PRECISION AS int) AS numeric_precision, NUMERIC_SCALE AS numeric_scale
        FROM INFORMATION_SCHEMA.COLUMNS""",
    keys_query="""
        SELECT DISTINCT SCHEMA_NAME(t.schema_id) AS schema_name, t.name AS table_name,
               COL_NAME(t.object_id, c.column_id) AS column_name
        FROM sys.tables t
        JOIN sys.indexes i ON i.object_id = t.object_id
        JOIN sys.index_columns c ON c.object_id = i.object_id AND c.index_id = i.index_id
        WHERE i.is_unique = 1 AND i.has_filter = 0 AND i.is_disabled = 0 AND c.key_ordinal > 0""",
    foreign_keys_query="""
        SELECT object_id AS constraint_id, parent_object_id AS object_id, referenced_object_id, is_disabled
        FROM sys.foreign_keys""",
    variant_types=("sql_variant",),
    text_cast="CAST(%s AS VARCHAR(MAX))",
    remainder="{} % {}",
    sample="TABLESAMPLE ({percent:.10f} PERCENT)",
    row_count="COUNT_BIG(*)",
    hash="BINARY_CHECKSUM({}, 0)",
)

# Derby's catalog has no row counts, so every table is treated as populated until it is read.
DERBY = Dialect(
    jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
    default_schema="APP",
    quotes=('"', '"'),
    tables_query="""
        SELECT t.TABLEID AS "object_id", s.SCHEMANAME AS "schema_name", t.TABLENAME AS "table_name"
        FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID
        WHERE t.TABLETYPE = 'T'""",
    partitions_query='SELECT TABLEID AS "object_id", 0 AS "index_id", 1 AS "row_estimate" FROM SYS.SYSTABLES',
    columns_query="""
        SELECT s.SCHEMANAME AS "schema_name", t.TABLENAME AS "table_name", c.COLUMNNUMBER AS "ordinal",
               c.COLUMNNAME AS "column_name", CAST(c.COLUMNDATATYPE AS VARCHAR(256)) AS "data_type",
               CASE WHEN CAST(c.COLUMNDATATYPE AS VARCHAR(256)) LIKE '_LOB%' THEN -1 END AS "max_length",
               CAST(NULL AS INT) AS "numeric_precision", CAST(NULL AS INT) AS "numeric_scale"
        FROM SYS.SYSCOLUMNS c
        JOIN SYS.SYSTABLES t ON t.TABLEID = c.REFERENCEID
        JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID""",
    # Index descriptors refer to columns by ordinal, e.g. "UNIQUE BTREE (1, 3)".
    keys_query="""
        SELECT DISTINCT s.SCHEMANAME AS "schema_name", t.TABLENAME AS "table_name", c.COLUMNNAME AS "column_name"
        FROM (SELECT TABLEID, CONGLOMERATEID, CAST(DESCRIPTOR AS VARCHAR(4000)) AS D FROM SYS.SYSCONGLOMERATES) i
        JOIN (SELECT REFERENCEID, COLUMNNAME, TRIM(CHAR(COLUMNNUMBER)) AS N FROM SYS.SYSCOLUMNS) c
          ON c.REFERENCEID = i.TABLEID
        JOIN SYS.SYSTABLES t ON t.TABLEID = i.TABLEID
        JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID
        WHERE (D LIKE 'UNIQUE%' OR i.CONGLOMERATEID IN (SELECT CONGLOMERATEID FROM SYS.SYSKEYS))
          AND LOCATE('(' || N || ')', D) + LOCATE('(' || N || ',', D)
            + LOCATE(' ' || N || ',', D) + LOCATE(' ' || N || ')', D) > 0""",
    foreign_keys_query="""
        SELECT f.CONSTRAINTID AS "constraint_id", own.TABLEID AS "object_id", other.TABLEID AS "referenced_object_id",
               own.STATE = 'D' AS "is_disabled"
        FROM SYS.SYSFOREIGNKEYS f
        JOIN SYS.SYSCONSTRAINTS own ON own.CONSTRAINTID = f.CONSTRAINTID
        JOIN SYS.SYSCONSTRAINTS other ON other.CONSTRAINTID = f.KEYCONSTRAINTID""",
    variant_types=(),
    text_cast="CAST(%s AS CLOB)",
    remainder="MOD({}, {})",
    sample="WHERE RANDOM() * 100 < {percent:.10f}",
    exact_types={"SMALLINT": "smallint"},
)

DIALECTS = {"sqlserver": SQL_SERVER, "derby": DERBY}
