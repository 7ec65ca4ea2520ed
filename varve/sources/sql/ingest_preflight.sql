WITH discovered AS (
    SELECT database_name, table_name, sum(row_estimate)::BIGINT AS catalog_rows
    FROM sys_tables JOIN sys_partitions USING (object_id)
    WHERE index_id IN (0, 1)
    GROUP BY database_name, table_name
    HAVING sum(row_estimate) > 0
),
facts AS (
    SELECT database_name, table_name,
           (SELECT list(DISTINCT schema_name) FROM sys_tables t
            WHERE t.database_name = d.database_name AND t.table_name = d.table_name) AS schemas,
           (SELECT list(column_name) FROM info_columns c
            WHERE c.database_name = d.database_name AND c.table_name = d.table_name AND c.schema_name = 'dbo') AS names
    FROM discovered d
)
SELECT database_name, table_name, issue
FROM facts, unnest([
    if(NOT list_contains(schemas, 'dbo'), 'not_in_dbo', NULL),
    if(len(schemas) > 1, 'name_shared', NULL),
    if(list_contains(schemas, 'dbo') AND names IS NULL, 'no_columns', NULL),
    if(table_name = '' OR regexp_matches(table_name, '^[0-9]|[^A-Za-z0-9_]'), 'needs_quoting', NULL),
    if(table_name IN ('', '.', '..') OR regexp_matches(table_name, '[/\\]'), 'unsafe_path', NULL),
    if(list_has_any([lower(name) FOR name IN names], ['year', 'month', 'day']), 'date_column_clash', NULL)
]) AS issues(issue)
WHERE issue IS NOT NULL
