WITH discovered AS (
    SELECT database_name, table_name, sum(row_estimate)::BIGINT AS catalog_rows
    FROM sys_tables JOIN sys_partitions USING (object_id)
    WHERE index_id IN (0, 1)
    GROUP BY database_name, table_name
    HAVING sum(row_estimate) > 0
),
served AS (
    SELECT 'stock_moves' AS table_name, count(*) AS row_count, 10 AS column_count FROM stock_moves
    UNION ALL SELECT 'partners', count(*), 14 FROM partners
    UNION ALL SELECT 'custom_fields', count(*), 5 FROM custom_fields
)
SELECT table_name,
       CASE WHEN row_count > 0 THEN 'written' WHEN row_count = 0 THEN 'skipped_empty' ELSE 'failed' END AS status,
       row_count,
       if(row_count > 0, column_count, NULL) AS column_count,
       if(row_count > 0, 'bronze/erp_main/' || table_name || '/year=2026/month=03/day=02/', NULL) AS folder
FROM discovered LEFT JOIN served USING (table_name)
WHERE database_name = 'erp_main'
