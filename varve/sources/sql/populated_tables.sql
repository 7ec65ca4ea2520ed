SELECT database_name, table_name, sum(row_estimate)::BIGINT AS catalog_rows
FROM sys_tables JOIN sys_partitions USING (object_id)
WHERE index_id IN (0, 1)
GROUP BY database_name, table_name
HAVING sum(row_estimate) > 0
