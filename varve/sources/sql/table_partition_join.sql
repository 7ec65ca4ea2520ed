SELECT object_id, partition_id, index_id, partition_number, row_estimate, schema_name, database_name, table_name
FROM sys_partitions JOIN sys_tables USING (object_id)
WHERE index_id IN (0, 1)
