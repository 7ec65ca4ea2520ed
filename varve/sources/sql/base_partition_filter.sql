SELECT * FROM sys_partitions WHERE index_id IN (0, 1)
