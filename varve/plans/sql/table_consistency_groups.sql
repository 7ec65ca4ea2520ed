WITH RECURSIVE edges AS (
    SELECT DISTINCT object_id AS source, referenced_object_id AS target FROM sys_foreign_keys
    WHERE NOT is_disabled AND source <> target
      AND source IN (SELECT object_id FROM sys_tables) AND target IN (SELECT object_id FROM sys_tables)
),
links AS (FROM edges UNION SELECT target, source FROM edges),
reach AS (
    SELECT object_id, object_id AS reached FROM sys_tables
    UNION
    SELECT object_id, target FROM reach JOIN links ON source = reached
),
members AS (SELECT object_id, min(reached) AS group_id FROM reach GROUP BY object_id),
sizes AS (
    SELECT object_id, sum(row_estimate) AS own_rows FROM sys_partitions WHERE index_id IN (0, 1) GROUP BY object_id
)
SELECT object_id, group_id, count(*) OVER whole_group AS group_tables,
       coalesce(sum(own_rows) OVER whole_group, 0)::BIGINT AS group_rows
FROM members LEFT JOIN sizes USING (object_id)
WINDOW whole_group AS (PARTITION BY group_id)
