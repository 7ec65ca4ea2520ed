WITH RECURSIVE edges AS (
    SELECT DISTINCT object_id AS source, referenced_object_id AS target FROM sys_foreign_keys
    WHERE NOT is_disabled AND source <> target
      AND source IN (SELECT object_id FROM sys_tables) AND target IN (SELECT object_id FROM sys_tables)
),
reach AS (
    FROM edges
    UNION
    SELECT reach.source, edges.target FROM reach JOIN edges ON edges.source = reach.target
),
unordered AS (SELECT source FROM reach WHERE target IN (SELECT source FROM reach WHERE source = target)),
chains AS (
    SELECT object_id, 0 AS length FROM sys_tables WHERE object_id NOT IN (FROM unordered)
    UNION
    SELECT source, length + 1 FROM chains JOIN edges ON target = object_id WHERE source NOT IN (FROM unordered)
)
SELECT object_id, database_name, schema_name, table_name,
       (SELECT max(length) FROM chains WHERE chains.object_id = t.object_id) AS load_level,
       (SELECT count(*) FROM edges WHERE source = t.object_id) AS referenced_tables
FROM sys_tables t
