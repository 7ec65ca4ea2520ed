WITH readable AS (SELECT * FROM snapshot_schemas WHERE stored_columns IS NOT NULL),
entries AS (
    SELECT database_name, table_name, snapshot_date,
           translate(entry.column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
           arg_min(entry.stored_type, place) AS stored_type
    FROM (SELECT *, unnest(stored_columns) AS entry, generate_subscripts(stored_columns, 1) AS place FROM readable)
    WHERE entry.column_name IS NOT NULL AND entry.stored_type IS NOT NULL
    GROUP BY ALL
),
histories AS (
    SELECT database_name, table_name, column_name, list_sort(list(DISTINCT stored_type)) AS types,
           min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS held
    FROM entries GROUP BY ALL
)
SELECT database_name, table_name, column_name,
       CASE WHEN len(types) = 1 THEN types[1]
            WHEN list_has_all(['smallint', 'int', 'bigint'], types) THEN if('bigint' IN types, 'bigint', 'int')
            WHEN types = ['double', 'float'] THEN 'double' END AS merged_type,
       len(types)::INT AS type_count, first_date, last_date, held = snapshots AS in_all_snapshots
FROM histories
JOIN (SELECT database_name, table_name, count(*) AS snapshots FROM readable GROUP BY ALL)
    USING (database_name, table_name)
