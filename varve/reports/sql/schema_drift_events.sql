WITH readable AS (SELECT * FROM snapshot_schemas WHERE stored_columns IS NOT NULL),
entries AS (
    SELECT database_name, table_name, snapshot_date,
           translate(entry.column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
           arg_min(entry.stored_type, place) AS stored_type
    FROM (SELECT *, unnest(stored_columns) AS entry, generate_subscripts(stored_columns, 1) AS place FROM readable)
    WHERE entry.column_name IS NOT NULL AND entry.stored_type IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT database_name, table_name, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY database_name, table_name ORDER BY snapshot_date) AS previous_date
    FROM readable QUALIFY previous_date IS NOT NULL
),
old AS (
    SELECT steps.*, column_name, stored_type AS old_type
    FROM steps JOIN entries USING (database_name, table_name) WHERE entries.snapshot_date = previous_date
),
new AS (
    SELECT steps.*, column_name, stored_type AS new_type
    FROM steps JOIN entries USING (database_name, table_name, snapshot_date)
)
SELECT database_name, table_name, snapshot_date, column_name, previous_date,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change_type,
       old_type, new_type
FROM old FULL JOIN new USING (database_name, table_name, snapshot_date, previous_date, column_name)
WHERE old_type IS DISTINCT FROM new_type
