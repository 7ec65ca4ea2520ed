WITH readable AS (SELECT * FROM snapshot_schemas WHERE stored_columns IS NOT NULL),
entries AS (
    SELECT database_name, table_name, snapshot_date,
           translate(entry.column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
           arg_min(entry.stored_type, place) AS stored_type
    FROM (SELECT *, unnest(stored_columns) AS entry, generate_subscripts(stored_columns, 1) AS place FROM readable)
    WHERE entry.column_name IS NOT NULL AND entry.stored_type IS NOT NULL
    GROUP BY ALL
),
coming AS (
    SELECT database_name, table_name,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
           arg_min(coalesce(lake_type, 'unmapped'), ordinal) AS new_type
    FROM (
        SELECT database_name, table_name, ordinal, column_name, data_type,
               CASE
                   WHEN data_type = 'bit' THEN 'boolean'
                   WHEN data_type IN ('tinyint', 'smallint') THEN 'smallint'
                   WHEN data_type IN ('int', 'bigint', 'date') THEN data_type
                   WHEN data_type = 'real' THEN 'float'
                   WHEN data_type = 'float' THEN 'double'
                   WHEN data_type IN ('decimal', 'numeric', 'money', 'smallmoney')
                       THEN 'decimal(' || numeric_precision || ',' || numeric_scale || ')'
                   WHEN data_type IN ('char', 'varchar', 'nchar', 'nvarchar', 'text', 'ntext', 'xml',
                                      'uniqueidentifier', 'sql_variant') THEN 'string'
                   WHEN data_type IN ('binary', 'varbinary', 'image', 'geometry', 'geography') THEN 'binary'
                   WHEN data_type IN ('datetime', 'datetime2', 'smalldatetime', 'datetimeoffset', 'time')
                       THEN 'timestamp'
               END AS lake_type
        FROM info_columns
        WHERE schema_name = 'dbo'
    )
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT database_name, table_name, max(snapshot_date) AS last_snapshot
    FROM readable SEMI JOIN coming USING (database_name, table_name) GROUP BY ALL
),
old AS (
    SELECT compared.*, column_name, stored_type AS old_type
    FROM compared JOIN entries USING (database_name, table_name) WHERE snapshot_date = last_snapshot
),
new AS (SELECT * FROM compared JOIN coming USING (database_name, table_name))
SELECT database_name, table_name, last_snapshot, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change_type,
       old_type, new_type
FROM old FULL JOIN new USING (database_name, table_name, last_snapshot, column_name)
WHERE old_type IS DISTINCT FROM new_type
