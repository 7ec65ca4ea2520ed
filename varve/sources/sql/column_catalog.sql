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
           WHEN data_type IN ('datetime', 'datetime2', 'smalldatetime', 'datetimeoffset', 'time') THEN 'timestamp'
       END AS lake_type
FROM info_columns
WHERE schema_name = 'dbo'
