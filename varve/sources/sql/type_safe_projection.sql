SELECT database_name, table_name,
       string_agg(if(data_type = 'sql_variant', format('CAST({0} AS VARCHAR(MAX)) AS {0}', quoted), quoted),
                  ', ' ORDER BY ordinal) AS select_list,
       count(*)::INT AS column_count,
       count(*) FILTER (data_type = 'sql_variant')::INT AS cast_count
FROM (SELECT *, '[' || replace(column_name, ']', ']]') || ']' AS quoted FROM info_columns WHERE schema_name = 'dbo')
GROUP BY database_name, table_name
