SELECT * FROM info_columns WHERE schema_name = 'dbo'
