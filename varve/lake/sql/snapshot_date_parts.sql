SELECT DISTINCT database_name, table_name, snapshot_date,
       strftime(snapshot_date, '%Y') AS year, strftime(snapshot_date, '%m') AS month,
       strftime(snapshot_date, '%d') AS day,
       'bronze/' || database_name || '/' || table_name || strftime(snapshot_date, '/year=%Y/month=%m/day=%d/') AS folder
FROM ingest_log
