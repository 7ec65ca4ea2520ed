SELECT database_name, table_name, snapshot_date, attempt_id, run_id, started_at, status, row_count
FROM ingest_log
QUALIFY row_number() OVER (
    PARTITION BY database_name, table_name, snapshot_date ORDER BY started_at DESC, attempt_id DESC) = 1
