WITH points AS (
    SELECT database_name, table_name, snapshot_date, row_count FROM ingest_log
    WHERE status = 'written' AND row_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, snapshot_date ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT database_name, table_name, count(*) AS points, arg_max(row_count, snapshot_date) AS last_rows,
       greatest(avg(row_count) - regr_slope(row_count, days) * avg(days), 1) AS forecast_rows
FROM (SELECT *, snapshot_date - DATE '2026-06-01' AS days FROM points)
GROUP BY database_name, table_name
HAVING count(*) >= 3
