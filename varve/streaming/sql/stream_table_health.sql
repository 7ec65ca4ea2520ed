WITH marked AS (
    SELECT *, bool_and(status = 'failed') OVER (
               PARTITION BY database_name, table_name ORDER BY started_at DESC, attempt_id DESC) AS in_streak
    FROM (SELECT DISTINCT * FROM ingest_log)
)
SELECT database_name, table_name, last(status ORDER BY started_at, attempt_id) AS last_status,
       max(snapshot_date) FILTER (status = 'written') AS last_written,
       count(*) FILTER (in_streak) AS failure_streak, min(started_at) FILTER (in_streak) AS failing_since
FROM marked GROUP BY database_name, table_name
