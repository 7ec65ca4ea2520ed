SELECT database_name,
       CASE WHEN contains(message, 'driver not found') THEN 'missing_driver'
            WHEN contains(message, 'sql_variant') THEN 'variant_type'
            WHEN contains(message, 'permission denied') THEN 'permission'
            ELSE 'other' END AS cause,
       count(*) AS failures, count(DISTINCT table_name) AS table_count, count(DISTINCT run_id) AS run_count,
       sum(coalesce(duration_ms, 0))::BIGINT AS lost_ms, max(started_at) AS last_failed_at
FROM (
    SELECT DISTINCT *, translate(error_message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS message
    FROM ingest_log WHERE status = 'failed'
)
GROUP BY database_name, cause
