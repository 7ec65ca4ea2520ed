SELECT database_name, date_trunc('hour', started_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failures,
       coalesce(sum(row_count) FILTER (status = 'written'), 0)::BIGINT AS rows_written,
       coalesce(sum(duration_ms), 0)::BIGINT AS busy_ms
FROM (SELECT DISTINCT * FROM ingest_log)
GROUP BY database_name, hour_start
