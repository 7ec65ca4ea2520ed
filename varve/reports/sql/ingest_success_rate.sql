SELECT database_name, run_id, count(*) FILTER (status = 'written') AS written,
       count(*) FILTER (status = 'skipped_empty') AS skipped, count(*) FILTER (status = 'failed') AS failed,
       written / nullif(written + failed, 0) AS success_rate,
       coalesce(sum(row_count) FILTER (status = 'written'), 0)::BIGINT AS rows_written,
       min(started_at) AS started_at, count(DISTINCT snapshot_date) > 1 AS split_over_dates
FROM (SELECT DISTINCT * FROM ingest_log)
GROUP BY database_name, run_id
