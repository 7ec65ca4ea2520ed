WITH data_files AS (
    SELECT segments[2] AS database_name, segments[3] AS table_name, size_bytes,
           try_cast(segments[4][6:] || '-' || segments[5][7:] || '-' || segments[6][5:] AS DATE) AS snapshot_date
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM lake_files)
    WHERE size_bytes > 0 AND snapshot_date >= DATE '0001-01-01'
      AND regexp_full_match(file_path, 'bronze/[^/]+/[^/]+/year=\d{4}/month=\d\d/day=\d\d/part-[^/]*\.parquet')
),
due AS (
    SELECT database_name, table_name,
           unnest(generate_series(date_trunc('week', greatest(min(snapshot_date), DATE '2025-09-01')),
                                  DATE '2026-02-23', INTERVAL 7 DAY))::DATE AS week_start
    FROM ingest_log GROUP BY database_name, table_name
),
attempted AS (
    SELECT database_name, table_name, date_trunc('week', snapshot_date)::DATE AS week_start,
           last(status ORDER BY started_at, attempt_id) AS status
    FROM ingest_log GROUP BY ALL
),
filled AS (SELECT database_name, table_name, date_trunc('week', snapshot_date)::DATE AS week_start FROM data_files)
SELECT database_name, table_name, week_start, coalesce(status, 'not_run') AS last_status
FROM (FROM due EXCEPT FROM filled) LEFT JOIN attempted USING (database_name, table_name, week_start)
