WITH data_files AS (
    SELECT segments[2] AS database_name, segments[3] AS table_name, size_bytes,
           try_cast(segments[4][6:] || '-' || segments[5][7:] || '-' || segments[6][5:] AS DATE) AS snapshot_date
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM lake_files)
    WHERE size_bytes > 0 AND snapshot_date >= DATE '0001-01-01'
      AND regexp_full_match(file_path, 'bronze/[^/]+/[^/]+/year=\d{4}/month=\d\d/day=\d\d/part-[^/]*\.parquet')
),
folders AS (
    SELECT database_name, table_name, snapshot_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS byte_count
    FROM data_files GROUP BY ALL
)
SELECT database_name, table_name, snapshot_date, strftime(started_at, '%Y%m%d_%H%M%S') AS run_stamp,
       duration_ms, row_count, if(duration_ms > 0, 1000 * row_count::DOUBLE / duration_ms, NULL) AS rows_per_second,
       coalesce(file_count, 0) AS file_count, coalesce(byte_count, 0) AS byte_count
FROM ingest_log LEFT JOIN folders USING (database_name, table_name, snapshot_date)
WHERE status = 'written'
QUALIFY row_number() OVER (
    PARTITION BY database_name, table_name, snapshot_date ORDER BY started_at DESC, attempt_id DESC) = 1
