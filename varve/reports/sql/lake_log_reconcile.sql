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
),
logged AS (
    SELECT database_name, table_name, snapshot_date, count(DISTINCT attempt_id) AS attempts
    FROM ingest_log WHERE status = 'written' GROUP BY ALL
)
SELECT database_name, table_name, snapshot_date,
       CASE WHEN folders.file_count IS NULL THEN 'lost'
            WHEN attempts IS NULL THEN 'unlogged'
            WHEN concat_ws('/', 'bronze', database_name, table_name,
                           strftime(snapshot_date, 'year=%Y/month=%m/day=%d/_SUCCESS'))
                 NOT IN (SELECT file_path FROM lake_files) THEN 'uncommitted' END AS finding,
       coalesce(attempts, 0) AS written_attempts,
       coalesce(folders.file_count, 0) AS file_count, coalesce(folders.byte_count, 0) AS byte_count
FROM logged FULL JOIN folders USING (database_name, table_name, snapshot_date)
WHERE finding IS NOT NULL
